"""``python -m phraseloom.llm QUERY TABLES OUTPUT``: run one training-data query and write its result."""

import argparse
from collections.abc import Sequence

from phraseloom.llm import queries
from phraseloom.queries.catalog import public_functions
from phraseloom.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified in ``argv``, which defaults to the command-line arguments."""
    queries_by_name = public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="python -m phraseloom.llm", description="Run one training-data query."
    )
    parser.add_argument("query", choices=queries_by_name)
    parser.add_argument(
        "tables", help="folder that holds the input tables as <name>.parquet"
    )
    parser.add_argument("output", help="new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    queries_by_name[args.query](build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
