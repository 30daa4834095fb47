"""CLI that exposes each function in ``phraseloom.commands`` as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Sequence

from phraseloom import commands
from phraseloom.queries.catalog import all_queries, public_functions
from phraseloom.session import build_session

OPTION_HELP = {
    "checkpoint": "folder in which the stream keeps its progress",
    "corpus": "Parquet table of sentences with their language maps",
    "data": "folder that holds the input tables as <name>.parquet",
    "documents": "Parquet table of (doc_id, text)",
    "edits": "Parquet table of put and append edits",
    "entries": "Parquet table of (doc_key, body)",
    "files": "Parquet table of delivered topic files",
    "folder": "folder tree of .dita files",
    "inbox": "folder in which Parquet files arrive",
    "interval": "time between batches, such as '1 minute'; without it, stop when the inbox is worked off",
    "key": "key of an entry",
    "language": "language key under which the texts are stored",
    "list_length": "partners kept per sentence",
    "min_occurrence": "a term must be in more sentences than this",
    "model": "folder of a saved model",
    "name": "name of a query, as the command 'queries' lists them",
    "only_changed": "pass over a file whose MD5 equals that of its uri's file before it",
    "output": "folder to write to",
    "reports": "folder for the tables that say what was left out, and why",
    "requests": "Parquet table of new sentences",
    "source": "folder of the store or job output to read from",
    "store": "folder of the store",
    "strict": "fail on the first document that doesn't decode",
    "table": "name of a table",
    "threshold": "a partner's cosine must be above this",
    "writes": "Parquet table of set, add and incr writes",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command is list_queries:
        list_queries()
    else:
        command(build_session(), **options)


def list_queries() -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name}: {_get_docstring_summary(query)}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = argparse.ArgumentParser(
        prog="phraseloom", description="Find reusable sentences and translations."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in public_functions(commands).items():
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=_get_docstring_summary(command),
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            _add_cli_option(subparser, parameter)
    subparsers.add_parser(
        "queries", help=_get_docstring_summary(list_queries)
    ).set_defaults(command=list_queries)
    return parser


def _add_cli_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    help_text = OPTION_HELP[parameter.name]
    default = parameter.default
    if default is parameter.empty or default is None:
        parser.add_argument(flag, required=default is not None, help=help_text)
    elif default is False:
        parser.add_argument(flag, action="store_true", help=help_text)
    else:
        parser.add_argument(
            flag,
            type=parameter.annotation,
            default=default,
            help=f"{help_text} (default: {default})",
        )


def _get_docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]
