"""CLI entry point for ``python -m phraseloom`` and ``spark-submit``."""

from phraseloom.cli import main

if __name__ == "__main__":
    main()
