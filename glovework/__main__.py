"""CLI entry point for `python -m glovework` and spark-submit."""

from glovework.cli import main

if __name__ == "__main__":
    main()
