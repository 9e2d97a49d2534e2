"""CLI entry point for `python -m ledgerloom` and `spark-submit ledgerloom/__main__.py`."""

from ledgerloom.cli import main

if __name__ == "__main__":
    main()
