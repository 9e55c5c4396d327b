"""CLI entry point for `python -m wickwork` and `spark-submit wickwork/__main__.py`."""

from wickwork.cli import main

if __name__ == "__main__":
    main()
