"""CLI entry point for `python -m trendloom` and `spark-submit trendloom/__main__.py`."""

from trendloom.cli import main

if __name__ == "__main__":
    main()
