"""CLI entry point for `python -m deedbook` and `spark-submit`."""

from deedbook.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
