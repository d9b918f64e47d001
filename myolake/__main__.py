"""CLI entry point for `python -m myolake` and `spark-submit`."""

from myolake.cli import main

if __name__ == "__main__":
    main()
