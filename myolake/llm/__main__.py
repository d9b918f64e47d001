"""CLI entry point: `python -m myolake.llm <report> --data-dir <folder>`."""

from myolake import cli
from myolake.llm import reports

if __name__ == "__main__":
    cli.main(offered=cli.find_commands(reports))
