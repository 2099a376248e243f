"""CLI entry point for the text preprocessing jobs: `python -m creditloom.llm --help`."""

from creditloom.cli import build_parser, main
from creditloom.llm.jobs import JOB_GROUPS

if __name__ == "__main__":
    main(parser=build_parser(JOB_GROUPS, "creditloom.llm"))
