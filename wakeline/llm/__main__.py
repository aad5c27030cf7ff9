"""Command-line entry point for the corpus jobs: `python -m wakeline.llm JOB --data FOLDER`."""

import sys
from argparse import ArgumentParser
from collections.abc import Sequence

from wakeline import catalog, cli


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit status."""
    parser = ArgumentParser(
        prog="wakeline.llm",
        description="Prepare a text corpus for training language models.",
    )
    cli.add_jobs(
        parser.add_subparsers(required=True, metavar="JOB"),
        catalog.discover_jobs(["llm"]),
    )
    return cli.execute(parser.parse_args(argv))


if __name__ == "__main__":
    sys.exit(main())
