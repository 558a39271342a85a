"""Command-line interface for the corpus jobs."""

import argparse
from collections.abc import Sequence

from seasonloom.cli import add_job_subcommands, run_job
from seasonloom.llm.jobs import JOBS


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m seasonloom.llm", description="Run a corpus job on Spark."
    )
    add_job_subcommands(parser, JOBS)
    run_job(parser.parse_args(argv))


if __name__ == "__main__":
    main()
