"""Command-line entry point: `python -m lakemirror.llm <job> --data <corpus> --output <folder>`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from lakemirror.llm.jobs.reports import JOBS
from lakemirror.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="lakemirror.llm",
        description="Run one job over a corpus.",
        epilog="\n".join(f"{name:26}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "--data", required=True, help="folder with the tables of the corpus"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the result"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one given to spark-submit"
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
