"""Run one corpus job over a folder of tables, and print or write its result."""

import argparse
from collections.abc import Sequence

from tillwatch.llm.queries import JOBS
from tillwatch.runtime.workspace import temporary_steps
from tillwatch.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the command-line arguments by default) and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m tillwatch.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0].replace("%", "%%")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder with one <table>.parquet per input table",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the whole result, which is then not printed",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    with temporary_steps():
        result = args.job(build_session(), args.data)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main()
