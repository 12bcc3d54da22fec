"""Run a report from ``queries`` and write the result. See ``python -m phrasemill.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from phrasemill.llm import queries
from phrasemill.session import build_session

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Write the named report as Parquet."""
    parser = argparse.ArgumentParser(
        prog="python -m phrasemill.llm", description="Reports on a training corpus."
    )
    parser.add_argument("name", choices=REPORTS)
    parser.add_argument(
        "--source", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not the submitted master",
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    REPORTS[args.name](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
