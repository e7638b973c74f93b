"""Run one of the jobs over a corpus folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from salesmart.llm import corpus_jobs
from salesmart.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salesmart.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(corpus_jobs, inspect.isfunction):
        parameters = inspect.signature(job).parameters.values()
        if [param.name for param in parameters if param.default is param.empty] == [
            "spark",
            "corpus_dir",
        ]:
            subparser = subparsers.add_parser(name, help=inspect.getdoc(job))
            subparser.add_argument(
                "--corpus", required=True, help="the folder of the corpus's tables"
            )
            subparser.add_argument(
                "--save", required=True, help="a new folder for the result"
            )
            subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(spark or build_session(), args.corpus).write.parquet(args.save)


if __name__ == "__main__":
    main()
