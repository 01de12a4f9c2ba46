"""Run one corpus query over a folder of tables, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from roadflow.llm import queries
from roadflow.session import build_session
from roadflow.sources.scratch import release_scratch

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
}


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the query name, input folder and output folder from the command line."""
    parser = argparse.ArgumentParser("python -m roadflow.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "--tables", required=True, help="a folder of <table>.parquet exports"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected query and write its result as Parquet."""
    QUERIES[args.query](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    arguments = parse_arguments()
    with build_session() as session:
        try:
            run(session, arguments)
        finally:
            release_scratch(session)
