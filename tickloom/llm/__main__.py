"""Command-line interface for the corpus operators: `python -m tickloom.llm --help`."""

import argparse
import inspect
from collections.abc import Sequence

from tickloom.llm import queries
from tickloom.session import build_session, build_local_session
from tickloom.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run a corpus query and preview the result or write it to a new Parquet folder."""
    parser = argparse.ArgumentParser(prog="tickloom.llm")
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(metavar="query", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder of <table>.parquet"
            )
            subparser.add_argument("--output", help="new folder to write to")
            subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    spark = build_local_session(arguments.local) if arguments.local else build_session()
    with scratch_scope():
        result_df = arguments.query(spark, arguments.data)
        if arguments.output:
            result_df.write.parquet(arguments.output)
        else:
            result_df.show(truncate=40)


if __name__ == "__main__":
    main()
