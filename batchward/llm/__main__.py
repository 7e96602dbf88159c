"""Run one of the corpus operators over the documents of a data folder."""

import argparse
import inspect
from collections.abc import Sequence

from batchward.llm import queries
from batchward.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write its result to a new folder as Parquet."""
    parser = argparse.ArgumentParser(prog="batchward.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--data", required=True, help="folder with documents.parquet"
            )
            subparser.add_argument(
                "--result", required=True, help="new folder for the result"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark, query = build_session(), args.query
    if "output" in inspect.signature(query).parameters:
        query(spark, args.data, output=args.result)
    else:
        query(spark, args.data).write.parquet(args.result)


if __name__ == "__main__":
    main()
