"""Run a corpus query on a data directory and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from crosscurrent.llm.queries import QUERIES
from crosscurrent.runtime import create_session, local_settings


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="crosscurrent.llm", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.add_argument(
            "--data", required=True, help="folder that holds the input tables"
        )
        subparser.add_argument("--out", required=True, help="new folder for the result")
        subparser.set_defaults(query=query)
    options = parser.parse_args(argv)
    spark = create_session(local_settings(options.local) if options.local else None)
    options.query(spark, options.data).write.parquet(options.out)


if __name__ == "__main__":
    main()
