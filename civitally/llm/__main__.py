"""``python -m civitally.llm``: apply one corpus operator to a directory of tables and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from civitally.llm import queries
from civitally.session import build_session
from civitally.workspace import temporary_workspace


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m civitally.llm", description=queries.__doc__
    )
    subparsers = parser.add_subparsers(title="queries", metavar="QUERY", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if list(inspect.signature(query).parameters) == ["spark", "data_dir"]:
            subparser = subparsers.add_parser(
                name, help=query.__doc__, description=query.__doc__
            )
            subparser.add_argument(
                "--source", required=True, help="a folder of <table>.parquet"
            )
            subparser.add_argument(
                "--output", required=True, help="a folder that doesn't exist yet"
            )
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_workspace(spark):
        args.query(spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
