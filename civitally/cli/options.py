"""Shared CLI options, and the job context that resolves them to sources and destinations."""

import argparse
import inspect
import os
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from civitally.session import build_session
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.database import DEFAULT_CONNECTIONS, FETCH_ROWS, Database
from civitally.sources.database_table import BATCH_ROWS, DatabaseTable
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.source import Source, get_source
from civitally.workspace import temporary_workspace

_JDBC_PREFIX = "jdbc:"


class UsageError(ValueError):
    """Raised for an invalid combination of options."""


@dataclass(frozen=True)
class JobContext:
    """Context for one job run. The Spark session, source and destination are initialised lazily."""

    options: argparse.Namespace
    on_exit: ExitStack

    @cached_property
    def spark(self) -> SparkSession:
        spark = build_session()
        self.on_exit.enter_context(temporary_workspace(spark))
        return spark

    @cached_property
    def source(self) -> Tables:
        address = self.options.source
        return (
            self._database(address, "SOURCE")
            if address.startswith(_JDBC_PREFIX)
            else ParquetTables(self.spark, address)
        )

    @cached_property
    def table(self) -> Source:
        """The source table selected by ``--table``."""
        return get_source(self.source, self.options.table)

    @cached_property
    def destination(self) -> Destination:
        options = self.options
        if not options.destination.startswith(_JDBC_PREFIX):
            return ParquetTable(self.spark, options.destination)
        if not (options.destination_table and options.state):
            raise UsageError(
                "a database destination needs --destination-table and --state"
            )
        database = self._database(options.destination, "DESTINATION")
        batch_size = options.batch_size or BATCH_ROWS
        return DatabaseTable(
            database,
            options.destination_table,
            options.state,
            options.primary_key,
            batch_size,
        )

    def _database(self, url: str, role: str) -> Database:
        """Build a ``Database`` with credentials from env vars, to keep them out of shell history and process lists."""
        env_vars = {
            name: f"CIVITALLY_{role}_{name.upper()}" for name in ("user", "password")
        }
        credentials = {
            name: os.environ[env_var]
            for name, env_var in env_vars.items()
            if env_var in os.environ
        }
        return Database(
            self.spark,
            url,
            credentials,
            self.options.connections,
            self.options.batch_size or FETCH_ROWS,
        )


Job = Callable[[JobContext], dict | None]


def add_job(
    subparsers,
    name: str,
    job: Job,
    *option_groups: Callable[[argparse.ArgumentParser], None],
):
    """Register a subcommand with the given ``option_groups``, using the job's docstring as its help text."""
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    parser.set_defaults(job=job)
    for add_options in option_groups:
        add_options(parser)
    return parser


def source_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="a folder of <table>.parquet, or a JDBC URL"
    )
    jdbc_group = parser.add_argument_group("with a JDBC source or destination")
    jdbc_group.add_argument(
        "--connections",
        type=positive,
        default=DEFAULT_CONNECTIONS,
        help="tasks per database at once",
    )
    jdbc_group.add_argument(
        "--batch-size", type=positive, help="rows per fetch or insert"
    )


def destination_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--destination",
        required=True,
        help="the folder of a Parquet destination, or a JDBC URL",
    )
    jdbc_group = parser.add_argument_group("with a JDBC destination")
    jdbc_group.add_argument("--destination-table", help="the table to write")
    jdbc_group.add_argument(
        "--state", help="a lasting folder for the run log and leases"
    )
    jdbc_group.add_argument(
        "--primary-key",
        nargs="+",
        default=(),
        help="applies if the table has to be created",
    )


def parquet_destination_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--destination",
        required=True,
        type=_folder,
        help="the folder of a Parquet destination",
    )


def output_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def _folder(address: str) -> str:
    if address.startswith(_JDBC_PREFIX):
        raise argparse.ArgumentTypeError("this job can't write to a database")
    return address
