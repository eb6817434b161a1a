"""Subcommands that load, restate and query the stored cube."""

from dataclasses import asdict
from datetime import date

from civitally.cli.options import JobContext, add_job, output_option, source_option
from civitally.cli.report_commands import WRITERS, filters_from_options, filter_options
from civitally.plans.impact.cube import load_cube_records
from civitally.plans.impact.cube_store import StoredCube
from civitally.plans.impact.restatement import (
    aggregate_to_cells,
    build_measured_cells,
    restate_months,
)
from civitally.plans.systems import SYSTEMS


def add_to(subparsers) -> None:
    parser = add_job(subparsers, "cube-load", load, _add_cube_option, source_option)
    parser.add_argument(
        "--records",
        help="JSON files of cube records, instead of the source's office_tallies",
    )

    parser = add_job(
        subparsers, "cube-restate", restate, _add_cube_option, source_option
    )
    input_group = parser.add_mutually_exclusive_group(required=True)
    input_group.add_argument(
        "--records", help="JSON files of cube records, for any systems and months"
    )
    input_group.add_argument(
        "--measured-from",
        type=_parse_month,
        metavar="YYYY-MM",
        help="count the source's applications",
    )
    parser.add_argument(
        "--systems",
        nargs="+",
        default=SYSTEMS,
        choices=SYSTEMS,
        help="to measure; by default, all",
    )

    parser = add_job(
        subparsers, "cube-slice", serve, _add_cube_option, output_option, filter_options
    )
    parser.add_argument("--format", default="json", choices=WRITERS)


def _add_cube_option(parser) -> None:
    parser.add_argument("--cube", required=True, help="the folder of the stored cube")


def _parse_month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def load(run: JobContext) -> dict:
    """Overwrite the stored cube with the aggregated office records, partitioned by system and month."""
    records_df = load_cube_records(
        run.spark, run.options.records or run.source["office_tallies"]
    )
    return {
        "cells": StoredCube(run.spark, run.options.cube).replace(
            aggregate_to_cells(records_df)
        )
    }


def restate(run: JobContext) -> dict:
    """Overwrite only the affected month partitions of the stored cube with supplied or measured figures."""
    options = run.options
    if options.records:
        updates_df = load_cube_records(run.spark, options.records)
    else:
        updates_df = build_measured_cells(
            run.source, options.measured_from, options.systems
        )
    return {
        "restated": list(
            map(asdict, restate_months(StoredCube(run.spark, options.cube), updates_df))
        )
    }


def serve(run: JobContext) -> None:
    """Export the cube cells that match the six filters, pruning partitions by system and period."""
    cells_df = StoredCube(run.spark, run.options.cube).slice(filters_from_options(run))
    WRITERS[run.options.format](cells_df, run.options.output)
