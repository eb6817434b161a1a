"""Subcommands that compute reports and exports."""

import argparse
import inspect
from dataclasses import fields
from datetime import date

from pyspark.sql import DataFrame

from civitally.cli.options import JobContext, add_job, output_option, source_option
from civitally.operators.incremental import ID_WINDOW_WIDTH
from civitally.plans.citizens.watchlist import search_names
from civitally.plans.exports.file_exports import extract_id_windows
from civitally.plans.impact import allocation
from civitally.plans.impact.dashboard import publish_dashboard
from civitally.plans.impact.districts import publish_district_profile
from civitally.plans.impact.filters import ALL, CubeFilters
from civitally.plans.impact.measures import ImpactRates
from civitally.plans.impact.refresh import refresh_impact
from civitally.plans.listing import discover_reports
from civitally.plans.models.license_wait import predict_waits
from civitally.plans.models.rejection import predict_rejections
from civitally.plans.models.training import HOLDOUT_FROM
from civitally.sources.bulk_text import write_bulk_text
from civitally.sources.csv_staging import write_csv
from civitally.sources.json_records import write_json_arrays, write_json_lines


def _write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


WRITERS = {
    "parquet": _write_parquet,
    "json": write_json_lines,
    "json-array": write_json_arrays,
    "csv": write_csv,
    "bulk-text": write_bulk_text,
}
# Maps each model name to its prediction function and training table.
MODELS = {
    "rejections": (predict_rejections, "arms_applications"),
    "waits": (predict_waits, "driving_licenses"),
}
FILTER_FIELDS = [field.name for field in fields(CubeFilters)]
RATE_FIELDS = [field.name for field in fields(ImpactRates)]


def add_to(subparsers) -> None:
    parser = add_job(
        subparsers, "refresh-impact", refresh, source_option, _add_rate_options
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds the chain's tables"
    )

    parser = add_job(
        subparsers,
        "dashboard",
        dashboard,
        source_option,
        output_option,
        filter_options,
        _add_rate_options,
    )
    parser.add_argument(
        "--records",
        help="JSON files of cube records, instead of the source's office_tallies",
    )

    parser = add_job(
        subparsers,
        "district-profile",
        district_profile,
        source_option,
        output_option,
        _add_rate_options,
    )
    parser.add_argument(
        "--rank-by", default="apps", help="any of the profile's totals or measures"
    )

    parser = add_job(subparsers, "allocate", allocate, source_option, output_option)
    parser.add_argument("--systems", nargs="+", help="by default, all")
    parser.add_argument(
        "--year-weight",
        nargs=2,
        type=float,
        action="append",
        metavar=("YEAR", "WEIGHT"),
    )
    parser.add_argument("--paid-share", type=float, default=allocation.PAID_SHARE)

    parser = add_job(subparsers, "extract", extract, source_option, output_option)
    parser.add_argument("--table", required=True)
    parser.add_argument("--width", type=int, default=ID_WINDOW_WIDTH)
    parser.add_argument("--first", type=int, help="the least id to take")
    parser.add_argument("--last", type=int, help="the greatest id to take")

    parser = add_job(subparsers, "export", export, source_option, output_option)
    parser.add_argument("--table", required=True)
    parser.add_argument("--format", required=True, choices=WRITERS)

    parser = add_job(subparsers, "search-names", search, source_option, output_option)
    parser.add_argument(
        "--texts", required=True, help="text files with one search text per line"
    )

    parser = add_job(subparsers, "predict", predict, source_option, output_option)
    parser.add_argument("outcome", choices=MODELS)
    parser.add_argument(
        "--holdout-from",
        type=date.fromisoformat,
        default=HOLDOUT_FROM,
        help="default: %(default)s",
    )

    parser = add_job(subparsers, "report", report)
    parser.add_argument(
        "name",
        choices=discover_reports(),
        metavar="NAME",
        help="one of those that 'reports' lists",
    )
    parser.add_argument("--source", required=True, help="a folder of <table>.parquet")
    parser.add_argument(
        "--output",
        help="a new folder for the whole result; without it, the first rows are shown",
    )
    parser.add_argument("--format", default="parquet", choices=WRITERS)

    add_job(subparsers, "reports", reports)


def filter_options(parser: argparse.ArgumentParser) -> None:
    for name in FILTER_FIELDS:
        parser.add_argument(f"--{name}", default=ALL)


def filters_from_options(run: JobContext) -> CubeFilters:
    return CubeFilters(**{name: getattr(run.options, name) for name in FILTER_FIELDS})


def _add_rate_options(parser: argparse.ArgumentParser) -> None:
    rates_group = parser.add_argument_group("savings rates")
    for field in fields(ImpactRates):
        flag = "--" + field.name.replace("_", "-")
        rates_group.add_argument(
            flag,
            type=float,
            default=field.default,
            metavar="N",
            help="default: %(default)s",
        )


def _rates_from_options(run: JobContext) -> ImpactRates:
    return ImpactRates(**{name: getattr(run.options, name) for name in RATE_FIELDS})


def refresh(run: JobContext) -> dict:
    """Run the full pipeline: copy the sources, build the fact tables and the cube, and publish district impact."""
    return {
        "rows": refresh_impact(
            run.spark, run.source, run.options.warehouse, _rates_from_options(run)
        ).count()
    }


def dashboard(run: JobContext) -> None:
    """Write the dashboard's charts, KPIs and district tables as JSON, with the six filters applied."""
    source, options = run.source, run.options
    records = options.records or source["office_tallies"]
    arms_df = source["arms_applications"]
    publish_dashboard(
        records,
        arms_df,
        source["service_targets"],
        options.output,
        filters_from_options(run),
        _rates_from_options(run),
    )


def district_profile(run: JobContext) -> None:
    """Write the ranked district profile of the arms system, and its top districts, as JSON."""
    publish_district_profile(
        run.source["arms_applications"],
        run.options.output,
        _rates_from_options(run),
        run.options.rank_by,
    )


def allocate(run: JobContext) -> dict:
    """Allocate each system's reported totals across districts, months and services, and write the cube as JSON."""
    source, options = run.source, run.options
    year_weights = {
        int(year): weight
        for year, weight in options.year_weight or allocation.YEAR_WEIGHTS.items()
    }
    cube = allocation.allocate_systems(
        source["service_targets"],
        source["arms_applications"],
        options.systems,
        year_weights,
        options.paid_share,
    )
    return {"records": allocation.export_cube(cube, options.output)}


def extract(run: JobContext) -> None:
    """Extract an id range of a table to rows/ as Parquet, and write a summary of each id window to windows/."""
    options, table = run.options, run.table
    windows_df = extract_id_windows(
        table,
        f"{options.output}/rows",
        "id",
        options.width,
        options.first,
        options.last,
    )
    write_json_lines(windows_df, f"{options.output}/windows")


def export(run: JobContext) -> None:
    """Export a full table to files for loading into another system."""
    WRITERS[run.options.format](run.source[run.options.table], run.options.output)


def search(run: JobContext) -> None:
    """Find names containing any search term in the vehicle, owner and driving registers, and write them as Parquet."""
    _write_parquet(
        search_names(run.source, run.spark.read.text(run.options.texts)),
        run.options.output,
    )


def predict(run: JobContext) -> dict:
    """Train an arms rejection or driving wait model on earlier applications (model/) and score the holdout (rows/)."""
    options, (predict_fn, table_name) = run.options, MODELS[run.options.outcome]
    predictions = predict_fn(
        run.source[table_name], f"{options.output}/model", options.holdout_from
    )
    _write_parquet(predictions.rows, f"{options.output}/rows")
    return predictions.quality


def report(run: JobContext) -> None:
    """Run a built-in report, audit or model on a directory of tables."""
    report_df = discover_reports()[run.options.name](run.spark, run.options.source)
    if run.options.output:
        WRITERS[run.options.format](report_df, run.options.output)
    else:
        report_df.show()


def reports(run: JobContext) -> None:
    """List the built-in reports."""
    for name, report_fn in discover_reports().items():
        print(f"{name}: {inspect.getdoc(report_fn).splitlines()[0]}")
