"""Streaming subcommands. Each resumes from its checkpoint, processes all available files and then stops."""

import argparse

from civitally.cli.options import (
    JobContext,
    add_job,
    destination_options,
    parquet_destination_option,
    positive,
    source_option,
)
from civitally.streaming import gaps, payments, replicas, statuses, totals
from civitally.streaming.inbox import Inbox


def add_to(subparsers) -> None:
    any_sink_options = (_add_stream_options, destination_options)
    parquet_sink_options = (_add_stream_options, parquet_destination_option)
    add_job(subparsers, "stream-mirror", mirror, *any_sink_options)
    add_job(
        subparsers, "stream-latest-versions", latest_versions, *parquet_sink_options
    )
    add_job(
        subparsers, "stream-version-archive", version_archive, *parquet_sink_options
    )
    add_job(
        subparsers,
        "stream-paid-history",
        paid_history,
        *parquet_sink_options,
        source_option
    )
    add_job(subparsers, "stream-latest-status", latest_status, *parquet_sink_options)
    add_job(subparsers, "stream-status-counts", status_counts, *any_sink_options)
    add_job(subparsers, "stream-district-totals", district_totals, *any_sink_options)
    parser = add_job(
        subparsers, "stream-payment-matches", payment_matches, *parquet_sink_options
    )
    parser.add_argument(
        "--voucher-inbox",
        required=True,
        help="where vouchers arrive; --inbox has the applications",
    )
    parser = add_job(subparsers, "stream-gap-alerts", gap_alerts, *parquet_sink_options)
    parser.add_argument(
        "--delay-days",
        type=int,
        default=7,
        help="how long an id may be missing; default: %(default)s",
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--inbox", required=True, help="the folder into which Parquet files arrive"
    )
    parser.add_argument(
        "--checkpoint", required=True, help="a lasting folder for the stream's progress"
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        help="by default, all waiting files are one batch",
    )
    parser.add_argument(
        "--memory-days",
        type=positive,
        help="forget, and ignore, files so much older than the newest",
    )


def _open_inbox(run: JobContext, path: str | None = None) -> Inbox:
    return Inbox(
        run.spark,
        path or run.options.inbox,
        run.options.files_per_batch,
        run.options.memory_days,
    )


def mirror(run: JobContext) -> None:
    """Upsert incoming rows by id into an existing mirror."""
    replicas.stream_mirror(_open_inbox(run), run.destination, run.options.checkpoint)


def latest_versions(run: JobContext) -> None:
    """Maintain the latest version of each driving application, even when versions arrive out of order."""
    replicas.stream_latest_versions(
        _open_inbox(run), run.destination, run.options.checkpoint
    )


def version_archive(run: JobContext) -> None:
    """Archive every version of every driving application exactly once."""
    replicas.stream_version_archive(
        _open_inbox(run), run.destination, run.options.checkpoint
    )


def paid_history(run: JobContext) -> None:
    """Join incoming hunting posts to the source's applications and vouchers, and merge them into the paid history."""
    statuses.stream_paid_history(
        _open_inbox(run), run.source, run.destination, run.options.checkpoint
    )


def latest_status(run: JobContext) -> None:
    """Maintain the latest status post and the post count for each application."""
    statuses.stream_latest_status(
        _open_inbox(run), run.destination, run.options.checkpoint
    )


def status_counts(run: JobContext) -> None:
    """Count incoming status changes by event date."""
    totals.stream_status_counts(
        _open_inbox(run), run.destination, run.options.checkpoint
    )


def district_totals(run: JobContext) -> None:
    """Incrementally update district totals and savings from incoming office records."""
    totals.stream_district_totals(
        _open_inbox(run), run.destination, run.options.checkpoint
    )


def payment_matches(run: JobContext) -> None:
    """Join paid vehicle vouchers to their applications, writing each match once both sides have arrived."""
    voucher_inbox = _open_inbox(run, run.options.voucher_inbox)
    payments.stream_payment_matches(
        _open_inbox(run), voucher_inbox, run.destination, run.options.checkpoint
    )


def gap_alerts(run: JobContext) -> dict:
    """Maintain the latest version of each driving application, and write persistent id gaps to gap_alerts/."""
    gaps.stream_gap_alerts(
        _open_inbox(run),
        run.destination,
        run.options.checkpoint,
        run.options.delay_days,
    )
    return {"alerts": gaps.gap_alerts(run.destination).count()}
