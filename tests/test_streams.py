"""Streaming tests that restart each stream between input batches and replay micro-batches to check idempotency."""

import random
from datetime import date
from decimal import Decimal
from functools import partial
from itertools import groupby
from unittest import mock

import pytest
from pyspark.sql import functions as F

from civitally.operators.shaping import conform_to_schema
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import CUBE_RECORDS, DRIVING_LICENSES
from civitally.streaming import gaps, payments, replicas, statuses, totals
from civitally.streaming.inbox import Inbox
from tests.frames import FAILURE_MESSAGE, assert_rows, frame, create_sparse_df
from tests.sample_sources import (
    january,
    payment,
    make_history_row,
    source_table,
    sources,
)


@pytest.fixture
def destination(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "destination"))


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, str(tmp_path / "inbox"))


@pytest.fixture
def run_and_replay(destination, tmp_path):
    """Run a stream, then rerun it as if it crashed between writing its last batch and committing the checkpoint."""
    checkpoint = tmp_path / "checkpoint"

    def run(stream, *inputs):
        stream(*inputs, destination, str(checkpoint))
        last_batch_id = max(
            int(file.name) for file in checkpoint.glob("commits/[0-9]*")
        )
        for file in checkpoint.glob(f"commits/*{last_batch_id}*"):
            file.unlink()
        stream(*inputs, destination, str(checkpoint))
        assert (checkpoint / "commits" / str(last_batch_id)).exists()

    return run


def write_to_inbox(inbox, df):
    df.coalesce(1).write.parquet(inbox.path, mode="append")


def versions(spark, *id_day_pairs):
    return source_table(
        spark,
        "driving_licenses",
        *({"id": n, "updated_at": january(day)} for n, day in id_day_pairs),
    )


def create_history_df(spark, *rows):
    return source_table(spark, "application_histories", *rows)


def test_mirror_keeps_last_received_row_per_id(
    spark, inbox, destination, run_and_replay
):
    schema = "id bigint, name string"
    destination.append(frame(spark, schema, (1, "stored"), (5, "stored")))
    write_to_inbox(inbox, frame(spark, schema, (5, "first"), (0, "first")))
    write_to_inbox(inbox, frame(spark, schema, (5, None)))
    run_and_replay(replicas.stream_mirror, inbox)
    assert_rows(destination.read(), [(0, "first"), (1, "stored"), (5, None)])


def test_older_version_never_overwrites_newer_version(
    spark, inbox, destination, run_and_replay
):
    for batch in ([(1, 5), (2, 1), (2, 1)], [(1, 2), (2, 3), (0, 1)]):
        write_to_inbox(inbox, versions(spark, *batch))
        run_and_replay(replicas.stream_latest_versions, inbox)
    assert_rows(
        destination.read().selectExpr("id", "day(updated_at)"), [(0, 1), (1, 5), (2, 3)]
    )


def test_archive_stores_and_counts_each_version_once(
    spark, inbox, destination, run_and_replay
):
    for batch in ([(1, 1), (1, 1), (1, 2)], [(1, 1), (2, 1)]):
        write_to_inbox(inbox, versions(spark, *batch))
        run_and_replay(replicas.stream_version_archive, inbox)
    assert_rows(
        destination.read().selectExpr("id", "day(updated_at)"), [(1, 1), (1, 2), (2, 1)]
    )
    assert_rows(
        replicas.read_batch_metrics(destination).drop("stream"),
        [(0, 3, 2, 1), (1, 2, 1, 1)],
    )


def test_paid_history_keeps_highest_history_id_per_key(
    spark, inbox, destination, run_and_replay
):
    tables = sources(
        spark,
        hunting_applications=[{"id": 1}, {"id": 2}],
        vouchers=[payment(1, 1), payment(2, 1, 70)],
    )
    for batch in (
        [make_history_row(9, 1, 77, january(1)), make_history_row(8, 2, 1, january(1))],
        [make_history_row(3, 1, None, january(1))],
    ):
        write_to_inbox(inbox, create_history_df(spark, *batch))
        run_and_replay(statuses.stream_paid_history, inbox, tables)
    stored_df = destination.read().select(
        "application_id", "status_id", "history_id", "total_amount"
    )
    assert_rows(stored_df, [(1, None, 9, 70)])


def test_duplicate_history_row_is_counted_once(
    spark, inbox, destination, run_and_replay
):
    max_id_row = make_history_row(9, 1, 4, january(1))
    for batch in (
        [max_id_row, make_history_row(1, None, 1, january(1))],
        [max_id_row, make_history_row(2, 1, 3, january(7))],
    ):
        write_to_inbox(inbox, create_history_df(spark, *batch))
        run_and_replay(statuses.stream_latest_status, inbox)
    assert_rows(
        destination.read().select(
            "application_id", "history_id", "status_id", "history_rows"
        ),
        [(1, 9, 4, 2)],
    )

    ParquetTable(spark, destination.folder.path_of("journal")).compact(["history_id"])
    write_to_inbox(
        inbox, create_history_df(spark, make_history_row(3, 1, 3, january(8)))
    )
    run_and_replay(statuses.stream_latest_status, inbox)
    assert_rows(destination.read().select("history_id", "history_rows"), [(9, 3)])


def test_late_history_row_updates_counts_for_its_event_date(
    spark, inbox, destination, run_and_replay
):
    for batch in (
        [
            make_history_row(1, 1, None, january(1)),
            make_history_row(2, 1, 2, january(30)),
        ],
        [make_history_row(3, 2, None, january(1, 7))],
    ):
        write_to_inbox(inbox, create_history_df(spark, *batch))
        run_and_replay(totals.stream_status_counts, inbox)
    assert_rows(
        destination.read().select("day", "status_id", "changes", "first_at"),
        [
            (date(2026, 1, 1), None, 2, january(1, 7)),
            (date(2026, 1, 30), 2, 1, january(30)),
        ],
    )


def test_district_totals_count_identical_records_but_ignore_replays(
    spark, inbox, destination, run_and_replay
):
    record = {"system_name": "arms", "gender": "male", "apps": 2, "rev": Decimal(5)}
    for num_copies in (2, 1):
        write_to_inbox(
            inbox, create_sparse_df(spark, CUBE_RECORDS, *[record] * num_copies)
        )
        run_and_replay(totals.stream_district_totals, inbox)
    assert_rows(
        destination.read().select("district", "apps", "rev", "out_of_pocket"),
        [("Unknown", 6, 15, 24_000)],
    )


def test_payments_match_applications_regardless_of_arrival_order(
    spark, inbox, destination, run_and_replay, tmp_path
):
    voucher_inbox = Inbox(spark, str(tmp_path / "vouchers"))
    for application_id, paid_ids in ((1, [2, 3]), (2, [1, 2])):
        write_to_inbox(
            inbox,
            source_table(
                spark,
                "vehicle_applications",
                {"id": application_id, "created_at": january(1)},
            ),
        )
        vouchers = [
            payment(10 + paid_id, paid_id, system="vehicle") for paid_id in paid_ids
        ]
        write_to_inbox(voucher_inbox, source_table(spark, "vouchers", *vouchers))
        run_and_replay(payments.stream_payment_matches, inbox, voucher_inbox)
    assert_rows(
        destination.read().select("voucher_id", "application_id", "days_to_pay"),
        [(11, 1, 4), (12, 2, 4)],
    )
    assert_rows(
        payments.waiting_payments(destination).read().select("voucher_id"), [(13,)]
    )

    pending_table = payments.waiting_payments(destination)
    state_before = pending_table.version(), pending_table.read().inputFiles()
    write_to_inbox(
        inbox, source_table(spark, "vehicle_applications", {"id": 4}, {"id": 0})
    )
    write_to_inbox(
        voucher_inbox, source_table(spark, "vouchers", payment(14, 4, system="vehicle"))
    )
    run_and_replay(payments.stream_payment_matches, inbox, voucher_inbox)
    assert (
        destination.count() == 3
        and (pending_table.version(), pending_table.read().inputFiles()) == state_before
    )


def test_updating_narrow_id_range_rewrites_few_files_after_unsorted_load(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    inbox = Inbox(session, str(tmp_path / "inbox"))
    table = ParquetTable(session, str(tmp_path / "table"))

    def load(ids_df, day):
        shuffled_df = ids_df.orderBy(F.xxhash64("id"))
        write_to_inbox(
            inbox,
            conform_to_schema(
                shuffled_df, DRIVING_LICENSES, {"updated_at": F.lit(f"2026-01-0{day}")}
            ),
        )
        replicas.stream_latest_versions(inbox, table, str(tmp_path / "checkpoint"))
        return set(table.read().inputFiles())

    files_before = load(session.range(13_000), 1)
    files_after = load(session.range(6000, 6050), 2)
    assert len(files_before) >= 8 and 1 <= len(files_before - files_after) <= 2
    assert_rows(
        table.read().groupBy(F.day("updated_at")).count(), [(1, 12_950), (2, 50)]
    )


def reference_alerts(arrivals, delay_days):
    """Compute the expected gap alerts by brute force, one ID at a time, from (id, day of January) pairs."""
    first_seen = dict(sorted(arrivals, reverse=True))
    today = max(day for _, day in arrivals)

    def get_expected_day_if_overdue(row_id):
        lower_id_days, higher_id_days = (
            [day for other_id, day in arrivals if sign * (other_id - row_id) > 0]
            for sign in (-1, 1)
        )
        expected_day = max(min(lower_id_days), min(higher_id_days))
        return (
            expected_day
            if min(today, first_seen.get(row_id, today)) > expected_day + delay_days
            else None
        )

    gap_ranges = (
        (day, list(ids))
        for day, ids in groupby(
            range(min(first_seen) + 1, max(first_seen)), get_expected_day_if_overdue
        )
        if day
    )
    return [
        (ids[0], ids[-1], date(2026, 1, day), len(first_seen.keys() & ids))
        for day, ids in gap_ranges
    ]


def test_gap_is_reported_once_when_its_grace_period_expires(
    spark, inbox, destination, run_and_replay
):
    rng, boundary_id = random.Random(1), 1 << 16
    arrivals = [
        (boundary_id + rng.randint(-2 * day, 3 * day), day)
        for day in [*range(1, 14), 20, 21, 23]
        for _ in range(9)
    ]
    for start, end in ((0, 40), (40, 41), (41, 100), (100, len(arrivals))):
        write_to_inbox(inbox, versions(spark, *arrivals[start:end]))
        run_and_replay(partial(gaps.stream_gap_alerts, delay_days=2), inbox)
        alerts_df = gaps.with_late_id_counts(
            gaps.gap_alerts(destination).read(), destination.read()
        )
        assert_rows(alerts_df, reference_alerts(arrivals[:end], 2))
    assert alerts_df.filter("late_ids > 0").count() and destination.count() == len(
        dict(arrivals)
    )


def test_gap_stream_recovers_open_gaps_after_failure_and_keeps_late_rows(
    spark, inbox, destination, tmp_path
):
    def run(*arrivals):
        write_to_inbox(inbox, versions(spark, *arrivals))
        gaps.stream_gap_alerts(inbox, destination, str(tmp_path / "checkpoint"))
        return gaps.gap_alerts(destination).read()

    assert run((-(2**63), 2), (0, 2), (2**63 - 1, 3), (1, 9)).isEmpty()
    failing_append = mock.patch.object(
        ParquetTable, "append", side_effect=OSError(FAILURE_MESSAGE)
    )
    with failing_append, pytest.raises(Exception, match=FAILURE_MESSAGE):
        run((2, 10))
    gaps.stream_gap_alerts(inbox, destination, str(tmp_path / "checkpoint"))
    first_alert = (1 - 2**63, -1, date(2026, 1, 2))
    assert_rows(gaps.gap_alerts(destination).read(), [first_alert])
    assert_rows(
        run((-5, 1), (3, 1), (9, 11)), [first_alert, (4, 2**63 - 2, date(2026, 1, 3))]
    )
    assert_rows(
        destination.read().select("id"), zip([-(2**63), -5, 0, 1, 2, 3, 9, 2**63 - 1])
    )
