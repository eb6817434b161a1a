"""Detect gaps in a stream's id sequence while replicating it.

An id is *expected* from the first day by whose end both a lower and a higher id have arrived. Each day therefore opens
a *daily span*: the ids by which that day extended the overall id range. Any of those still missing after a configured
number of days are overdue.

Two streaming queries are involved. The first upserts every batch into the replica, however late, and forwards the ids
that fall in a span that is still open. The second stores those as keyed state, one block of a span per key, until an
event-time timeout signals that the stream has passed the span's deadline. The remaining gaps are then reported. State
is thus limited to a few days of ids in bounded blocks, and its size doesn't depend on how wide a gap is.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civitally.functions.dates import to_date_or_null
from civitally.operators.ordered import SlicedWindow, Lag, RunningTotal
from civitally.operators.shaping import SchemaLike, create_literal_df
from civitally.sources.files import Folder
from civitally.sources.ledger import Ledger
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.schemas import DRIVING_LICENSES
from civitally.streaming.batches import Batch
from civitally.streaming.inbox import Inbox, catch_up, get_stream_id
from civitally.streaming.replicas import upsert_latest_versions
from civitally.workspace import materialize

ALERT_SCHEMA = "first_id bigint, last_id bigint, expected_on date"

_SEEN_RANGES_SCHEMA = "expected bigint, first bigint, last bigint, day bigint"
_BLOCK_BITS = 16
# Watermarks can't be negative, so day numbers start well before the earliest possible timestamp.
_EPOCH_OFFSET_DAYS = 2**27


class _DailyIdSpan(NamedTuple):
    """Id bounds after a day (``low``, ``high``) and before it (``first``, ``last``; on day one, one of its own ids)."""

    expected: int
    low: int
    high: int
    first: int
    last: int


def stream_gap_alerts(
    inbox: Inbox,
    replica: ParquetTable,
    checkpoint: str,
    delay_days: int = 7,
    layout: SchemaLike = DRIVING_LICENSES,
) -> None:
    """Upsert each id's latest version into the replica, and append each overdue id range once to its ``gap_alerts``.

    Event time is the latest ``updated_at`` date seen so far. Files should arrive in that order; a late row is treated
    as arriving on the current event-time day.
    """
    if delay_days < 0:
        raise ValueError("the delay can't be negative")
    spark = inbox.spark
    checkpoint_dir = Folder(inbox.spark, checkpoint)
    span_ledger = Ledger(checkpoint_dir / "stretches")
    staging_dir = checkpoint_dir / "sightings"
    alerts = gap_alerts(replica)
    replica.create(layout)
    alerts.create(ALERT_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_latest_versions(replica, batch_df)
        position = [get_stream_id(spark, checkpoint), batch_id]
        last_entry = span_ledger.latest()
        is_replay = last_entry is not None and last_entry["position"] == position
        previous_spans = (
            [_DailyIdSpan(*span) for span in last_entry["open"]] if last_entry else []
        )
        current_day = previous_spans[-1].expected if previous_spans else 0
        day = F.greatest(
            F.unix_date(to_date_or_null("updated_at")).cast("long")
            + _EPOCH_OFFSET_DAYS,
            F.lit(current_day),
        )
        arrivals_df = (
            batch_df.where(F.lit(not is_replay)).select("id", day.alias("day")).dropna()
        )
        if not (spans := _extend_spans(previous_spans, arrivals_df)):
            return
        seen_ranges = materialize(
            _build_seen_ranges(arrivals_df, spans, current_day, delay_days),
            staging_dir.fresh("batch"),
        )
        open_spans = [
            span for span in spans if span.expected + delay_days >= spans[-1].expected
        ]
        span_ledger.append({"position": position, "open": open_spans}, after=last_entry)
        closed_df = _merge_closed_ranges(
            spark.readStream.schema(_SEEN_RANGES_SCHEMA).parquet(
                staging_dir.path_of("*")
            ),
            delay_days,
        )
        catch_up(
            closed_df,
            checkpoint_dir.path_of("gaps"),
            lambda ranges_df, _: _write_gap_alerts(ranges_df, alerts),
        )
        seen_ranges.discard()

    catch_up(inbox.stream(layout), checkpoint, process_batch)


def gap_alerts(replica: ParquetTable) -> ParquetTable:
    """Return the table of maximal overdue id ranges and the dates they became expected. Alerts are never retracted."""
    return ParquetTable(replica.spark, replica.folder.path_of("gap_alerts"))


def with_late_id_counts(alerts_df: DataFrame, replica: DataFrame) -> DataFrame:
    """Add the number of each alert's ids now in the replica: the running count at its end minus that before its start."""
    endpoints = "inline(array(struct(first_id AS id, -1 AS side), struct(last_id AS id, 1 AS side)))"
    points_df = replica.selectExpr("id", "0 AS side").unionByName(
        alerts_df.selectExpr(endpoints, "*"), allowMissingColumns=True
    )
    running_counts_df = SlicedWindow(points_df, [], ["id", "side"]).scan(
        points_df, ids=RunningTotal(F.expr("int(side = 0)"))
    )
    return (
        running_counts_df.where("side != 0")
        .groupBy(alerts_df.columns)
        .agg(F.expr("sum(side * ids) AS late_ids"))
    )


def _extend_spans(
    previous_spans: Sequence[_DailyIdSpan], arrivals_df: DataFrame
) -> list[_DailyIdSpan]:
    """Return the daily spans updated with the minimum and maximum id of each day in the batch."""
    spans = list(previous_spans)
    for day, min_id, max_id in sorted(
        arrivals_df.groupBy("day").agg(F.min("id"), F.max("id")).collect()
    ):
        last_span = (
            spans[-1] if spans else _DailyIdSpan(-1, min_id, min_id, min_id, min_id)
        )
        span = (
            spans.pop()
            if last_span.expected == day
            else _DailyIdSpan(day, 0, 0, last_span.low, last_span.high)
        )
        spans.append(
            span._replace(
                low=min(last_span.low, min_id), high=max(last_span.high, max_id)
            )
        )
    return spans


def _build_seen_ranges(
    arrivals_df: DataFrame,
    spans: Sequence[_DailyIdSpan],
    current_day: int,
    delay_days: int,
) -> DataFrame:
    """Return the id ranges accounted for in each span: every on-time id, plus the entire id range before that day."""
    spans_df = create_literal_df(
        arrivals_df.sparkSession,
        spans,
        ", ".join(f"{name} bigint" for name in _DailyIdSpan._fields),
    )
    open_days = F.expr(
        f"explode(sequence(expected, least(expected + {delay_days}, {spans[-1].expected}))) AS day"
    )
    on_time_df = arrivals_df.join(spans_df.select("*", open_days), "day")
    in_span_df = on_time_df.where(
        "id BETWEEN low AND high AND id NOT BETWEEN first AND last"
    )
    prior_ranges_df = spans_df.where(F.col("expected") >= current_day).selectExpr(
        "expected", "first", "last", "expected AS day"
    )
    return prior_ranges_df.coalesce(1).union(
        in_span_df.select("expected", "id", "id", "day")
    )


def _merge_closed_ranges(seen_ranges_df: DataFrame, delay_days: int) -> DataFrame:
    """Emit each span's merged id ranges once its deadline has passed. One second of event time represents one day."""

    def update_state(
        key: tuple, batches: Iterable[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        starts, ends = (
            np.array(bounds, np.int64)
            for bounds in (state.get if state.exists else ([], []))
        )
        if state.hasTimedOut:
            state.remove()
            yield pd.DataFrame({"expected": key[0], "first": starts, "last": ends})
            return
        for pdf in batches:
            starts = np.sort(np.append(starts, pdf["first"]))
            ends = np.sort(np.append(ends, pdf["last"]))
            has_gap = (starts[1:] > ends[:-1]) & (starts[1:] - 1 > ends[:-1])
            starts = starts[np.append(True, has_gap)]
            ends = ends[np.append(has_gap, True)]
        state.update((starts.tolist(), ends.tolist()))
        # The watermark lags by one day so that further rows for the current day aren't treated as late.
        state.setTimeoutTimestamp(
            max(int(key[0] + delay_days) * 1000 - 1, state.getCurrentWatermarkMs())
        )

    return (
        seen_ranges_df.withColumns(
            {
                "clock": F.timestamp_seconds("day"),
                "block": F.shiftright("first", _BLOCK_BITS),
            }
        )
        .withWatermark("clock", "1 second")
        .groupBy("expected", "block")
        .applyInPandasWithState(
            update_state,
            "expected bigint, first bigint, last bigint",
            "firsts array<bigint>, lasts array<bigint>",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def _write_gap_alerts(closed_df: DataFrame, alerts: ParquetTable) -> None:
    """Append one alert per gap, even if it crosses blocks: all blocks of a span time out in the same batch."""
    with materialize(closed_df) as ranges:
        if ranges.rows:
            window = SlicedWindow(ranges.frame, ["expected"], ["first"], ranges.rows)
            gap_bounds_df = window.scan(ranges.frame, before=Lag("last")).where(
                "before + 1 < first"
            )
            expected_on = f"date_from_unix_date(int(expected - {_EPOCH_OFFSET_DAYS})) AS expected_on"
            gaps = Batch(
                gap_bounds_df.selectExpr(
                    "before + 1 AS first_id", "first - 1 AS last_id", expected_on
                ),
                "first_id",
            )
            alerts.expect_ids(gaps.key, gaps.span)
            alerts.append(gaps.unseen_in(alerts), [gaps.key])
