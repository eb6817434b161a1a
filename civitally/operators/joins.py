"""Denormalising joins. A side is broadcast only after a size check, and there is always a fallback strategy."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column, struct_of
from civitally.operators.bloom import BloomFilter
from civitally.operators.dedup import keep_last
from civitally.operators.ordered import SlicedWindow, ForwardFill
from civitally.operators.skew import join_parents

MAX_BROADCAST_ROWS_SETTING = "spark.civitally.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000


def max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum number of narrow rows (ids, or codes with their titles) that may be broadcast."""
    return int(
        spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS))
    )


def fits_broadcast(df: DataFrame, rows: int | None = None) -> bool:
    """Return whether ``df`` is within ``max_broadcast_rows``. If ``rows`` is unknown, reading stops at that limit."""
    limit = max_broadcast_rows(df.sparkSession)
    return not df.select().offset(limit).take(1) if rows is None else rows <= limit


def join_dimension(
    df: DataFrame, dimension_df: DataFrame, key: str, rows: int | None = None
) -> DataFrame:
    """Left join a dimension table with one narrow row per key. ``rows`` is its row count, if known.

    A few keys account for most rows, so a dimension that is too large to broadcast uses a skew-aware join.
    """
    if fits_broadcast(dimension_df, rows):
        return df.join(F.broadcast(dimension_df), key, "left")
    return join_parents(df, dimension_df, key)


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    code_col: str,
    title_col: str,
    known_code: str | None = None,
    rows: int | None = None,
) -> DataFrame:
    """Add ``title_col`` by looking up ``code_col`` in an (id, title) lookup table; null if the code is unknown.

    ``known_code`` names an output column that holds the code only where the lookup matched. ``rows`` is a known upper
    bound on the lookup table's row count.
    """
    titles_df = lookup_df.select("id", "id", "title").toDF(
        "_code", known_code or "_known", title_col
    )
    return join_dimension(
        df.withColumn("_code", F.col(code_col)), titles_df, "_code", rows
    ).drop("_code", "_known")


def prefilter_by_parent_keys(
    children: DataFrame, parents: DataFrame, key: str, rows: int | None = None
) -> DataFrame:
    """Filter out child rows with no match in ``parents`` before any shuffle. ``rows`` is the parent row count.

    This is only an optimisation for a later join: if the parent keys are too large to broadcast, a Bloom filter is
    used instead, which keeps a few false positives.
    """
    parent_keys = parents.select(key)
    if fits_broadcast(parent_keys, rows):
        return children.join(F.broadcast(parent_keys), key, "left_semi")
    return BloomFilter(
        parent_keys, parent_keys.count() if rows is None else rows
    ).candidates(children, key)


def cross_join_catalogue(df: DataFrame, catalogue_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with a catalogue table, such as the list of available services.

    A small catalogue is collected into an array in a scalar subquery. A large one is hashed into buckets, and the rows
    of ``df`` are replicated to each bucket.
    """
    if fits_broadcast(catalogue_df):
        entries = catalogue_df.agg(
            F.collect_list(struct_of(catalogue_df.columns))
        ).scalar()
        return df.withColumn("_entries", entries).select(
            *df.columns, F.inline("_entries")
        )
    num_buckets = math.ceil(catalogue_df.count() / max_broadcast_rows(df.sparkSession))
    bucketed_df = catalogue_df.withColumn(
        "_page", F.pmod(F.hash(*catalogue_df.columns), F.lit(num_buckets))
    )
    return (
        df.withColumn("_page", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1))))
        .join(bucketed_df, "_page")
        .drop("_page")
    )


def join_latest(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    sequence_col: str,
    how: str = "left",
) -> DataFrame:
    """Join each parent to its child row with the highest ``sequence_col``, which is then dropped.

    The children are deduplicated before the join, so a parent with many children does not cause skew.
    """
    return parents.join(
        keep_last(children, [key], [sequence_col]).drop(sequence_col), key, how
    )


def join_as_of(
    queries: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    query_time: ColumnOrName,
    event_time: ColumnOrName,
    tie_breakers: Sequence[str],
) -> DataFrame:
    """As-of join: add the non-key columns of the key's latest event at or before ``query_time``, or nulls if none.

    Among events with the same time, the greatest by ``tie_breakers`` is used. Null keys and times never match.
    Both sides are unioned into one timeline per key, which avoids joining each query row to all of its key's events.
    """
    query_columns = [name for name in queries.columns if name not in keys]
    event_columns = [name for name in events.columns if name not in keys]

    def to_timeline(
        df: DataFrame, time_col: ColumnOrName, is_query: bool, *payload: Column
    ) -> DataFrame:
        return df.select(
            *keys,
            as_column(time_col).alias("_time"),
            F.lit(is_query).alias("_is_question"),
            *payload,
        )

    event_timeline = to_timeline(
        events,
        event_time,
        False,
        struct_of(tie_breakers).alias("_tie"),
        struct_of(event_columns).alias("_event"),
    ).dropna(subset=[*keys, "_time"])
    # Query rows with the same time have no natural order; ordering by a hash lets a large group be split into slices.
    query_timeline = to_timeline(
        queries,
        query_time,
        True,
        F.xxhash64(*query_columns).alias("_spread"),
        struct_of(query_columns).alias("_question"),
    )
    timeline = event_timeline.unionByName(query_timeline, allowMissingColumns=True)
    window = SlicedWindow(timeline, keys, ["_time", "_is_question", "_tie", "_spread"])
    filled_df = window.scan(timeline, _latest=ForwardFill("_event")).filter(
        "_is_question"
    )
    return filled_df.select(*keys, "_question.*", "_latest.*")
