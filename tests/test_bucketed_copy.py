"""Test that both hunting tables built from a bucketed copy match those built directly from the sources."""

from collections import ChainMap

import pytest
from pyspark.sql import functions as F

from civitally.operators.skew import MIN_SLICE_ROWS_SETTING
from civitally.plans.sync.hunting_history import (
    hunting_history_full_load,
    build_paid_history,
)
from civitally.plans.sync.hunting_snapshot import (
    hunting_snapshot_full_load,
    build_snapshot,
)
from civitally.plans.sync.hunting_tables import (
    copy_hunting_sources,
    build_history_and_snapshot_rows,
)
from civitally.plans.systems import REPORT_DATE
from civitally.sources.bucketed import BucketedCopy
from civitally.sources.catalog import ParquetTables
from tests.frames import (
    FAILURE_MESSAGE,
    assert_rows,
    inject_failure,
    get_query_plan,
    rows_of,
    count_shuffled_rows,
)


@pytest.fixture
def session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def test_builds_avoid_shuffle_after_append(session, small_dir, tmp_path):
    tables = ParquetTables(session, small_dir)
    path = str(tmp_path / "the copy")
    initial_tables = {
        name: tables[name].orderBy("id").limit(40)
        for name in ("hunting_applications", "vouchers")
    }
    for source_tables in (ChainMap(initial_tables, tables), tables):
        copy_hunting_sources(source_tables, BucketedCopy(session, path))
    # Simulate a new session, whose catalog has no entries for the bucketed tables.
    for table in session.catalog.listTables(
        pattern="hunting_applications_*|application_histories_*|vouchers_*"
    ):
        session.sql(f"DROP TABLE {table.name}")

    result_dfs = build_history_and_snapshot_rows(
        BucketedCopy(session, path), tables["lookups"], REPORT_DATE
    )
    for result_df, direct_df in zip(
        result_dfs,
        (build_paid_history(tables, REPORT_DATE), build_snapshot(tables)),
        strict=True,
    ):
        assert get_query_plan(result_df).count(
            ") SortMergeJoin"
        ) == 2 and ") Exchange" not in get_query_plan(result_df)
        assert count_shuffled_rows(result_df) == 0 < count_shuffled_rows(direct_df)
    full_load_dfs = hunting_history_full_load(
        session, small_dir
    ), hunting_snapshot_full_load(session, small_dir)
    assert list(map(rows_of, result_dfs)) == list(map(rows_of, full_load_dfs))


def test_skewed_keys_are_stored_outside_buckets(session, tmp_path):
    session.conf.set(MIN_SLICE_ROWS_SETTING, "20")
    children = session.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id div 3 END AS parent"
    )
    tables = {"parents": session.range(1000), "children": children}
    copy = BucketedCopy(session, str(tmp_path))
    copy.store(tables, {"parents": "id", "children": "parent"}, buckets=8)

    def count_children(dfs):
        return (
            dfs["children"]
            .join(dfs["parents"], F.expr("parent = id"), "left")
            .groupBy("parent")
            .agg(F.count("id"))
        )

    assert rows_of(copy.build(count_children)) == rows_of(count_children(tables))
    rows_per_file = dict(
        copy.read("children").groupBy(F.input_file_name()).count().collect()
    )
    assert (
        max(
            row_count
            for file, row_count in rows_per_file.items()
            if "/buckets-" in file
        )
        < 3000 / 8 / 2
    )

    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        copy.append(
            {
                "parents": session.range(1000, 1005),
                "children": inject_failure(children, "parent", "parent = 9"),
            }
        )
    assert_rows(copy.read("parents").groupBy().count(), [(1000,)])
