"""Tests for the common destination contract and Parquet-specific behaviour."""

import os
import time
from datetime import date
from itertools import chain
from pathlib import Path
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from civitally.operators.bloom import MAX_FILTER_BYTES_KEY
from civitally.operators.incremental import get_high_water_marks
from civitally.operators.joins import MAX_BROADCAST_ROWS_SETTING
from civitally.operators.shaping import to_struct_type
from civitally.operators.skew import task_count
from civitally.sources.destination import DestinationError, SwapCounts
from civitally.sources.files import Folder
from civitally.sources.ledger import ConcurrentRunError, Ledger, lease
from civitally.sources.parquet_table import MAX_FOLDERS_PER_RANGE, ParquetTable
from civitally.streaming.batches import Batch
from civitally.workspace import SHARED_FOLDER_SETTING, materialize, temporary_workspace
from tests.frames import assert_rows, frame, watching_writes

SCHEMA = "id bigint, name string, fee int"
INITIAL_ROWS = [(1, "one", 10), (2, "two", 20)]


@pytest.fixture
def table(spark, tmp_path):
    return ParquetTable(spark, str(tmp_path / "a table"))


def with_value(df, value):
    return df.withColumn("value", F.lit(value))


def test_upsert_writes_delta_once_and_rewrites_only_affected_range(
    either_spark, tmp_path
):
    table = ParquetTable(either_spark, str(tmp_path))
    write_plans = []
    table.append(
        with_value(either_spark.range(800).orderBy(F.xxhash64("id")), "old"), ["id"]
    )
    before_df = table.read()
    with watching_writes(either_spark, write_plans.append):
        table.upsert(with_value(either_spark.range(110, 120), "new"), ["id"])
    assert ["Range (110, 120" in plan for plan in write_plans] == [True, False]
    assert (
        len(before_df.inputFiles()) >= 8
        and len(set(before_df.inputFiles()) - set(table.read().inputFiles())) == 1
    )
    assert_rows(table.read().groupBy("value").count(), [("old", 790), ("new", 10)])
    assert_rows(before_df.groupBy("value").count(), [("old", 800)])
    assert len(table.unused_folders()) == 1


def test_commit_omits_file_names_and_merge_skips_unaffected_ranges(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxRecordsPerFile", "20")
    table = ParquetTable(session, str(tmp_path))
    table.append(with_value(session.range(800), "old"), ["id"])
    files = table.read().inputFiles()
    affected_files = [
        file for key in (5, 795) for file in table.between("id", key, key).inputFiles()
    ]
    assert len(files) >= 40 >= 3 * len(affected_files) and ".parquet" not in str(
        table.versions.latest()
    )
    # Corrupt the files in all other ranges so that reading any of them fails the test.
    for file in set(files) - set(affected_files):
        Path(unquote(file.removeprefix("file://"))).write_bytes(b"ruined")
    updates_df = with_value(session.range(5, 800, 790), "recent")
    Batch(updates_df, "id").merge_latest(table, updates_df, ["id"], ["value"])
    assert_rows(table.between("id", 4, 5), [(4, "old"), (5, "recent")])


def test_range_and_folder_counts_stay_bounded_as_ids_grow(spark, table):
    batches = [
        range(1000),
        *[[7]] * MAX_FOLDERS_PER_RANGE,
        range(1000, 10**6, 999),
        [None, -(2**63), 2**63 - 1],
    ]
    for ids in batches:
        table.append(frame(spark, "id bigint", *zip(ids)), ["id"])
        parts = table.versions.latest()["parts"]
        assert (
            len(parts) <= 2 * task_count(spark)
            and max(map(len, parts.values())) <= MAX_FOLDERS_PER_RANGE
        )
    assert_rows(table.read(), zip(chain(*batches)))
    assert (
        table.swap(frame(spark, "id bigint", (7,), (None,), (2**63 - 1,))).removed
        == MAX_FOLDERS_PER_RANGE + 3
    )
    assert_rows(table.between("id", -(2**63), 1), zip([-(2**63), 0, 1]))


def test_swap_differing_does_not_rewrite_unchanged_ranges(spark, table):
    table.append(spark.range(1000), ["id"])
    parts_before = table.versions.latest()["parts"]
    ids = frame(spark, "id bigint", (1,), (2,), (900,))
    _, swap_counts = table.swap_differing(
        ids, get_high_water_marks(ids, "id"), ids.filter("id != 1")
    )
    latest_version = table.versions.latest()
    assert (swap_counts, latest_version["inserted"]) == (
        SwapCounts(removed=1, added=0),
        -1,
    )
    assert [
        part
        for part in parts_before
        if parts_before[part] != latest_version["parts"][part]
    ] == ["0"]
    assert_rows(table.read(), zip(set(range(1000)) - {1}))


def test_large_swap_preserves_rows_in_range_with_only_inserts(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, 900)
    session.conf.set(MAX_FILTER_BYTES_KEY, 640)
    table = ParquetTable(session, str(tmp_path))
    last_row_df = session.range(7999, 8000)
    for df in [session.range(8000), *[last_row_df] * (MAX_FOLDERS_PER_RANGE - 1)]:
        table.append(df, ["id"])
    assert table.swap(session.range(1000), last_row_df) == SwapCounts(
        removed=1000, added=1
    )
    assert_rows(
        table.read(), zip([*range(1000, 8000), *[7999] * MAX_FOLDERS_PER_RANGE])
    )


def test_empty_delta_does_not_commit_new_version(spark, table):
    table.append(frame(spark, SCHEMA, *INITIAL_ROWS))
    version = table.version()
    table.append(frame(spark, SCHEMA))
    table.upsert(frame(spark, SCHEMA), ["id"])
    assert (table.version(), table.unused_folders()) == (version, [])


def test_adopted_files_are_not_modified(spark, table, tmp_path):
    existing_dir = tmp_path / "old files"
    frame(spark, SCHEMA, *INITIAL_ROWS).write.parquet(str(existing_dir))
    contents = {file: file.read_bytes() for file in existing_dir.iterdir()}
    table.adopt(str(existing_dir)).upsert(frame(spark, SCHEMA, (1, "new", 0)), ["id"])
    table.compact(["id"])
    assert_rows(table.read(), [(1, "new", 0), INITIAL_ROWS[1]])
    assert len(table.read().inputFiles()) == 1
    assert {file: file.read_bytes() for file in existing_dir.iterdir()} == contents
    with pytest.raises(DestinationError, match="only if it is new"):
        table.adopt(str(existing_dir))


def test_adopt_rejects_partitioned_files(spark, table, tmp_path):
    frame(spark, SCHEMA, *INITIAL_ROWS).write.parquet(
        str(tmp_path / "parts"), partitionBy="name"
    )
    with pytest.raises(DestinationError, match="partitioned"):
        table.adopt(str(tmp_path / "parts"))


def test_statistics_reflect_appends_and_rewrites(spark, table):
    def refresh_name_stats():
        table.refresh_statistics()
        return tuple(table.statistics().filter("column_name = 'name'").first()[1:])

    table.append(frame(spark, SCHEMA, *INITIAL_ROWS))
    assert refresh_name_stats() == (2, 0, 2)
    table.append(frame(spark, SCHEMA, (3, "two", 0), (4, None, 0), (5, "", 0)))
    assert refresh_name_stats() == (5, 1, 3)
    table.upsert(frame(spark, SCHEMA, (1, None, 0)), ["id"])
    assert refresh_name_stats() == (5, 2, 2)


def test_statistics_are_visible_to_new_session_and_optimizer(spark, table, tmp_path):
    table.append(frame(spark, SCHEMA, *INITIAL_ROWS))
    table.refresh_statistics(catalog_name="fees_due")
    table.upsert(frame(spark, SCHEMA, (1, None, 0), (3, None, 0)), ["id"])
    table.refresh_statistics(["id"])
    reopened_table = ParquetTable(spark.newSession(), table.name)
    assert_rows(
        reopened_table.statistics(),
        [("id", 3, 0, 3), ("name", 3, 2, 1), ("fee", 3, 0, 2)],
    )
    reopened_table.spark.conf.set("spark.sql.cbo.enabled", "true")
    catalog_df = reopened_table.spark.table(reopened_table.catalog_name())
    assert_rows(catalog_df.select("id"), zip([1, 2, 3]))
    assert (
        "rowCount=3"
        in catalog_df._jdf.queryExecution().optimizedPlan().stats().toString()
    )

    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="another table"):
        table.refresh_statistics(catalog_name="someone_elses")
    assert spark.table("someone_elses").count() == 1


def test_catalog_table_reflects_every_commit(spark, table, tmp_path):
    with_value(spark.range(100), "old").coalesce(1).write.parquet(str(tmp_path / "old"))
    table.adopt(str(next((tmp_path / "old").glob("*.parquet")))).refresh_statistics()
    assert_rows(table.statistics().select("row_count"), [(100,), (100,)])
    ParquetTable(spark, table.name).swap(spark.range(40))
    assert_rows(
        spark.table(table.catalog_name()),
        ((row_id, "old") for row_id in range(40, 100)),
    )
    with pytest.raises(DestinationError, match="since it last changed"):
        table.statistics()
    table.replace(frame(spark, SCHEMA, *INITIAL_ROWS))
    assert_rows(spark.table(table.catalog_name()), INITIAL_ROWS)


def test_commit_fails_after_concurrent_write(spark, table):
    table.create(SCHEMA)
    with table.exclusive():
        ParquetTable(spark, table.name).append(frame(spark, SCHEMA, *INITIAL_ROWS))
        with pytest.raises(ConcurrentRunError):
            table.append(frame(spark, SCHEMA, *INITIAL_ROWS))
    assert_rows(table.read(), INITIAL_ROWS)


def test_ledger_reads_entries_from_other_writers(spark, tmp_path):
    ledger, other_ledger = (Ledger(Folder(spark, str(tmp_path))) for _ in range(2))
    ledger.append({"by": "us"}, after=None)
    for _ in range(2):
        other_ledger.append({"by": "them"}, after=other_ledger.latest())
    assert ledger.latest() == {"by": "them", "number": 3}
    assert_rows(
        ledger.read("number int, by string"), [(1, "us"), (2, "them"), (3, "them")]
    )


def test_lease_rejects_other_runs_until_released_or_expired(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    with lease(folder), pytest.raises(ConcurrentRunError), lease(folder):
        pass
    (folder / "killed run").write_json("entry.json", {})
    with pytest.raises(ConcurrentRunError), lease(folder):
        pass
    an_hour_ago = time.time() - 3600
    os.utime(tmp_path / "killed run" / "entry.json", (an_hour_ago, an_hour_ago))
    with lease(folder):
        pass


def test_materialize_writes_to_shared_folder_and_cleans_up(spark):
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    with materialize(spark.range(5), greatest=F.max("id")) as result:
        assert result.folder.path.startswith(shared_dir)
        assert (result.rows, result.measures) == (5, {"greatest": 4})
    assert not Path(result.folder.path.removeprefix("file:")).exists()


def test_temporary_workspace_cleans_up_only_its_own_results(spark):
    before = materialize(spark.range(1))
    with temporary_workspace(spark):
        inside = materialize(spark.range(1))
    after = materialize(spark.range(1))
    assert [bool(result.folder.names()) for result in (before, inside, after)] == [
        True,
        False,
        True,
    ]
