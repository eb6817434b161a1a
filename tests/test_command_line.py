"""CLI tests, run in-process against the smallest dataset."""

import json
import shlex

import pytest

from civitally.cli.main import main
from civitally.sources.catalog import read_table
from civitally.sources.parquet_table import ParquetTable


@pytest.fixture
def civitally(spark, small_dir, tmp_path, capsys):
    """Provide a CLI runner that expands the SOURCE and WORK path placeholders and returns (exit code, stdout)."""

    def run(command: str) -> tuple[int, str]:
        code = main(
            [
                arg.replace("SOURCE", small_dir).replace("WORK", str(tmp_path))
                for arg in shlex.split(command)
            ]
        )
        return code, capsys.readouterr().out

    return run


def test_adopted_mirror_is_synced_and_compacted(civitally):
    row_count = json.loads(
        civitally("adopt --files SOURCE/arms_mirror.parquet --destination WORK/mirror")[
            1
        ]
    )["rows"]
    report = json.loads(
        civitally(
            "mirror --source SOURCE --destination WORK/mirror --mode incremental"
        )[1]
    )
    assert (
        report["run"]["rows_after"]
        == row_count + report["plan"]["pending_rows"]
        > row_count
    )
    assert json.loads(civitally("compact --destination WORK/mirror --key id")[1])[
        "unused_folders"
    ]


@pytest.mark.parametrize("job", ["replicate", "vehicle-facts"])
def test_missing_destination_requires_create_flag(civitally, caplog, job):
    assert civitally(f"{job} --source SOURCE --destination WORK/table") == (1, "")
    assert "doesn't exist" in caplog.text
    assert (
        json.loads(
            civitally(f"{job} --source SOURCE --destination WORK/table --create")[1]
        )["loaded"]
        > 0
    )


@pytest.mark.parametrize(
    "job", ["hunting-history --as-of 2026-09-01", "hunting-snapshot --incremental"]
)
def test_dry_run_reports_counts_without_writing(civitally, tmp_path, job):
    assert (
        json.loads(
            civitally(f"{job} --source SOURCE --destination WORK/table --dry-run")[1]
        )["extracted"]
        > 0
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "command",
    [
        "report unpaid_voucher_ageing --format csv",
        "district-profile --hours 8 --rank-by revenue",
        "allocate --systems hunting --year-weight 2024 1 --paid-share 0.5",
        "predict waits --holdout-from 2025-06-01",
        "extract --table vouchers --width 100",
    ],
)
def test_reports_and_exports_write_output(civitally, tmp_path, command):
    assert civitally(f"{command} --source SOURCE --output WORK/out")[0] == 0
    assert any(file.stat().st_size for file in (tmp_path / "out").rglob("part-*"))


def test_stream_processes_available_data_and_stops(
    spark, civitally, small_dir, tmp_path
):
    civitally(
        "export --source SOURCE --table office_tallies --format parquet --output WORK/inbox"
    )
    civitally(
        "stream-district-totals --inbox WORK/inbox --checkpoint WORK/progress --destination WORK/totals"
    )
    tables = ParquetTable(spark, str(tmp_path / "totals")).read(), read_table(
        spark, small_dir, "office_tallies"
    )
    assert len({table.groupBy().sum("apps").first() for table in tables}) == 1


def test_reports_are_listed_with_descriptions(civitally):
    assert (
        "duplicate_payments: The fees that were paid more than once."
        in civitally("reports")[1].splitlines()
    )


@pytest.mark.parametrize(
    "command",
    [
        "mirror --source SOURCE --destination WORK/mirror",
        "mirror --source SOURCE --destination jdbc:derby:memory:absent --mode full",
        "compact --destination jdbc:derby:memory:absent --key id",
        "report no_such_report --source SOURCE",
    ],
)
def test_invalid_arguments_exit_with_usage_error(civitally, command):
    with pytest.raises(SystemExit, match="2"):
        civitally(command)


def test_maintenance_jobs(spark, civitally, small_dir, tmp_path):
    def run_json(command):
        return json.loads(civitally(command)[1])

    civitally("adopt --files SOURCE/arms_mirror.parquet --destination WORK/mirror")
    assert (
        run_json("mirror-deletes --source SOURCE --destination WORK/mirror")["run"][
            "mode"
        ]
        == "delete"
    )
    assert civitally(
        "mirror --source SOURCE --table driving_licenses --destination WORK/twice --mode full"
    ) == (1, "")
    run = run_json(
        "catch-up --source SOURCE --destination WORK/replica --create --width 50 --connections 2"
    )["run"]
    assert (
        run_json("analyze --destination WORK/replica")["columns"][0]["row_count"]
        == run["rows_after"]
        > 0
    )
    assert run_json("citizens --source SOURCE --destination WORK/citizens")["rows"] > 0
    assert civitally(
        "vehicle-backfill --source SOURCE --destination WORK/absent --dry-run"
    ) == (1, "")
    archive_report = run_json(
        "archive --source SOURCE --table owners --destination WORK/archive"
    )
    civitally("restore --destination WORK/archive --load 1 --output WORK/out")
    assert (
        spark.read.parquet(str(tmp_path / "out")).count() == archive_report["new"] > 0
    )


def test_cube_load_restate_and_slice(spark, civitally, tmp_path):
    assert (
        json.loads(civitally("cube-load --cube WORK/cube --source SOURCE")[1])["cells"]
        > 0
    )
    _, output = civitally(
        "cube-restate --cube WORK/cube --source SOURCE --measured-from 2026-07 --systems arms"
    )
    assert {month["ym"] for month in json.loads(output)["restated"]} == {
        "2026-07",
        "2026-08",
    }
    civitally(
        "cube-slice --cube WORK/cube --system arms --period 2026-08 --output WORK/out"
    )
    assert spark.read.json(str(tmp_path / "out")).select(
        "ym", "restated"
    ).distinct().collect() == [("2026-08", True)]


def test_change_sync_jobs(spark, civitally, small_dir, tmp_path):
    def run_json(command):
        return json.loads(civitally(command)[1])

    assert (
        run_json("hunting-tables --source SOURCE --warehouse WORK/hunting")["agree"] > 0
    )
    assert (
        run_json("hunting-backfill --source SOURCE --destination WORK/hunting/history")[
            "applications_reloaded"
        ]
        == 0
    )
    civitally("citizens --source SOURCE --destination WORK/citizens")
    assert run_json(
        "enriched-facts --source SOURCE --citizens WORK/citizens --destination WORK/facts"
    )["with_citizen"]
    feed = read_table(spark, small_dir, "vouchers").selectExpr(
        "*", "'insert' AS change"
    )
    feed.write.parquet(str(tmp_path / "feed" / "vouchers.parquet"))
    assert (
        run_json(
            "vehicle-changes --source SOURCE --changes WORK/feed --destination WORK/facts"
        )["added"]
        > 0
    )
    assert run_json(
        "load-extracts --destination WORK/mirror SOURCE/arms_mirror.parquet"
    )["loaded"] == [1]
    levels = run_json(
        "reconcile --source SOURCE --destination WORK/mirror --widths 10 1 --output WORK/ranges"
    )["levels"]
    assert (
        sum(level["differing"] for level in levels)
        == spark.read.parquet(str(tmp_path / "ranges")).count()
        > 0
    )
    (tmp_path / "texts").write_text("A\nno such name\n")
    civitally("search-names --source SOURCE --texts WORK/texts --output WORK/hits")
    assert spark.read.parquet(str(tmp_path / "hits")).filter("records = 0").count() == 1
