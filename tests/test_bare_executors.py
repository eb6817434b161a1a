"""Test that code is shipped with each task, so the package need not be installed on the executors."""

from tests.bare_executors import run_without_the_package

SCRIPT = """
from civitally.sources.parquet_table import ParquetTable
from civitally.streaming.gaps import gap_alerts, stream_gap_alerts
from civitally.streaming.inbox import Inbox

spark.read.parquet(f"{data_dir}/driving_licenses.parquet").write.parquet("inbox")
replica = ParquetTable(spark, "replica")
stream_gap_alerts(Inbox(spark, "inbox"), replica, "checkpoint")
assert gap_alerts(replica).count()
"""


def test_stateful_stream_runs_without_package_on_executors(small_dir, tmp_path):
    run_without_the_package(SCRIPT, small_dir, tmp_path)
