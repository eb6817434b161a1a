"""Audit of arms applications that district officers processed out of FIFO order."""

from pyspark.sql import DataFrame, SparkSession

from civitally.operators.inversions import count_inversions
from civitally.sources.catalog import read_table


def count_queue_inversions(arms_df: DataFrame) -> DataFrame:
    """Count the inversions between assignment order and approval order for each application in an officer's queue.

    ``overtook`` counts applications assigned earlier but approved later, and ``overtaken_by`` counts the reverse.
    Pending applications are treated as approved after all others, and tied timestamps are never inversions. Rejected
    applications and those approved before they were assigned are excluded.
    """
    applications_df = arms_df.filter("NOT is_rejected <=> 1").selectExpr(
        "id",
        "dc_user_id",
        "dc_assigned_datetime AS assigned",
        "dc_approved_datetime AS approved",
        "dc_approved_datetime IS NULL AS is_waiting",
    )
    queued_df = applications_df.filter(
        "dc_user_id IS NOT NULL AND assigned IS NOT NULL AND (is_waiting OR approved >= assigned)"
    )
    inversions_df = count_inversions(
        queued_df, ["dc_user_id"], ["assigned"], ["is_waiting", "approved"], unique="id"
    )
    return inversions_df.drop("assigned", "approved")


def arms_queue_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many applications in the same officer's queue each arms application overtook and was overtaken by."""
    return count_queue_inversions(read_table(spark, data_dir, "arms_applications"))
