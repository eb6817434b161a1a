"""Row-level and range-level reconciliation of the arms mirror against its source."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.operators.checksums import RangeReconciliation, reconcile_ranges
from civitally.operators.incremental import get_high_water_marks
from civitally.operators.ordered import keyset_page
from civitally.operators.reconcile import lost_id_ranges, row_diff
from civitally.plans.sync.arms_mirror import BATCH_SIZE
from civitally.sources.catalog import read_table

log = logging.getLogger(__name__)

RANGE_WIDTHS = (5_000_000, 50_000, 500, 1)
PREVIEW_ROWS = 10
BROWSE_COLUMNS = """
    id arms_license_id applicant_cnic applicant_name applicant_father_name weapon_type_title bore_type_title
    application_created_at
""".split()


def mirror_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are missing, extra or different in the mirror compared with the source."""
    return row_diff(
        read_table(spark, data_dir, "arms_applications"),
        read_table(spark, data_dir, "arms_mirror"),
        "id",
    )


def reconcile_mirror(
    source_df: DataFrame, mirror_df: DataFrame, widths: Sequence[int] = RANGE_WIDTHS
) -> RangeReconciliation:
    """Find where a mirror differs from its source by comparing ever narrower id ranges. Neither table is modified."""
    result = reconcile_ranges(source_df, mirror_df, "id", widths)
    for level in result.levels:
        log.info(
            "ranges of %d ids: %d compared, %d differ",
            level.width,
            level.compared,
            level.differing,
        )
    return RangeReconciliation(
        result.ranges.withColumnRenamed("target_rows", "mirror_rows"), result.levels
    )


def mirror_range_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id ranges where the mirror differs from the source, from millions of ids wide down to single ids."""
    source_df = read_table(spark, data_dir, "arms_applications")
    mirror_df = read_table(spark, data_dir, "arms_mirror")
    return reconcile_mirror(source_df, mirror_df).ranges


def mirror_lost_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing id ranges below the mirror's high-water mark, which incremental runs will never load."""
    source_df = read_table(spark, data_dir, "arms_applications")
    mirror_df = read_table(spark, data_dir, "arms_mirror")
    return lost_id_ranges(source_df, mirror_df, "id")


def fetch_pages_after(
    df: DataFrame, key: str, cursor: int | None, page_size: int, pages: int
) -> DataFrame:
    """Fetch consecutive pages after a cursor in a single scan. ``page`` and ``position`` are both 1-based."""
    row_index = F.col("position") - 1
    return keyset_page(df, key, page_size * pages, cursor).select(
        (F.floor(row_index / page_size) + 1).cast("int").alias("page"),
        (row_index % page_size + 1).alias("position"),
        *df.columns,
    )


def arms_keyset_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the arms table as page 0, and the mirror's next two batches to load as pages 1 and 2."""
    arms_df = read_table(spark, data_dir, "arms_applications").select(BROWSE_COLUMNS)
    cursor = get_high_water_marks(
        read_table(spark, data_dir, "arms_mirror"), "id"
    ).max_id
    preview_df = keyset_page(arms_df, "id", PREVIEW_ROWS).select(
        F.lit(0).alias("page"), "*"
    )
    return preview_df.unionByName(
        fetch_pages_after(arms_df, "id", cursor, BATCH_SIZE, pages=2)
    )
