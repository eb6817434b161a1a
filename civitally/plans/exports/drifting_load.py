"""Load extracts with schema drift into one table, using lossless schema evolution."""

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civitally.operators.drift import (
    REFUSED,
    SchemaDrift,
    evolve_schema,
    cast_to_evolved_schema,
)
from civitally.operators.shaping import (
    to_dataframe_schema,
    create_literal_df,
    create_empty_df,
    union_all,
)
from civitally.sources.files import Folder
from civitally.sources.parquet_table import ParquetTable

log = logging.getLogger(__name__)

EXTRACT_NO_COLUMN = "extract_no"
DRIFT_REPORT_SCHEMA = f"{EXTRACT_NO_COLUMN} int, column_name string, change string, table_type string, extract_type string"


@dataclass(frozen=True)
class DriftLoadResult:
    """Load result: ``rows`` added, ``loaded`` extract numbers, and incompatible columns per ``refused`` extract.

    ``skipped`` lists the URIs of extracts that were already loaded.
    """

    rows: int
    loaded: list[int]
    refused: dict[int, list[str]]
    skipped: list[str]


def get_drift_report_table(destination: ParquetTable) -> ParquetTable:
    """Return the table that records each extract's schema drift at load time, in ``DRIFT_REPORT_SCHEMA``."""
    return ParquetTable(destination.spark, destination.folder.path_of("drift"))


def load_extracts(paths: Sequence[str], destination: ParquetTable) -> DriftLoadResult:
    """Load Parquet extracts in order and in a single commit, continuing the ``extract_no`` sequence.

    The table schema evolves as described in ``evolve_schema``. An extract that can't be stored losslessly is rejected
    in full, while the others still load. Previously loaded paths are skipped, so a run is safe to retry.
    Existing rows are rewritten only if one of their columns needs type widening.
    """
    spark = destination.spark
    with destination.exclusive():
        uris = list(dict.fromkeys(Folder(spark, path).uri for path in paths))
        skipped = _find_already_loaded(uris, destination)
        first_extract_no = destination.note().get("last_extract", 0) + 1
        pending = dict(
            enumerate((uri for uri in uris if uri not in skipped), first_extract_no)
        )
        table_schema = (
            to_dataframe_schema(destination.layout()) if destination.exists() else None
        )
        accepted, rejected, drift_records = {}, {}, []
        for extract_no, uri in pending.items():
            extract = spark.read.parquet(uri, mergeSchema=True)
            evolved_schema, drifts = _check_extract_schema(extract, table_schema)
            drift_records += [(extract_no, *astuple(drift)) for drift in drifts]
            if evolved_schema is None:
                rejected[extract_no] = [drift.column for drift in drifts]
                log.warning(
                    "%s refuses %s, which it can't hold exactly: %s",
                    destination.name,
                    uri,
                    drifts,
                )
            else:
                table_schema, accepted[extract_no] = evolved_schema, extract.withColumn(
                    EXTRACT_NO_COLUMN, F.lit(extract_no)
                )

        rows_added = 0
        if pending:
            _write_drift_report(destination, first_extract_no, drift_records)
        if pending and table_schema is not None:
            commit_metadata = {
                "last_extract": max(pending),
                "extracts": [pending[extract_no] for extract_no in accepted],
            }
            combined_df = union_all(
                [
                    create_empty_df(spark, table_schema),
                    *(
                        cast_to_evolved_schema(df, table_schema)
                        for df in accepted.values()
                    ),
                ]
            )
            rows_added = _write_rows(combined_df, destination, commit_metadata)
        return DriftLoadResult(rows_added, list(accepted), rejected, skipped)


def _check_extract_schema(
    extract: DataFrame, table_schema: StructType | None
) -> tuple[StructType | None, list[SchemaDrift]]:
    """Return the evolved schema (None if the extract is rejected) and the detected drift.

    The first extract of a new table defines its schema. An extract with the reserved ``extract_no`` column is rejected.
    """
    for name, dtype in extract.dtypes:
        if name.lower() == EXTRACT_NO_COLUMN:
            return None, [SchemaDrift(name, REFUSED, "int", dtype)]
    extract_schema = to_dataframe_schema(extract.schema).add(
        EXTRACT_NO_COLUMN, "integer"
    )
    return (
        (extract_schema, [])
        if table_schema is None
        else evolve_schema(table_schema, extract_schema)
    )


def _find_already_loaded(uris: Sequence[str], destination: ParquetTable) -> list[str]:
    loaded_uris = destination.versions.read(
        "note struct<extracts: array<string>>"
    ).select(F.explode("note.extracts"))
    return sorted(
        uri for (uri,) in loaded_uris.filter(F.col("col").isin(uris)).collect()
    )


def _write_drift_report(
    destination: ParquetTable, first_extract_no: int, drift_records: Sequence[tuple]
) -> None:
    """Write this run's drift records, replacing any left by a failed run, as the report is written before the data."""
    report = get_drift_report_table(destination)
    previous_df = report.read_or_empty(DRIFT_REPORT_SCHEMA).filter(
        F.col(EXTRACT_NO_COLUMN) < first_extract_no
    )
    report.replace(
        previous_df.unionByName(
            create_literal_df(destination.spark, drift_records, DRIFT_REPORT_SCHEMA)
        ).coalesce(1)
    )


def _write_rows(df: DataFrame, destination: ParquetTable, commit_metadata: dict) -> int:
    existing_schema = (
        to_dataframe_schema(destination.layout()) if destination.exists() else None
    )
    if (
        existing_schema is not None
        and existing_schema == to_dataframe_schema(df.schema)[: len(existing_schema)]
    ):
        return destination.append(df, note=commit_metadata, new_columns=True)
    rows_before = destination.count()
    existing_df = cast_to_evolved_schema(
        destination.read_or_empty(df.schema), df.schema
    )
    return (
        destination.replace(existing_df.unionByName(df), note=commit_metadata)
        - rows_before
    )
