"""Vehicle facts enriched with citizen and profession columns from the citizen master table."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.identity import parse_national_id, format_national_id
from civitally.operators.joins import join_dimension
from civitally.plans.citizens.master import publish_citizens
from civitally.plans.sync.vehicle_facts import KEY, vehicle_facts
from civitally.plans.systems import REPORT_DATE
from civitally.sources.catalog import ParquetTables, Tables
from civitally.sources.destination import Destination
from civitally.sources.parquet_table import ParquetTable
from civitally.sources.source import get_source
from civitally.workspace import materialize

log = logging.getLogger(__name__)


def infer_profession_titles(arms_applications: DataFrame) -> DataFrame:
    """Return each profession id's most frequent trimmed title (lowest on ties), as there is no lookup table."""
    titles = arms_applications.selectExpr(
        "bigint(profession_id) AS profession_id",
        "nullif(trim(profession_title), '') AS title",
    )
    title_counts = titles.dropna().groupBy("profession_id", "title").count()
    return title_counts.groupBy("profession_id").agg(
        F.expr("min_by(title, struct(-count, title)) AS profession_title")
    )


def publish_enriched_facts(
    tables: Tables, master: DataFrame, destination: Destination, as_of: date
) -> dict[str, int]:
    """Overwrite the destination with enriched facts and return row counts: total, with citizen, with profession.

    Citizens are looked up once per application and owner, before the history and voucher joins fan out the rows.
    """
    citizens = master.select(F.col("citizen").alias("citizen_id"), "profession_id")
    with materialize(infer_profession_titles(tables["arms_applications"])) as titles:

        def enrich_parties(parties: DataFrame) -> DataFrame:
            with_citizen_id = parties.withColumn(
                "citizen_id", format_national_id(parse_national_id("cnic"))
            )
            with_profession_id = join_dimension(
                with_citizen_id, citizens.dropna(), "citizen_id"
            )
            return join_dimension(
                with_profession_id, titles.frame, "profession_id", titles.rows
            )

        destination.expect_ids(
            KEY, get_source(tables, "vehicle_applications").marks("id")
        )
        destination.replace(vehicle_facts(tables, as_of, enrich=enrich_parties))
    count_exprs = (
        "count(*) AS facts",
        "count(citizen_id) AS with_citizen",
        "count(profession_id) AS with_profession",
    )
    metrics = destination.read().selectExpr(*count_exprs).first().asDict()
    log.info("%s: %s", destination.name, metrics)
    return metrics


def citizen_enriched_vehicle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the vehicle facts with their citizen and profession columns, and read them back."""
    tables = ParquetTables(spark, data_dir)
    master, facts = (
        ParquetTable.in_workspace(spark, name)
        for name in ("citizens", "enriched_facts")
    )
    publish_citizens(tables, master)
    publish_enriched_facts(tables, master.read(), facts, REPORT_DATE)
    fact_columns = ("cnic", "status_created_date", "total_amount", "payment_date")
    return facts.read().select(
        KEY,
        *fact_columns,
        "citizen_id",
        "profession_id",
        "profession_title",
        "qualification"
    )
