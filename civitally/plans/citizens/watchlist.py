"""Bulk substring search of registered names against a watchlist, such as the names of rejected arms applicants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.columns import row_count
from civitally.operators.shaping import create_literal_df, union_all
from civitally.operators.substring_join import join_on_substring
from civitally.plans.systems import get_latest_licenses
from civitally.sources.catalog import ParquetTables, Tables
from civitally.workspace import materialize

_NAME_COLUMN = "applicant_name"


def count_registered_names(tables: Tables) -> DataFrame:
    """Count ``records`` per lower-cased ``name`` across vehicle applications, owners and latest driving licences."""
    source_dfs = [
        tables["vehicle_applications"],
        tables["owners"],
        get_latest_licenses(tables["driving_licenses"], _NAME_COLUMN),
    ]
    names = union_all(
        df.select(F.lower(_NAME_COLUMN).alias("name")) for df in source_dfs
    )
    return names.dropna().groupBy("name").agg(row_count().alias("records"))


def search_names(tables: Tables, search_terms: DataFrame) -> DataFrame:
    """Return every ``name`` that contains a ``search_text``, both lower-cased, with its count of ``records``.

    ``search_terms`` is a single column of literal strings, with no limit on count or length. Nulls and duplicates are
    dropped, and the empty string matches every name. An unmatched term yields one row with a null name and 0 records.
    """
    distinct_terms = materialize(
        search_terms.toDF("text")
        .select(F.lower("text").alias("search_text"))
        .dropna()
        .distinct()
    ).frame
    with materialize(count_registered_names(tables)) as names:
        matches = materialize(
            join_on_substring(names.frame, "name", distinct_terms)
        ).frame
    unmatched_terms = distinct_terms.join(
        matches.select("search_text").distinct(), "search_text", "left_anti"
    )
    return matches.unionByName(
        unmatched_terms.withColumn("records", F.lit(0)), allowMissingColumns=True
    )


def extract_rejected_names(arms: DataFrame) -> DataFrame:
    """Return the lower-cased full names on rejected applications, plus their space-separated tokens."""
    name = F.lower(_NAME_COLUMN)
    return arms.filter("is_rejected = 1").select(
        F.explode(F.array_append(F.split(name, " "), name)).alias("text")
    )


def watchlist_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the other registers for rejected arms applicants' names and name tokens, plus '' to match all names."""
    tables = ParquetTables(spark, data_dir)
    search_terms = extract_rejected_names(tables["arms_applications"]).union(
        create_literal_df(spark, [("",)], "text string")
    )
    return search_names(tables, search_terms)
