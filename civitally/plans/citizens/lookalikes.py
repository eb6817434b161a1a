"""Fuzzy matching of people who appear to have two national ids, which breaks the applicant-or-owner match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitally.functions.identity import parse_national_id, format_national_id
from civitally.functions.text import lower_case
from civitally.operators.near_match import find_one_edit_pairs
from civitally.operators.shaping import union_all
from civitally.operators.skew import JoinSide, join_spread
from civitally.sources.catalog import read_table
from civitally.workspace import materialize


def find_similar_citizens(records: DataFrame) -> DataFrame:
    """Find all pairs of citizens with the same birth date and names at most one code point edit apart.

    ``records`` must have cnic, dob and applicant_name. Distinct spellings are matched first, and citizens are joined
    only to the matches. The cost therefore scales with the number of matches, not with the birth date skew on
    1 January.
    """
    name = lower_case(F.trim("applicant_name"))
    valid_records = (
        records.select(
            parse_national_id("cnic").alias("citizen"),
            F.col("dob").alias("block"),
            name.alias("text"),
        )
        .filter(F.col("text") != "")
        .dropna()
        .distinct()
    )
    citizen_spellings = materialize(
        valid_records.withColumn("spelling_id", F.xxhash64("block", "text"))
    )
    spellings = citizen_spellings.frame.groupBy("spelling_id", "block", "text").count()
    exact_matches = (
        spellings.filter(F.col("count") > 1)
        .select("spelling_id", "spelling_id")
        .toDF("a", "b")
    )
    pairs = materialize(find_one_edit_pairs(spellings).unionByName(exact_matches)).frame
    for side in ("a", "b"):
        citizen_struct = F.struct("citizen", "block", "text").alias(f"bearer_{side}")
        side_df = citizen_spellings.frame.select(
            F.col("spelling_id").alias(side), citizen_struct
        )
        pairs = join_spread(side, JoinSide(pairs), JoinSide(side_df))

    left, right = F.col("bearer_a"), F.col("bearer_b")
    distance = F.levenshtein(left["text"], right["text"], threshold=1)
    # Two citizens with the same spelling match in both orders, so the join keeps only one of the two.
    is_valid_pair = F.expr(
        "if(a = b, bearer_a.citizen < bearer_b.citizen, bearer_a.citizen != bearer_b.citizen)"
    )
    return (
        pairs.filter(
            is_valid_pair & (left["block"] == right["block"]) & (distance >= 0)
        )
        .groupBy(
            format_national_id(F.least(left["citizen"], right["citizen"])).alias(
                "citizen_a"
            ),
            format_national_id(F.greatest(left["citizen"], right["citizen"])).alias(
                "citizen_b"
            ),
        )
        .agg(F.min(distance).alias("name_distance"))
    )


def similar_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely duplicate pairs among vehicle applicants and owners."""
    tables = (
        read_table(spark, data_dir, name) for name in ("vehicle_applications", "owners")
    )
    return find_similar_citizens(
        union_all(table.select("cnic", "dob", "applicant_name") for table in tables)
    )
