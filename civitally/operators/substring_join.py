"""Substring join between a column and a table of literal search terms, using an n-gram index to avoid a cross join.

A value that contains a term also contains all of its n-grams. Each term is therefore indexed by its rarest n-gram,
the one found in the fewest values. Values are joined to terms on their own n-grams, and only those candidate pairs
are checked. Each term uses the longest supported n-gram length that fits. The empty term uses the empty n-gram,
which matches every value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import quoted, row_count, struct_of
from civitally.operators.bloom import BloomFilter
from civitally.operators.skew import JoinSide, join_parents, join_spread
from civitally.workspace import Materialized, materialize

# Values are tokenized into n-grams once for each of these lengths that a search term uses.
NGRAM_LENGTHS = (0, 1, 2, 4, 8, 16)


def join_on_substring(df: DataFrame, column: str, terms_df: DataFrame) -> DataFrame:
    """Return each row once per distinct search term found in ``column``, prepending the term as ``search_text``.

    ``terms_df`` must have a single column. Matching is case-sensitive, so normalize case first. Nulls never match.
    """
    candidates_df = find_ngram_candidates(df, column, terms_df)
    return candidates_df.filter(
        F.contains(F.col(f"row.{quoted(column)}"), "search_text")
    ).select("search_text", "row.*")


def find_ngram_candidates(df: DataFrame, column: str, terms_df: DataFrame) -> DataFrame:
    """Pair each ``search_text`` with every ``row`` that contains its rarest n-gram. Frequent n-grams are salted."""
    valid_lengths = F.filter(
        F.lit(list(NGRAM_LENGTHS)), lambda length: length <= F.length("search_text")
    )
    distinct_terms_df = terms_df.toDF("search_text").dropna().distinct()
    term_ngrams_df = distinct_terms_df.select(
        "search_text",
        F.explode(_ngrams("search_text", F.array_max(valid_lengths))).alias("gram"),
    )

    def build_postings(query_ngrams: Materialized) -> DataFrame:
        """Explode rows by n-gram, using a Bloom filter on ``query_ngrams`` to drop irrelevant n-grams early."""
        ngram_arrays = (
            _ngrams(quoted(column), F.lit(length))
            for length in sorted(query_ngrams.measures["lengths"]) or [0]
        )
        postings_df = df.select(
            struct_of(df.columns).alias("row"),
            F.explode(F.concat(*ngram_arrays)).alias("gram"),
        )
        return BloomFilter(
            query_ngrams.frame.select("gram"), query_ngrams.rows
        ).candidates(postings_df, "gram")

    lengths = F.collect_set(F.length("gram"))
    with materialize(term_ngrams_df, lengths=lengths) as term_ngrams:
        frequencies_df = (
            build_postings(term_ngrams).groupBy("gram").agg(row_count().alias("values"))
        )
        rarest = F.min(F.struct(F.zeroifnull("values").alias("values"), "gram")).alias(
            "rarest"
        )
        rarest_df = (
            join_parents(
                term_ngrams.frame, frequencies_df, "gram", rows=term_ngrams.rows
            )
            .groupBy("search_text")
            .agg(rarest)
        )
        term_index = materialize(
            rarest_df.filter("rarest.values > 0").select("search_text", "rarest.gram"),
            lengths=lengths,
        )
    return join_spread(
        "gram", JoinSide(build_postings(term_index)), JoinSide(term_index.frame)
    ).select("search_text", "row")


def _ngrams(column: str, length: Column) -> Column:
    """Return the distinct character n-grams of ``length``. A regex lookahead finds them in one pass over any string."""
    return F.array_distinct(
        F.regexp_extract_all(column, F.format_string("(?s)(?=(.{%d}))", length), 1)
    )
