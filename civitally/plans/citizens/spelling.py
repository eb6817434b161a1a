"""Normalization of names and addresses across case, accents and scripts."""

import unicodedata
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.functions.columns import ColumnOrName, as_column, alias_columns

# Maps the accented letters of the Latin-1 and Latin Extended blocks to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}

_NON_LATIN_LETTER_PATTERN = r"[\p{L}&&[^\p{IsLatin}]]"


def normalize_spelling(text: ColumnOrName) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits. Return null if nothing remains."""
    alphanumeric = F.regexp_replace(
        transliterate(F.lower(text), _BASE_LETTERS), r"[^\p{L}\p{N}]+", ""
    )
    return F.nullif(alphanumeric, F.lit(""))


def transliterate(text: ColumnOrName, replacements: Mapping[str, str]) -> Column:
    """Replace non-ASCII letters using ``replacements``. Most values are pure ASCII and skip the slow ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(
        text, "".join(replacements), "".join(replacements.values())
    )
    return F.when(is_ascii, as_column(text)).otherwise(translated)


def learn_transliteration(
    records: DataFrame, person_column: str, name_column: str
) -> dict[str, str]:
    """Learn a mapping from non-Latin to Latin letters from people whose name is recorded in both scripts.

    Names of equal length are aligned by position, and each non-Latin letter maps to its most frequent counterpart.
    """
    is_non_latin = F.col(name_column).rlike(_NON_LATIN_LETTER_PATTERN)
    spellings = {
        "foreign": F.min(F.when(is_non_latin, F.col(name_column))),
        "latin": F.min(F.when(~is_non_latin, F.col(name_column))),
    }
    name_pairs = (
        records.groupBy(person_column)
        .agg(*alias_columns(spellings))
        .filter(F.length("foreign") == F.length("latin"))
    )
    aligned_letters = F.arrays_zip(F.split("foreign", ""), F.split("latin", ""))
    letter_pairs = name_pairs.select(
        F.inline(aligned_letters).alias("foreign", "latin")
    )
    pair_counts = (
        letter_pairs.filter(F.col("foreign").rlike(_NON_LATIN_LETTER_PATTERN))
        .groupBy("foreign", "latin")
        .count()
    )
    return dict(
        pair_counts.groupBy("foreign")
        .agg(F.max_by("latin", F.struct("count", "latin")))
        .collect()
    )
