"""Licence detection by sentence matching (German, Manabe and Inoue, 2010), using only built-in Spark functions.

Each text is split into sentences, which are normalised and mapped to the ids of known licence sentences. Ordered
rules are then matched against the sequence of ids. Line wrapping, comment markers, case and spelling variants
therefore don't affect the result, but a missing or added condition does.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civitally.llm import license_catalogue as catalogue
from civitally.llm.texts import to_text_rows

# Notices are line-wrapped, so a single line break doesn't end a sentence. Neither does the period in "v. 2.0".
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[^\n\p{L}\p{N}]{0,8}\n"

# Applied in order to a lower-cased sentence.
_NORMALISATION_RULES = (
    ("licenc", "licens"),
    (r"n['’]t\b|(?<=\bcan)not\b", " not"),
    (
        r"\bspdx-license-identifier\b|\blicense[\"']?\s*[:=]|@license\b",
        " licensed under ",
    ),
    (
        r"\b((?:mit|isc|zlib|bsd|[al]?gpl|mpl|apache)(?:[- ]?v?\d[\w.+-]{0,9})?)[- ]licensed\b",
        "licensed under $1",
    ),
    (r"[^a-z0-9.+]+|(?<!\d)[.+]|\.(?!\d)", " "),
    (r"(?:\b|(?<=gpl))v *(?=\d)", " version "),
    (" +", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = catalogue.SENTENCE_PATTERNS,
    rules: Sequence[catalogue.LicenseRule] = catalogue.RULES,
    cue_pattern: str = catalogue.CUE_PATTERN,
) -> DataFrame:
    """Return each row's ``doc_id``, ordered ``sentence_ids``, sorted ``licenses`` and strictest ``category``.

    If no licence matches, the category is 'unknown' when there are licence sentences and 'none' otherwise, including
    for null or empty text. Every row is scanned in full regardless of its ``doc_id``, and other columns are ignored.
    Licences are deduplicated within a row. Requires no shuffle.
    """
    text = F.col("text").cast("string")
    cue_regex = f"(?i){cue_pattern}"
    candidates = F.when(
        text.rlike(cue_regex),
        F.filter(
            F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(cue_regex)
        ),
    )
    ids_per_sentence = F.transform(
        F.transform(candidates, _normalise_sentence),
        lambda sentence: _match_sentence_ids(sentence, sentence_patterns),
    )
    sentence_ids = F.coalesce(
        F.flatten(ids_per_sentence), F.array().cast("array<string>")
    )

    strictest_category = F.get(
        F.lit(list(catalogue.CATEGORIES)), F.array_max("matched.strictness")
    )
    fallback_category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    return (
        to_text_rows(docs)
        .select("doc_id", sentence_ids.alias("sentence_ids"))
        .withColumn("matched", _match_rules(F.col("sentence_ids"), rules))
        .withColumn("licenses", F.array_sort(F.array_distinct("matched.license")))
        .select(
            "doc_id",
            "sentence_ids",
            "licenses",
            F.coalesce(strictest_category, fallback_category).alias("category"),
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    sentence = F.lower(sentence)
    for pattern, replacement in _NORMALISATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return the ids of the patterns that match a normalised sentence, ordered by match position."""
    matches = [
        F.struct(
            F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
            F.lit(index),
            F.lit(name).alias("name"),
        )
        for index, (name, pattern) in enumerate(sentence_patterns.items())
    ]
    matched_ids = F.array_sort(
        F.filter(F.array(*matches), lambda match: match["at"] > 0)
    )["name"]
    fallback_ids = F.array_compact(
        F.array(
            F.when(sentence.rlike(catalogue.LICENSE_MENTION_PATTERN), catalogue.UNKNOWN)
        )
    )
    return F.when(F.size(matched_ids) > 0, matched_ids).otherwise(fallback_ids)


def _match_rules(
    sentence_ids: Column, rules: Sequence[catalogue.LicenseRule]
) -> Column:
    """Return the matching rules, applying each in order to the sentence ids that earlier rules haven't consumed."""
    rule_array = F.array(*map(_rule_struct, rules))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = F.regexp_like(acc["left"], rule["pattern"])
        matched = F.when(is_match, F.array_append(acc["matched"], rule)).otherwise(
            acc["matched"]
        )
        return F.struct(
            F.regexp_replace(acc["left"], rule["pattern"], "- ").alias("left"),
            matched.alias("matched"),
        )

    sequence = F.concat(F.array_join(sentence_ids, " "), F.lit(" "))
    initial_value = F.struct(
        sequence.alias("left"), F.slice(rule_array, 1, 0).alias("matched")
    )
    matched = F.aggregate(
        rule_array, initial_value, apply_rule, lambda acc: acc["matched"]
    )
    return F.when(F.size(sentence_ids) > 0, matched).otherwise(
        F.slice(rule_array, 1, 0)
    )


def _rule_struct(rule: catalogue.LicenseRule) -> Column:
    fields = {
        "license": rule.license,
        "strictness": catalogue.CATEGORIES.index(rule.category),
        "pattern": _rule_to_regex(rule),
    }
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def _rule_to_regex(rule: catalogue.LicenseRule) -> str:
    """Convert a rule to a regular expression over sentence ids, each followed by a space."""
    sequence = "".join(
        r".*?(?<= )" if name == catalogue.GAP else f"{name} "
        for name in rule.sequence.split()
    )
    if rule.only_beside is None:
        return rf"(?<!\S){sequence}"
    allowed = "|".join(f"{rule.sequence} {rule.only_beside}".split())
    return rf"^(?!.*(?<!\S)(?!(?:{allowed}) )\S).*?(?<!\S){sequence}"
