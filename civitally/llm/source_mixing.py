"""Mix sources to target weights with hash-based sampling, without sorting or shuffling any text.

A document's ``size`` is its word count, split on ASCII whitespace, and its ``draw`` is a seeded hash of its id and
text. If a source's target is 1.4 times its size, every document is included once, and those whose hash is at most a
threshold are included again. The threshold comes from a histogram of word counts bucketed by the hash's leading bits.
Only the bucket containing the target is subdivided by the next bits, until it holds a single hash value.

All budgets reuse the same hashes and histograms, so each mix is a superset of the smaller ones.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civitally.operators.joins import join_dimension, prefilter_by_parent_keys
from civitally.operators.ordered import SlicedWindow, RunningTotal, rank_rows
from civitally.operators.shaping import create_literal_df, union_all
from civitally.workspace import Materialized, materialize

_DRAW_BITS = 63
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """Materialized document sizes and sampling hashes, with the ``quotas`` for each source and budget."""

    budgets: tuple[float, ...]
    seed: int
    sized: DataFrame
    quotas: Materialized

    def sources(self) -> DataFrame:
        """Return ``weight``, ``source_size``, ``target`` and sampled words (``taken``) per budget and source."""
        return self.quotas.frame.select(
            "budget", "key.source", "weight", "source_size", "target", "taken"
        )

    def takings(self, budget: float | None = None) -> DataFrame:
        """Return each row's ``doc_id`` and ``size``, its source's ``source_size`` and ``target``, its sampled words
        including repeats (``taken``), and its number of ``copies``. Defaults to the largest budget.
        """
        df = self._with_copies(self.sized, budget)
        return df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "size * copies AS taken",
            "copies",
        )

    def documents(self, docs: DataFrame, budget: float | None = None) -> DataFrame:
        """Apply the plan to the ``docs`` it was built from: one row per sampled copy, with all columns unchanged."""
        aliases = [f"c{index}" for index in range(len(docs.columns))]
        required_cols = (
            aliases[docs.columns.index(name)] for name in ("doc_id", "text", "source")
        )
        hashed = docs.toDF(*aliases).select(
            "*", *_key_and_draw(*required_cols, self.seed)
        )
        explode_copies = F.explode(
            F.array_repeat(F.lit(0), F.col("copies").cast("int"))
        )
        return (
            self._with_copies(hashed, budget)
            .select(*aliases, explode_copies)
            .select(aliases)
            .toDF(*docs.columns)
        )

    def _with_copies(self, hashed: DataFrame, budget: float | None) -> DataFrame:
        budget = max(self.budgets) if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not for {budget}"
            )
        quotas = self.quotas.frame.filter(F.col("budget") == budget)
        quotas = quotas.select("key", "source_size", "target", "epochs", "threshold")
        joined = join_dimension(
            hashed, quotas, "key", self.quotas.rows // len(self.budgets)
        )
        return joined.withColumn(
            "copies", F.expr("epochs + if(draw <= threshold, 1, 0)")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budgets: Sequence[float] = (1.0,),
    max_epochs: int = 2,
    seed: int = 0,
    bucket_bits: int = 12,
) -> MixPlan:
    """Plan how many copies of each document to sample for each budget, given as a multiple of the total word count.

    A budget is allocated across sources by ``weights`` (rows of ``source`` and ``weight``). Each target is capped at
    ``max_epochs`` times the source's size, and the excess is redistributed to the other sources by weight. Documents
    are never split, so a source misses its target by at most half a document. The plan is deterministic given the rows
    and the ``seed``, regardless of row order.

    Null is a valid source. Sources without a positive weight are not sampled, and duplicate weights are summed. Null
    and empty texts have size 0, and long texts are not truncated. Rows with the same id (or a null id) and text have
    the same hash and are sampled as one document. Other columns are ignored, and empty input gives an empty plan.
    ``bucket_bits`` sets the histogram resolution and doesn't affect the plan.
    """
    budgets = tuple(sorted(set(map(float, budgets))))
    if not budgets or budgets[0] < 0 or max_epochs < 1 or bucket_bits < 1:
        raise ValueError(
            "a mix needs budgets of 0 or more, at least one epoch and at least one bit per histogram"
        )
    if isinstance(weights, Mapping):
        weights = create_literal_df(
            docs.sparkSession, weights.items(), "source string, weight double"
        )
    size = (
        F.zeroifnull(F.regexp_count(F.col("text").cast("string"), F.lit(_WORD_PATTERN)))
        .cast("long")
        .alias("size")
    )
    sampling_cols = _key_and_draw("doc_id", "text", "source", seed)
    doc_sizes = materialize(
        docs.select(F.col("doc_id").cast("long"), size, *sampling_cols)
    )

    shifts = [*range(_DRAW_BITS - bucket_bits, 0, -bucket_bits), 0]
    with materialize(_build_draw_histogram(doc_sizes.frame, shifts[0])) as histogram:
        targets = _compute_targets(histogram.frame, weights, budgets, max_epochs)
        thresholds = _compute_thresholds(
            doc_sizes.frame, histogram.frame, targets.filter("wanted > 0"), shifts
        )
        quotas = targets.join(thresholds, ["key", "budget"], "left").fillna(
            {"threshold": -1, "extra": 0}
        )
        sampled_words = F.expr("epochs * source_size + extra")
        return MixPlan(
            budgets,
            seed,
            doc_sizes.frame,
            materialize(quotas.withColumn("taken", sampled_words)),
        )


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the distinct sources, in code point order with nulls last."""
    ranked = rank_rows(
        docs.select(F.col("source").cast("string")).distinct(),
        [F.isnull("source"), "source"],
    )
    weight = F.get(F.lit(list(map(float, cycle))), (F.col("position") - 1) % len(cycle))
    return ranked.select("source", weight.alias("weight"))


def _key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source")).alias("key")


def _key_and_draw(
    id_col: str, text_col: str, source_col: str, seed: int
) -> list[Column]:
    hashed = F.xxhash64(
        F.lit(seed), F.col(id_col).cast("long"), F.col(text_col).cast("string")
    )
    return [
        _key(source_col),
        F.shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw"),
    ]


def _build_draw_histogram(doc_sizes: DataFrame, shift: int) -> DataFrame:
    return doc_sizes.groupBy("key", F.shiftright("draw", shift).alias("bucket")).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("least"),
        F.max("draw").alias("greatest"),
    )


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, budgets: Sequence[float], max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` per ``budget``, split into full ``epochs`` and remaining words (``wanted``).

    Uses water-filling: a target is the minimum of the source's cap and its weight times a common level. The capped
    sources have the lowest size-to-weight ratios, so each split point in that order gives a candidate level, and the
    maximum is the solution.
    """
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_key("source"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sizes = histogram.groupBy("key").agg(F.sum("words").alias("source_size"))
    sources = materialize(
        sizes.join(source_weights, "key", "left").fillna(0, "weight"),
        words=F.expr("zeroifnull(sum(source_size))"),
        weighted_words=F.expr("zeroifnull(sum(if(weight > 0, source_size, 0)))"),
    )
    weighted = sources.frame.filter("weight > 0").withColumn(
        "tightness", -F.col("source_size") / F.col("weight")
    )
    uncapped = SlicedWindow(weighted, [], ["tightness", "key"], sources.rows).scan(
        weighted,
        free_weight=RunningTotal("weight"),
        free_words=RunningTotal("source_size"),
    )
    capped_words = max_epochs * (
        sources.measures["weighted_words"] - F.col("free_words")
    )
    candidates = (
        (budget * sources.measures["words"] - capped_words) / F.col("free_weight")
        for budget in budgets
    )
    levels = uncapped.agg(
        *(F.coalesce(F.max(level), F.lit(0.0)) for level in candidates)
    ).first()

    per_budget = F.explode(
        F.map_from_arrays(F.lit(list(budgets)), F.lit(list(levels)))
    ).alias("budget", "level")
    return (
        sources.frame.select("*", per_budget)
        .withColumn(
            "target",
            F.least(
                F.col("level") * F.col("weight"),
                F.col("source_size") * float(max_epochs),
            ),
        )
        .withColumn(
            "epochs", F.expr("zeroifnull(floor(try_divide(target, source_size)))")
        )
        .withColumn("wanted", F.expr("target - epochs * source_size"))
    )


def _compute_thresholds(
    docs: DataFrame, histogram: DataFrame, targets: DataFrame, shifts: Sequence[int]
) -> DataFrame:
    """Find the hash ``threshold`` per source and budget whose sampled words (``extra``) are closest to ``wanted``."""
    bucket_window = Window.partitionBy("key", "budget").orderBy("bucket")
    pending = targets.selectExpr(
        "key", "budget", "wanted", "0L AS below", "0L AS parent"
    )
    resolved_dfs, parent_shift = [], _DRAW_BITS
    for shift, next_shift in zip(shifts, [*shifts[1:], 0], strict=True):
        buckets = histogram.withColumn(
            "parent", F.shiftright("bucket", parent_shift - shift)
        )
        cumulative = buckets.join(pending, ["key", "parent"]).withColumn(
            "below",
            F.col("below") + F.sum("words").over(bucket_window) - F.col("words"),
        )
        boundaries = materialize(
            cumulative.filter("below <= wanted AND wanted < below + words"),
            unsettled=F.expr("count_if(least < greatest)"),
        )
        resolved_dfs.append(boundaries.frame.filter("least = greatest"))
        if not boundaries.measures["unsettled"]:
            break
        unresolved = boundaries.frame.filter("least < greatest")
        pending = unresolved.selectExpr(
            "key", "budget", "wanted", "below", "bucket AS parent"
        )
        cells = unresolved.select(F.xxhash64("key", "bucket").alias("cell"))
        bucketed = docs.select(
            "key",
            "draw",
            "size",
            F.xxhash64("key", F.shiftright("draw", shift)).alias("cell"),
        )
        docs = materialize(
            prefilter_by_parent_keys(
                bucketed, cells, "cell", boundaries.measures["unsettled"]
            )
        ).frame
        histogram = _build_draw_histogram(docs, next_shift)
        parent_shift = shift

    resolved = union_all(resolved_dfs).withColumn(
        "is_taken", F.expr("2 * (wanted - below) >= words")
    )
    return resolved.selectExpr(
        "key",
        "budget",
        "if(is_taken, least, least - 1) AS threshold",
        "below + if(is_taken, words, 0) AS extra",
    )
