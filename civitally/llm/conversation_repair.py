"""Detect faults in chat transcripts and repair their role order at minimum edit cost.

A conversation's rows are ordered by ``turn`` (nulls first), then by role and text. Each row has at most one fault, the
first that applies of: *blank* (only ASCII whitespace), *duplicate* (an earlier row has the same role and text) and
*truncated* (its last visible character isn't a period, an exclamation mark or a question mark). Blank and duplicate
rows are always deleted; ``edit_lattice`` chooses all other edits.

The unit of work is a *piece*, a bounded-size chunk of a conversation. Nearly every conversation fits in one piece and
is shuffled once. Longer ones are numbered with a sliced window and split into pieces. Each piece's minimum cost is
computed for every pair of entry and exit states, and only those few costs are combined across pieces, so the repair
is still optimal for the whole conversation.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civitally.llm.edit_lattice import (
    FINAL_STATES,
    REMOVED,
    START,
    STATES,
    EditCosts,
    EditLattice,
)
from civitally.operators.joins import join_dimension
from civitally.operators.merge import null_safe_join
from civitally.operators.ordered import SlicedWindow, Lag, RowNumber, RunningTotal
from civitally.workspace import materialize

FAULT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")

# Per-row overhead added to the text size. It bounds the number of rows per piece, and therefore the lattice size.
ROW_BYTES = 4096

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def repair_conversations(
    turns_df: DataFrame, costs: EditCosts = EditCosts(), piece_bytes: int = 4 << 20
) -> DataFrame:
    """Repair rows of ``conv_id``, ``turn``, ``role`` and ``text``. Return one row per ``conv_id`` and ``piece``.

    ``repaired`` lists the piece's resulting turns in order, each with its ``turn`` (null if inserted), ``role`` and
    ``text``. ``audit`` holds the initial letter of each edit; cost ties are broken by the lexicographically smallest
    audit. ``gaps`` counts skipped turn numbers, ``illegal`` counts adjacent rows whose role initials aren't su, ua or
    au, and the other ``COUNT_COLUMNS`` hold the fault counts and the cost. Piece numbers are ascending, and
    ``is_whole`` is true for conversations that weren't split.

    A null text is treated as blank, and a null role as unknown. Rows with a null ``conv_id`` form one conversation.
    Repeated rows count as duplicates, texts are never split regardless of length, and other columns are ignored.
    Empty input returns no rows. ``piece_bytes`` bounds memory per task and doesn't affect the repair.
    """
    df = turns_df.selectExpr(
        "conv_id",
        "bigint(turn) AS turn",
        "coalesce(string(role), '') AS role",
        "coalesce(string(text), '') AS text",
        # A unique ID breaks ties between identical rows, so one sorts first and large groups can be split into slices.
        "monotonically_increasing_id() AS copy",
    ).withColumn("weight", F.octet_length("text").cast("long") + ROW_BYTES)
    join_key = F.struct("conv_id").alias("key")
    oversized = materialize(
        df.groupBy(join_key)
        .agg(F.sum("weight").alias("total"))
        .where(F.col("total") > piece_bytes)
    )
    if not oversized.rows:
        return _apply_edits(_build_unsplit_pieces(df, piece_bytes), costs)

    sized_df = join_dimension(
        df.select("*", join_key), oversized.frame, "key", oversized.rows
    )
    short_df, long_df = (
        sized_df.where(f"total IS {null_check}").select(df.columns)
        for null_check in ("NULL", "NOT NULL")
    )
    return _apply_edits(
        _build_unsplit_pieces(short_df, piece_bytes).unionByName(
            _build_chained_pieces(long_df, costs, piece_bytes)
        ),
        costs,
    )


def get_repaired_turns(pieces_df: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, sort keys ``piece`` and ``position``, ``turn``, ``role`` and ``text``."""
    exploded_df = pieces_df.select(
        "conv_id", "piece", F.posexplode("repaired").alias("position", "row")
    )
    return exploded_df.select("conv_id", "piece", "position", "row.*")


def build_conversation_reports(pieces_df: DataFrame) -> DataFrame:
    """Return one row per ``conv_id``: the ``COUNT_COLUMNS``, ``audit``, and ``repaired_sha256`` of its ``role:text`` lines.

    Partial SHA-256 digests can't be merged, so a long conversation's pieces are streamed through the hash in order,
    without loading them all into memory.
    """
    lines = F.transform(
        "repaired", lambda row: F.concat(row["role"], F.lit(":"), row["text"])
    )
    lines_df = pieces_df.withColumn(
        "lines", F.array_join(lines, "\n").cast("binary")
    ).drop("repaired")
    unsplit_df = lines_df.where("is_whole").select(
        "conv_id",
        *COUNT_COLUMNS,
        "audit",
        F.sha2("lines", 256).alias("repaired_sha256"),
    )
    schema = unsplit_df.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_report(conv_id: object, conv_pieces: Iterable[dict]) -> dict:
        digest, audits, totals, separator = (
            hashlib.sha256(),
            [],
            dict.fromkeys(COUNT_COLUMNS, 0),
            b"",
        )
        for piece in conv_pieces:
            audits.append(piece["audit"])
            totals = {name: total + piece[name] for name, total in totals.items()}
            if piece["lines"]:
                digest.update(separator + piece["lines"])
                separator = b"\n"
        return {
            "conv_id": conv_id,
            **totals,
            "audit": "".join(audits),
            "repaired_sha256": digest.hexdigest(),
        }

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sorted_pieces = (piece for batch in batches for piece in batch.to_pylist())
        for conv_id, conv_pieces in groupby(sorted_pieces, itemgetter("conv_id")):
            yield pa.RecordBatch.from_pylist(
                [build_report(conv_id, conv_pieces)], arrow_schema
            )

    split_df = (
        lines_df.where("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "piece")
    )
    return unsplit_df.unionByName(split_df.mapInArrow(aggregate_partition, schema))


def _build_pieces(df: DataFrame, piece_bytes: int, rows_to_slice: int) -> DataFrame:
    """Group rows into pieces, each with its ordered ``rows``, their lattice encoding ``turns``, and its fault counts."""
    df = df.withColumn("initial", F.left("role", F.lit(1)))
    turn_window = SlicedWindow(
        df, ["conv_id"], ["turn", "role", "text", "copy"], rows_to_slice
    )
    dedup_window = SlicedWindow(
        df, ["conv_id", "role", "text"], ["turn", "copy"], rows_to_slice
    )
    windowed_df = turn_window.scan(
        df, reach=RunningTotal("weight"), before=Lag(F.struct("turn", "initial"))
    )
    windowed_df = dedup_window.scan(windowed_df, sighting=RowNumber())

    fault = (
        F.when(~F.col("text").rlike(f"[^{_WHITESPACE_CHARS}]"), "blank")
        .when(F.col("sighting") > 1, "duplicate")
        .when(~F.col("text").rlike(rf"[.!?][{_WHITESPACE_CHARS}]*+\z"), "truncated")
    )
    role_code = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("o")
    turn_code = (
        F.when(F.isnull("fault"), role_code)
        .when(F.col("fault") == "truncated", F.upper(role_code))
        .otherwise(REMOVED)
    )
    return (
        windowed_df.withColumn("fault", fault)
        .groupBy("conv_id", F.expr(f"(reach - weight) div {piece_bytes} AS piece"))
        .agg(
            F.sort_array(
                F.collect_list(
                    F.struct("reach", turn_code.alias("code"), "turn", "role", "text")
                )
            ).alias("rows"),
            F.expr("sum(if(turn > before.turn, turn - before.turn - 1, 0)) AS gaps"),
            *(F.count_if(F.col("fault") == name).alias(name) for name in FAULT_TYPES),
            F.expr(
                "count_if(before.initial || initial NOT IN ('su', 'ua', 'au')) AS illegal"
            ),
        )
        .withColumn("turns", F.array_join("rows.code", ""))
    )


def _build_unsplit_pieces(df: DataFrame, piece_bytes: int) -> DataFrame:
    boundary_columns = {
        "entry": F.lit(START),
        "exits": F.lit(FINAL_STATES),
        "is_end": F.lit(True),
        "is_whole": F.lit(True),
    }
    return _build_pieces(df, piece_bytes, rows_to_slice=0).withColumns(boundary_columns)


def _build_chained_pieces(
    df: DataFrame, costs: EditCosts, piece_bytes: int
) -> DataFrame:
    """Split long conversations into pieces, each with its entry and exit states in the globally optimal repair."""
    with materialize(df) as materialized:
        pieces_df = materialize(
            _build_pieces(materialized.frame, piece_bytes, materialized.rows)
        ).frame

    transition_ddl = "struct<entry: string, exits: string, is_end: boolean, cost: long>"
    transitions_type = (
        to_arrow_schema(StructType.fromDDL(f"passages array<{transition_ddl}>"))
        .field(0)
        .type
    )

    def list_transitions(turns: str) -> list[tuple]:
        """Return every feasible entry-to-exit transition of the piece with its minimum cost, sorted by audit."""
        exit_options = [*((state, False) for state in STATES), (FINAL_STATES, True)]
        repairs = {
            (entry, *option): EditLattice(turns, costs, entry, *option).cheapest()
            for entry in STATES
            for option in exit_options
        }
        return [
            (*boundary, repairs[boundary][0])
            for boundary in sorted(
                filter(repairs.get, repairs), key=lambda boundary: repairs[boundary][1]
            )
        ]

    @F.arrow_udf(f"array<{transition_ddl}>")
    def compute_transitions(turns: pa.Array) -> pa.Array:
        return pa.array(map(list_transitions, turns.to_pylist()), transitions_type)

    summaries_df = pieces_df.select(
        "conv_id", "piece", compute_transitions("turns").alias("passages")
    )
    schema = StructType(
        [
            *summaries_df.schema[:2],
            *StructType.fromDDL("entry string, exits string, is_end boolean"),
        ]
    )
    boundaries_df = summaries_df.groupBy("conv_id").applyInArrow(
        _choose_boundary_states, schema
    )
    return null_safe_join(
        pieces_df, boundaries_df, ["conv_id", "piece"], "inner"
    ).withColumn("is_whole", F.lit(False))


def _choose_boundary_states(summaries: pa.Table) -> pa.Table:
    """Select each piece's first transition on a minimum-cost path, which gives the lexicographically smallest audit."""
    summaries = summaries.sort_by("piece")
    exits_by_piece = []
    cost_to_end = {FINAL_STATES: 0}
    for transitions in reversed(summaries["passages"]):
        is_last = not exits_by_piece
        best_exits = {}
        best_costs = {}
        for transition in transitions.as_py():
            cost = transition["cost"] + cost_to_end.get(transition["exits"], math.inf)
            if transition["is_end"] == is_last and cost < best_costs.get(
                transition["entry"], math.inf
            ):
                best_exits[transition["entry"]], best_costs[transition["entry"]] = (
                    transition["exits"],
                    cost,
                )
        exits_by_piece.append(best_exits)
        cost_to_end = best_costs
    states = [START]
    for best_exits in reversed(exits_by_piece):
        states.append(best_exits[states[-1]])
    boundary_columns = {
        "entry": states[:-1],
        "exits": states[1:],
        "is_end": [exits == FINAL_STATES for exits in states[1:]],
    }
    return pa.table(
        {
            "conv_id": summaries["conv_id"],
            "piece": summaries["piece"],
            **boundary_columns,
        }
    )


def _apply_edits(pieces_df: DataFrame, costs: EditCosts) -> DataFrame:
    """Search each piece's lattice and apply the edits. Rows are sent to Python only as one-letter codes."""
    result_schema = StructType.fromDDL(
        "cost long, audit string, written array<struct<row: int, role: string>>"
    )
    result_arrow_type = pa.struct(to_arrow_schema(result_schema))

    @F.arrow_udf(result_schema)
    def find_repairs(
        turns: pa.Array, entries: pa.Array, exits: pa.Array, end_flags: pa.Array
    ) -> pa.Array:
        keys = list(
            zip(
                *(column.to_pylist() for column in (turns, entries, exits, end_flags)),
                strict=True,
            )
        )
        index_by_key = {key: index for index, key in enumerate(dict.fromkeys(keys))}
        repairs = []
        for piece_turns, *boundary in index_by_key:
            lattice = EditLattice(piece_turns, costs, *boundary)
            cost, audit = lattice.cheapest()
            repairs.append((cost, audit, list(lattice.written(audit))))
        return pa.array(repairs, result_arrow_type).take(
            [index_by_key[key] for key in keys]
        )

    repaired_expr = """
        transform(found.written, edit -> struct(
            get(rows, edit.row).turn AS turn,
            coalesce(edit.role, get(rows, edit.row).role) AS role,
            coalesce(get(rows, edit.row).text, '') AS text
        )) AS repaired
    """
    repairs_df = pieces_df.withColumn(
        "found", find_repairs("turns", "entry", "exits", "is_end")
    )
    return repairs_df.selectExpr(
        "conv_id",
        "piece",
        "is_whole",
        *COUNT_COLUMNS[:-1],
        "found.cost",
        "found.audit",
        repaired_expr,
    )
