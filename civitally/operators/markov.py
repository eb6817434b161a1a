"""Compute absorption probabilities and expected steps for an absorbing Markov chain by state elimination.

Each state's equation is a set of *terms*: a ``weight`` for each ``next`` state, plus a constant term with a null
``next`` that holds the absorption weight and the state's direct contribution to each unknown. Eliminating a state
substitutes its terms wherever it appears as ``next``. Self-loops are dropped, which accounts for any number of loop
iterations. The result is therefore exact, and the cost depends on the chain's structure, not on its transition counts.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civitally.operators.shaping import create_literal_df
from civitally.operators.skew import JoinSide, join_parents, join_spread
from civitally.workspace import Materialized, materialize

# Once at most this many states remain, they are solved on the driver in a dense matrix of at most 8 MB.
MAX_DENSE_STATES = 1000

_UNKNOWNS = ["success_chance", "steps_left"]
_TERM_VALUE_COLUMNS = ["weight", *_UNKNOWNS]


def solve_absorbing_chain(
    transitions: DataFrame, max_dense_states: int = MAX_DENSE_STATES
) -> DataFrame:
    """Solve the chain defined by the observed ``count`` of transitions from ``state`` to ``next``.

    A null ``next`` means absorption, which is a success if ``is_success``. Every state must be able to reach it.
    Returns each ``state`` with its ``visits``, ``success_chance`` and expected ``steps_left`` to further states.
    """
    transitions = materialize(transitions).frame
    transition_terms = transitions.filter("next != state").selectExpr(
        "state", "next", "double(count)", "0d", "0d"
    )
    constant_terms = transitions.selectExpr(
        "state",
        "NULL",
        "if(next IS NULL, count, 0d)",
        "if(next IS NULL AND is_success, count, 0d)",
        "if(next IS NULL, 0d, count)",
    )
    terms = _combine_like_terms(
        transition_terms.union(constant_terms).toDF(
            "state", "next", *_TERM_VALUE_COLUMNS
        )
    )
    eliminated = []
    while terms.measures["states"] > max_dense_states:
        with terms:
            eliminated.append(materialize(_select_independent_equations(terms)))
            terms = _combine_like_terms(_substituted(terms, eliminated[-1]))

    solution_df = _solve_dense(terms.frame)
    for equations in reversed(eliminated):
        with equations:
            solution_df = solution_df.unionByName(
                materialize(_back_substitute(equations, solution_df)).frame
            )
    visits_df = transitions.groupBy("state").agg(F.sum("count").alias("visits"))
    return visits_df.join(solution_df, "state").withColumn(
        "success_chance", F.least("success_chance", F.lit(1.0))
    )


def _combine_like_terms(terms: DataFrame) -> Materialized:
    summed_df = terms.groupBy("state", "next").agg(
        *(F.sum(name).alias(name) for name in _TERM_VALUE_COLUMNS)
    )
    return materialize(summed_df, states=F.count_if(F.isnull("next")))


def _select_independent_equations(terms: Materialized) -> DataFrame:
    """Return the terms, normalised to a total weight of 1, of each state with a lower degree than all its neighbours.

    These states form an independent set, so they can be eliminated together, and their low degree limits fill-in.
    """
    edges_df = terms.frame.filter("next IS NOT NULL").select("state", "next")
    endpoints_df = terms.frame.select("state", "weight").union(
        edges_df.selectExpr("next", "0d")
    )
    degree_rank = F.struct(F.count("*"), F.xxhash64("state"), "state")
    with materialize(
        endpoints_df.groupBy("state").agg(
            degree_rank.alias("standing"), F.sum("weight").alias("total")
        )
    ) as states:
        for endpoint in ("state", "next"):
            ranks_df = states.frame.select("state", "standing").toDF(
                endpoint, f"of_{endpoint}"
            )
            edges_df = join_parents(edges_df, ranks_df, endpoint, "inner", terms.rows)
        excluded_df = edges_df.select(
            F.greatest("of_state", "of_next")["state"].alias("state")
        ).distinct()
        selected_df = materialize(
            states.frame.join(excluded_df, "state", "left_anti").select(
                "state", "total"
            )
        ).frame
    scaled_exprs = (f"{name} / total AS {name}" for name in _TERM_VALUE_COLUMNS)
    return join_parents(
        terms.frame, selected_df, "state", "inner", terms.rows
    ).selectExpr("state", "next", *scaled_exprs)


def _substituted(terms: Materialized, equations: Materialized) -> DataFrame:
    eliminated_df = equations.frame.filter("next IS NULL").select("state", F.lit(True))
    flagged_df = terms.frame
    for endpoint in ("state", "next"):
        flagged_df = join_parents(
            flagged_df,
            eliminated_df.toDF(endpoint, f"{endpoint}_is_gone"),
            endpoint,
            rows=terms.rows,
        )
    incoming_df = flagged_df.filter("next_is_gone").selectExpr(
        "state", "next AS via", "weight AS entering"
    )
    two_hop_df = join_spread(
        "via",
        JoinSide(incoming_df),
        JoinSide(equations.frame.withColumnRenamed("state", "via")),
    )
    scaled_exprs = (f"entering * {name} AS {name}" for name in _TERM_VALUE_COLUMNS)
    unchanged_df = flagged_df.filter(
        "state_is_gone IS NULL AND next_is_gone IS NULL"
    ).select(terms.frame.columns)
    return unchanged_df.unionByName(
        two_hop_df.filter("NOT state <=> next").selectExpr(
            "state", "next", *scaled_exprs
        )
    )


def _back_substitute(equations: Materialized, solution_df: DataFrame) -> DataFrame:
    next_values_df = solution_df.select(
        F.col("state").alias("next"), F.struct(*_UNKNOWNS).alias("later")
    )
    sum_exprs = (
        F.expr(f"sum({name} + weight * zeroifnull(later.{name})) AS {name}")
        for name in _UNKNOWNS
    )
    return (
        join_parents(equations.frame, next_values_df, "next", rows=equations.rows)
        .groupBy("state")
        .agg(*sum_exprs)
    )


def _solve_dense(terms: DataFrame) -> DataFrame:
    rows = terms.collect()
    constant_rows = [row for row in rows if row.next is None]
    state_index = {row.state: i for i, row in enumerate(constant_rows)}
    matrix = np.zeros((len(state_index), len(state_index)))
    for row in rows:
        matrix[state_index[row.state], state_index[row.state]] += row.weight
        if row.next is not None:
            matrix[state_index[row.state], state_index[row.next]] -= row.weight
    rhs = np.reshape(
        [[row[name] for name in _UNKNOWNS] for row in constant_rows],
        (-1, len(_UNKNOWNS)),
    )
    solution_rows = zip(
        state_index, *np.abs(np.linalg.solve(matrix, rhs)).T.tolist(), strict=True
    )
    return create_literal_df(
        terms.sparkSession, solution_rows, terms.select("state", *_UNKNOWNS).schema
    )
