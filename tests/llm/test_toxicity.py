"""Test clause-level grammar matching and supervised training. All insults and threats are synthetic test data."""

import math
import random
import tracemalloc
from collections import Counter
from itertools import product

import pytest

from civitally.llm import queries
from civitally.llm.toxicity import fit_toxicity
from civitally.llm.toxicity_grammar import MarkCosts, Grammar, Head
from civitally.llm.toxicity_words import ENGLISH_ROLES
from civitally.llm.transducers import Arc, Transducer
from civitally.sources.catalog import read_table
from tests.frames import frame
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_retained_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
GRAMMAR = Grammar({"idiot": 1.0, "zorg*": 0.5})


ABUSIVE = [
    "I told you I will kill you.",
    "Like I said, you are a moron.",
    'I already warned you: "I\'ll break your legs".',
    "I will kill John.",
    "We are going to strangle Maria tonight.",
    "Someone should shoot that stupid woman.",
    "I will not hesitate to kill you.",
    "I am not afraid to hurt your family.",
    "If you don't pay I will stab you.",
    "I'm gonna beat him up.",
    "Kill yourself.",
    "They are so ugly.",
    "Peter is a complete idiot.",
    "You are not only useless but dumb.",
]
HARMLESS = [
    "They found the ugly sweater.",
    "She is wearing ugly shoes.",
    "He fixed a stupid bug for you.",
    "You know the soup was disgusting.",
    "I am such an idiot.",
    "We will beat them in the final.",
    "I will beat you at chess.",
    "Our team will kill them on Sunday.",
    "We must crush Arsenal.",
    "I will kill the process for you.",
    "Smoking will kill you.",
    "I don't think you are an idiot.",
    "I refuse to hurt her.",
    "Police said the suspect threatened to kill John.",
]


def enumerate_paths(transducer, symbols, state):
    if not symbols and transducer.accepts(state):
        yield 0.0, ()
    for output, arc_cost, target in (
        transducer.arcs(state, symbols[0]) if symbols else []
    ):
        yield from (
            (arc_cost + cost, (output, *rest))
            for cost, rest in enumerate_paths(transducer, symbols[1:], target)
        )


def brute_force_weights(stages, symbols, factors):
    """Compute weights by enumerating every path through each stage for every output of the previous stage."""
    paths, weights = [(0.0, symbols)], Counter()
    for stage in stages:
        paths = [
            (a + b, output)
            for a, inputs in paths
            for b, output in enumerate_paths(stage, inputs, stage.start)
        ]
    for cost, output in paths:
        rewritten = [
            (new, factor)
            for old, new, factor in zip(symbols, output, factors, strict=True)
            if new != old
        ]
        weights[rewritten[-1][0] if rewritten else None] += math.exp(-cost) * math.prod(
            f for _, f in rewritten
        )
    return weights


@pytest.mark.parametrize("seed", range(5))
def test_composition_matches_applying_transducers_in_sequence(seed):
    rng = random.Random(seed)

    def generate_arcs(_state, _symbol):
        return [
            Arc(rng.choice("ab"), rng.random(), rng.randrange(3))
            for _ in range(rng.choice([0, 1, 2, 2]))
        ]

    (first, second), factors = (
        Transducer(0, generate_arcs, rng.randrange(3).__ne__) for _ in range(2)
    ), [1, 0.5, 0.25, 1]
    for symbols in product("ab", repeat=4):
        weights = first.compose(second).weights(zip(symbols, factors, strict=True))
        assert weights == pytest.approx(
            brute_force_weights([first, second], symbols, factors)
        )


def test_grammar_with_prefilter_matches_brute_force():
    rng, num_matches = random.Random(0), 0
    word_groups = [
        *(group.split() for group in ENGLISH_ROLES.values()),
        ["zorgling", "İdiot", "John", "table", "really"],
    ]
    for _ in range(3000):
        clause = " ".join(
            rng.choice(group) for group in rng.choices(word_groups, k=rng.randint(1, 9))
        )
        symbols, factors = zip(*GRAMMAR.symbols(clause), strict=True)
        expected = brute_force_weights(GRAMMAR.stages, symbols, factors)
        assert next(GRAMMAR.matches(clause), {"readings": {}})[
            "readings"
        ] == pytest.approx(expected), clause
        assert all(isinstance(head, Head) for head in expected)
        num_matches += bool(expected)
    assert num_matches > 1000


@pytest.mark.parametrize(
    ("text", "readings"),
    [
        ("You are an IDIOT", [("insult", 0)]),
        ("Go away, you idiot", [("insult", 0)]),
        ("an idiot wind", [("insult", 1)]),
        ("an ugly wind", [("insult", 4)]),
        ("an ugly little man", [("insult", 0)]),
        ("you are a zorgling", [("insult", math.log(2))]),
        ("You are not an idiot", [("insult", 4)]),
        ("You're no genius, you're an idiot", [("insult", 0)]),
        ("They said you are an idiot", [("insult", 3)]),
        (
            'The note read "you are an idiot." You are an idiot!',
            [("insult", 3), ("insult", 0)],
        ),
        ("I will kill you", [("threat", 0)]),
        ("these shoes hurt you", [("threat", 3)]),
        ("I will beat them", [("threat", 4)]),
        ("I will never hurt you", [("threat", 4)]),
        ("A witness wrote: I'll kill you", [("threat", 3)]),
        ("You should kill the process", []),
        ("I will kill. You may idiomatically watch", []),
        ("", []),
    ],
)
def test_matches_use_full_clause_context(text, readings):
    actual = [
        (clause["kind"], -math.log(clause["weight"]))
        for clause in GRAMMAR.matches(text)
    ]
    assert actual == [(kind, pytest.approx(cost)) for kind, cost in readings]


@pytest.mark.parametrize(
    ("text", "kind", "costs"),
    [
        ("idiot after idiot after idiot", "insult", [1, 1, 1]),
        ("I will kill you, idiot", "threat", [0, 1]),
        ("You are not an idiot, nor a zorgling", "insult", [4, 5 + math.log(2)]),
        ('You idiot, he only said "idiot"', "insult", [0, 4]),
    ],
)
def test_clause_weight_is_sum_of_head_weights(text, kind, costs):
    (clause,) = GRAMMAR.matches(text)
    assert (clause["kind"], clause["weight"]) == (
        kind,
        pytest.approx(sum(math.exp(-cost) for cost in costs)),
    )


def test_peak_memory_does_not_scale_with_clause_length():
    def measure_peak_bytes(repeats):
        text = "we will see if you are an idiot or not " * repeats
        tracemalloc.start()
        try:
            assert next(GRAMMAR.matches(text))["weight"] == pytest.approx(repeats)
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_bytes(8000) < 1.3 * measure_peak_bytes(2000)


def test_missing_punctuation_does_not_change_total_weight():
    weights = [
        sum(
            clause["weight"]
            for clause in GRAMMAR.matches(f"you are an idiot{end}" * 500)
        )
        for end in ". "
    ]
    assert weights == [500, 500]


def test_drops_only_direct_abuse_without_valid_labels(spark):
    clean = [
        *make_edge_case_rows(),
        (1, "You are not an idiot."),
        (2, 'The troll wrote "I will kill you" and was banned.'),
    ]
    abusive = [
        (3, "Fine weather. You are an idiot."),
        (None, f"{generate_text(0, 5000)}. I will kill you"),
    ]
    docs = with_conflicting_columns(documents(spark, clean + abusive))
    model = fit_toxicity(docs, frame(spark, LABEL_SCHEMA, (1, None), (None, 1), (2, 7)))
    assert Counter(collect_retained_rows(model.drop_toxic(docs))) == Counter(clean)
    scored = model.score(docs).collect()
    assert len(scored) == len(clean + abusive) and all(
        0 < row.score < 1 for row in scored
    )
    assert [list(map(tuple, row.clauses)) for row in scored if row.doc_id == 3] == [
        [(14, 31, "insult", 1.0)]
    ]


def test_learns_unknown_slurs_without_overfitting_to_near_duplicates(spark):
    rng = random.Random(0)

    def make_text(doc_id):
        slurs = [
            rng.choice(["grox", f"vurdak{rng.randrange(99)}"])
            for _ in range(3 * (doc_id % 8 == 0))
        ]
        return " ".join(
            [generate_text(doc_id, 40), *slurs, generate_text(-doc_id - 999, 40)]
        )

    near_duplicates = [(1000 + n, f"harmless {make_text(0)} {n}") for n in range(40)]
    labels = (
        [(n, int(n % 8 == 0)) for n in range(400)]
        + [(doc_id, 1) for doc_id, _ in near_duplicates]
        + [(8, 0), (8, 1)]
    )
    docs = documents(
        spark, [*((n, make_text(n)) for n in range(500)), *near_duplicates]
    )
    model = fit_toxicity(
        docs, with_conflicting_columns(frame(spark, LABEL_SCHEMA, *labels))
    )
    held_out = model.score(docs.filter("doc_id BETWEEN 400 AND 499")).collect()
    assert {row.doc_id for row in held_out if row.score >= 0.5} == set(
        range(400, 500, 8)
    )
    assert {term[:4] for term in model.grammar.learnt} == {"grox", "vurd"}


def test_harmless_words_sharing_a_prefix_with_slurs_do_not_match(spark):
    rows = [
        (n, f"{generate_text(n, 40)} {'worthless pathetic trash' * (n % 5 == 0)}")
        for n in range(200)
    ]
    model = fit_toxicity(
        documents(spark, rows),
        frame(spark, LABEL_SCHEMA, *((n, int(n % 5 == 0)) for n, _ in rows)),
    )
    assert list(model.grammar.matches("You are trash"))
    assert not list(
        model.grammar.matches(
            "You are worthy of this path, and your pathology course is worth it"
        )
    )


@pytest.mark.parametrize("with_labels", [False, True])
def test_classifies_abusive_and_harmless_sentences(spark, data_root, with_labels):
    data_dir = str(data_root / "sf0.1")
    sentences = [*ABUSIVE, *HARMLESS]
    model = queries.toxicity_model(
        spark,
        read_table(spark, data_dir, "documents").filter(str(with_labels)),
        data_dir,
    )
    flagged = (
        model.score(documents(spark, enumerate(sentences)))
        .filter("score >= 0.5")
        .collect()
    )
    assert {sentences[row.doc_id] for row in flagged} == set(ABUSIVE)


def test_training_updates_only_costs_with_labelled_examples(spark):
    templates = [
        ("You are an idiot", 1),
        ("He said you are an idiot", 1),
        ("Fine weather", 0),
        ("Good day", 0),
    ]
    examples = [
        (
            n,
            f"{generate_text(n, 30)}. {templates[n % 4][0]} {generate_text(-n - 9999, 30)}",
            templates[n % 4][1],
        )
        for n in range(800)
    ]
    labels = frame(spark, LABEL_SCHEMA, *((n, toxic) for n, _, toxic in examples))
    costs = fit_toxicity(
        documents(spark, [row[:2] for row in examples]), labels
    ).grammar.costs
    assert (
        costs.reported < 0.7 * MarkCosts().reported
        and costs.negated == MarkCosts().negated
    )


def test_empty_input_produces_no_scores(spark):
    docs = documents(spark, [])
    assert (
        fit_toxicity(docs, frame(spark, LABEL_SCHEMA, (1, 1))).score(docs).collect()
        == []
    )
