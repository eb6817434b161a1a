"""A weighted grammar for detecting abusive clauses, composed of five transducers.

A lexicon assigns each word a role. The first two transducers may tag a word as the clause's *head*, either an insult or
a threat. The third requires exactly one head and binds it to its target. The last two detect negation and reported
speech. Each mitigating factor adds a *mark* to the head and incurs a cost. A clause's weight is the sum over its parses
(``readings``), so a series of insults has the same weight with or without sentence punctuation.
"""

import re
from collections.abc import Hashable, Iterator, Mapping
from functools import reduce
from operator import itemgetter
from typing import NamedTuple

from civitally.llm.toxicity_words import ENGLISH_ROLES
from civitally.llm.transducers import Arc, Transducer

INSULT, THREAT = "insult", "threat"
STEM_LENGTHS = (4, 5, 6)

# An epithet is an adjective that the labels show to be abusive on its own. A name is a capitalized word with no other
# role. At the start of a clause any word may be capitalized, so it is tagged as an opener instead.
_ADJECTIVES = ("adjective", "epithet")
_PERSON_ROLES = ("addressee", "person", "name")
# Per head kind: the roles allowed between the head and a following target, and the roles that can be a target.
_PHRASE_ROLES = {
    INSULT: ((*_ADJECTIVES, "filler"), ("person", "name", "slur", "body")),
    THREAT: (
        (*_ADJECTIVES, "filler", "determiner", "violence"),
        (*_PERSON_ROLES, "slur", "body"),
    ),
}
# Scope of a negation, measured in words that have no role.
_NEGATION_WINDOW = 3
_PASSED = "passed"

_WORD_PATTERN = re.compile(r"\w+")
_TOKEN_PATTERN = re.compile(r'\w+|[,:"“”«»„]')
_CLAUSE_PATTERN = re.compile(r'[^.!?;\s][^.!?;\n]*[.!?;]*["”»]?')
_CHUNK_PATTERN = re.compile(r".{1,65536}\S*", re.DOTALL)


class MarkCosts(NamedTuple):
    """The cost of each mark, in nats. When describing a thing, an epithet is ``rude``; other words ``impersonal``."""

    untargeted: float = 1.0
    rude: float = 2.5
    impersonal: float = 4.0
    unintended: float = 3.0
    figurative: float = 4.0
    negated: float = 4.0
    reported: float = 3.0


class Head(NamedTuple):
    """A word parsed as an insult or a threat. ``said_of`` is the type of referent named by the preceding words."""

    kind: str
    role: str
    said_of: str | None = None
    marks: tuple[str, ...] = ()


def iter_text_chunks(text: str) -> Iterator[str]:
    """Split text into chunks at whitespace, to avoid holding all the words of a long text in one list."""
    return map(itemgetter(0), _CHUNK_PATTERN.finditer(text))


def distinct_words(text: str) -> set[str]:
    """Return the distinct lowercased words of a text."""
    words = set()
    for chunk in iter_text_chunks(text):
        words.update(map(str.lower, _WORD_PATTERN.findall(chunk)))
    return words


def prefix_stems(word: str) -> list[str]:
    return [f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)]


class Grammar:
    """Matches abusive clauses using a role lexicon and learned terms.

    ``learned_terms`` maps words and stems (e.g. ``idio*``) that are abusive on their own to a strength of at most 1.
    ``roles`` lists all other words. Its slurs and adjectives have strength 1 unless set in ``strength_overrides``.
    """

    def __init__(
        self,
        learned_terms: Mapping[str, float],
        roles: Mapping[str, str] = ENGLISH_ROLES,
        costs: MarkCosts = MarkCosts(),
        strength_overrides: Mapping[str, float] | None = None,
    ):
        self.learnt = dict(learned_terms)
        self.costs = costs
        self._doubted = dict(strength_overrides or {})
        self._roles = {
            word: role for role, words in roles.items() for word in words.split()
        }
        head_words = (
            word
            for word, role in self._roles.items()
            if role in ("slur", "adjective", "harm", "rough")
        )
        self._head_beginnings = {
            term[: STEM_LENGTHS[0]] for term in (*self.learnt, *head_words)
        }
        self.stages = [
            build_stage(costs)
            for build_stage in (
                _build_insult_transducer,
                _build_threat_transducer,
                _build_target_transducer,
                _build_negation_transducer,
                _build_reported_speech_transducer,
            )
        ]
        self._transducer = reduce(Transducer.compose, self.stages)

    def matches(self, text: str) -> Iterator[dict]:
        """Yield each abusive clause with its ``start`` and ``end`` character offsets, total ``weight``, weight per
        parse (``readings``), and the ``kind`` of the highest-weighted parse."""
        for clause in (
            _CLAUSE_PATTERN.finditer(text) if self._may_have_head(text) else []
        ):
            if self._may_have_head(clause[0]) and (
                parses := self._transducer.weights(self.symbols(clause[0]))
            ):
                result = {
                    "start": clause.start(),
                    "end": clause.end(),
                    "kind": max(parses, key=parses.get).kind,
                }
                yield result | {"weight": sum(parses.values()), "readings": parses}

    def symbols(self, clause: str) -> Iterator[tuple[str, float]]:
        """Yield each token's role and its strength as a head."""
        for position, token in enumerate(
            map(itemgetter(0), _TOKEN_PATTERN.finditer(clause))
        ):
            word = token.lower()
            role = self._roles.get(word)
            may_be_head = word[: STEM_LENGTHS[0]] in self._head_beginnings
            if may_be_head and role in (None, "slur", "adjective"):
                if strength := max(
                    self.learnt.get(term, 0.0) for term in (word, *prefix_stems(word))
                ):
                    yield "epithet" if role == "adjective" else "slur", strength
                    continue
            if role is None and token.istitle():
                role = "name" if position else "opener"
            yield role or (
                "filler" if word.endswith("ly") else "word"
            ), self._doubted.get(word, 1.0)

    def _may_have_head(self, text: str) -> bool:
        prefixes = map(itemgetter(slice(STEM_LENGTHS[0])), distinct_words(text))
        return not self._head_beginnings.isdisjoint(prefixes)


def _marked_arc(
    head: Head, mark: str | None, costs: MarkCosts, target: Hashable = _PASSED
) -> Arc:
    if mark is None:
        return Arc(head, 0.0, target)
    return Arc(head._replace(marks=(*head.marks, mark)), getattr(costs, mark), target)


def _build_insult_transducer(_costs: MarkCosts) -> Transducer:
    """Tag insults and resolve their referent: the subject linked by a copula, or the person just addressed."""

    def next_topic(topic: str | None, role: str) -> str | None:
        is_predicate = topic in ("of person", "of thing", "of other")
        if role in (*_ADJECTIVES, "slur", "filler", "negation", "limiter", "intent"):
            return topic
        if role in ("copula", "determiner") and is_predicate:
            return topic
        if role == "copula":
            return {
                "addressed": "of person",
                "person": "of person",
                "thing": "of thing",
            }.get(topic, "of other")
        if role in (*_PERSON_ROLES, "opener"):
            return "addressed" if (role, topic) == ("addressee", "start") else "person"
        if role in ("determiner", "thing", "speaker"):
            return "thing"
        return "start" if role in ("pause", "quote") else None

    def resolve_referent(topic: str | None, role: str) -> str | None:
        if topic in ("of person", "addressed") or (topic, role) == ("of other", "slur"):
            return "person"
        return (
            "thing"
            if topic == "of thing"
            or (topic in ("of other", "thing") and role != "slur")
            else None
        )

    def step(topic: str | None, role: str) -> Iterator[Arc]:
        yield Arc(role, 0.0, topic if topic == _PASSED else next_topic(topic, role))
        if topic != _PASSED and role in (*_ADJECTIVES, "slur"):
            yield Arc(Head(INSULT, role, resolve_referent(topic, role)), 0.0, _PASSED)

    return Transducer("start", step)


def _build_threat_transducer(costs: MarkCosts) -> Transducer:
    """Tag harm verbs as threats, penalizing those that are not intended or commanded, or are figurative (as in sports).

    Figurative use can depend on later words, so both parses are tried and one is accepted at the end of the clause.
    """

    def next_intent(intent: str | None, role: str) -> str | None:
        if role in ("speaker", *_PERSON_ROLES):
            return "intended" if intent == "intended" else "agent"
        if role in ("intent", "reluctance"):
            return intent and "intended"
        if role in ("pause", "quote"):
            return "start"
        return None if intent == "start" else intent

    def step(state: tuple, symbol: Hashable) -> Iterator[Arc]:
        intent, cues, verb, is_figurative = state
        cues |= {symbol} & {"contest", "addressee", "body", "violence"}
        yield Arc(
            symbol,
            0.0,
            (None if verb else next_intent(intent, symbol), cues, verb, is_figurative),
        )
        if verb is None and symbol in ("harm", "rough"):
            is_intended = intent in ("intended", "start")
            head, cost, _ = _marked_arc(
                Head(THREAT, symbol), None if is_intended else "unintended", costs
            )
            for mark in (None, "figurative"):
                arc = _marked_arc(
                    head, mark, costs, (None, cues & {"contest"}, symbol, bool(mark))
                )
                yield arc._replace(cost=cost + arc.cost)

    def accepts(state: tuple) -> bool:
        _, cues, verb, is_figurative = state
        figurative_score = (
            (verb == "rough") + ("contest" in cues) - ("addressee" in cues)
        )
        return verb is None or is_figurative == (
            figurative_score > 0 and cues.isdisjoint(["body", "violence"])
        )

    return Transducer(("start", frozenset(), None, False), step, accepts)


def _build_target_transducer(costs: MarkCosts) -> Transducer:
    """Require one head per parse and bind its target. A threat's object or an adjective's noun must be a person."""

    def head_arcs(head: Head) -> Iterator[Arc]:
        no_target_mark = "untargeted"
        if head.said_of == "thing" or head.role == "adjective":
            no_target_mark = "rude" if head.role == "epithet" else "impersonal"
        if head.said_of == "person" or head.role == "slur":
            yield _marked_arc(
                head, None if head.said_of == "person" else no_target_mark, costs
            )
            return
        yield Arc(head, 0.0, (head.kind, True))
        if head.kind == INSULT:
            yield _marked_arc(head, no_target_mark, costs, (INSULT, False))

    def step(state: Hashable, symbol: Hashable) -> Iterator[Arc]:
        if isinstance(symbol, Head):
            yield from head_arcs(symbol) if state is None else []
        elif state in (None, _PASSED) or symbol in _PHRASE_ROLES[state[0]][0]:
            yield Arc(symbol, 0.0, state)
        elif (symbol in _PHRASE_ROLES[state[0]][1]) == state[1]:
            yield Arc(symbol, 0.0, _PASSED)

    return Transducer(None, step, lambda state: state in (_PASSED, (INSULT, False)))


def _build_negation_transducer(costs: MarkCosts) -> Transducer:
    """Mark heads within a negation's scope as negated. A reluctance word also negates, or cancels a prior negation."""

    def next_window(words_left: int, role: str) -> int:
        if role == "negation" or (role == "reluctance" and not words_left):
            return _NEGATION_WINDOW
        if role in ("reluctance", "limiter", "pause", "speaker"):
            return 0
        return max(words_left - (role in ("word", "slur", "harm")), 0)

    def step(state: Hashable, symbol: Hashable) -> Iterator[Arc]:
        if isinstance(symbol, Head):
            yield _marked_arc(symbol, "negated" if state else None, costs)
        else:
            yield Arc(
                symbol, 0.0, state if state == _PASSED else next_window(state, symbol)
            )

    return Transducer(0, step)


def _build_reported_speech_transducer(costs: MarkCosts) -> Transducer:
    """Mark heads after a reporting verb or inside quotes as reported, unless they are attributed to the speaker."""

    def next_state(
        subject: str | None, attribution: str | None, is_quoted: bool, role: str
    ) -> tuple:
        if role == "saying":
            return (
                subject,
                "other" if "other" in (attribution, subject) else "own",
                is_quoted,
            )
        if role == "speaker":
            subject = "speaker"
        elif subject is None or role in (*_PERSON_ROLES, "determiner"):
            subject = "other"
        return subject, attribution, is_quoted != (role == "quote")

    def step(state: Hashable, symbol: Hashable) -> Iterator[Arc]:
        if isinstance(symbol, Head):
            _, attribution, is_quoted = state
            yield _marked_arc(
                symbol,
                (
                    "reported"
                    if attribution == "other" or (is_quoted and not attribution)
                    else None
                ),
                costs,
            )
        else:
            yield Arc(
                symbol, 0.0, state if state == _PASSED else next_state(*state, symbol)
            )

    return Transducer((None, None, False), step)
