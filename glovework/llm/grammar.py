"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to word classes, which a cascade of five transducers then rewrites: two emit *attacks* for
insults and threats, and three tag an attack as targeted, negated or reported. An attack is represented as a tuple of
tags, weighted by the product of its arc weights. The cascade is composed into one transducer that makes a single
transition per token.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from typing import NamedTuple

import ahocorasick

Symbol = str | tuple[str, ...]
# Maps (state, input symbol) to (next state, output symbol, weight). Every transducer starts in state 0.
Transducer = Callable[[Hashable, Symbol], tuple[Hashable, Symbol, float]]

# English words that determine clause structure. Insults are supplied by the model.
WORD_CLASSES = {
    "violence": "kill murder stab shoot strangle hurt punch slap torture burn drown",
    "intent": "will shall gonna going i'll we'll wanna want should",
    "target": "you your you're yours yourself yourselves u he she he's she's him her they they're them",
    "negation": "not never nobody neither isn't aren't wasn't weren't don't doesn't didn't won't wouldn't ain't",
    "report": "said says wrote writes called calls claimed claims quoted reported shouted told",
    "contrast": "but however yet",
    "link": "all any both each every last single one some rest of down off up",
    "quote": '" “ ” „ « »',
}
ALPHABET = (*WORD_CLASSES, "insult", "word")
TAGS = ("insult", "threat", "targeted", "negated", "reported")

# Number of words after a target or negation within which an attack is tagged.
_SCOPE_WINDOW = 4
# Threat weight multiplier per word between a violent verb and its target, and the maximum number of words counted.
_DECAY, _WEAKENING_WORDS = 0.5, 8
_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]+[\"”»]?")
_TOKEN_PATTERN = re.compile(r"[^\W\d_]+(?:'(?:t|s|re|ll)\b)?|[\"“”„«»]")


class Attack(NamedTuple):
    """A grammar match completed at `position` in the clause from `start` to `end`. Offsets are in code points."""

    start: int
    end: int
    tags: tuple[str, ...]
    weight: float
    position: int
    fade_per_char: float


class Cue(NamedTuple):
    """A word's log-odds contribution to a text's score. For words with benign uses, it decays between occurrences."""

    strength: float
    fade_per_char: float = 0.0


def insult_transducer(weight: float) -> Transducer:
    """Build a transducer that emits an attack for each insult."""
    return lambda state, symbol: (
        (state, ("insult",), weight) if symbol == "insult" else (state, symbol, 1.0)
    )


def threat_transducer(weight: float, negated_weight: float) -> Transducer:
    """Build a transducer that emits an attack for an intent followed by a violent verb and a target.

    The three may be any distance apart, as in "I will find and hurt you". An intent, and any negation adjacent to it,
    stays in scope until a contrast word or the end of the clause. Words between the verb and the target reduce the
    weight because the verb may have a different object. Linking words ("all of") are exempt.
    """

    def transition(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        if symbol == "contrast":
            return 0, symbol, 1.0
        # State: the active intent's tags, the word count since its verb, and the previous symbol if intent or negation.
        tags, gap, prev_modifier = state or ((), None, None)
        modifier = symbol if symbol in ("intent", "negation") else None
        if symbol == "target" and gap is not None:
            return (
                (tags, None, None),
                tags,
                weight * _DECAY**gap * (negated_weight if "negated" in tags else 1.0),
            )
        if {prev_modifier, modifier} == {"intent", "negation"}:
            tags, gap = ("threat", "negated"), None
        elif symbol == "intent" and prev_modifier != "intent":
            tags, gap = ("threat",), None
        elif symbol == "violence" and tags:
            gap = 0
        elif symbol != "link" and gap is not None:
            gap = min(gap + 1, _WEAKENING_WORDS)
        return (tags, gap, modifier), symbol, 1.0

    return transition


def scope_transducer(trigger: str, tag: str, weight: float) -> Transducer:
    """Build a transducer that tags attacks in the window after `trigger`. A contrast word ends the scope."""

    def transition(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        if isinstance(symbol, tuple) and state:
            return (
                (state, symbol, 1.0)
                if tag in symbol
                else (state, (*symbol, tag), weight)
            )
        return (
            (
                _SCOPE_WINDOW
                if symbol == trigger
                else 0 if symbol == "contrast" else max(state - 1, 0)
            ),
            symbol,
            1.0,
        )

    return transition


def reported_speech_transducer(weight: float) -> Transducer:
    """Build a transducer that tags attacks inside quotation marks or after a reporting verb."""

    def transition(state: Hashable, symbol: Symbol) -> tuple[Hashable, Symbol, float]:
        if isinstance(symbol, tuple) and state:
            return state, (*symbol, "reported"), weight
        if state == "quoting":
            return 0 if symbol == "quote" else state, symbol, 1.0
        return (
            {"quote": "quoting", "report": "reporting", "contrast": 0}.get(
                symbol, state
            ),
            symbol,
            1.0,
        )

    return transition


def compose(
    transducers: Sequence[Transducer], alphabet: Sequence[str]
) -> list[dict[str, tuple[int, Symbol, float]]]:
    """Compose the transducers in order and return a transition table with one entry per reachable state."""
    states = [(0,) * len(transducers)]
    state_ids, table = {states[0]: 0}, []
    for state in states:
        arcs = {}
        for input_symbol in alphabet:
            symbol = input_symbol
            next_substates = []
            weights = []
            for transducer, substate in zip(transducers, state):
                next_substate, symbol, weight = transducer(substate, symbol)
                next_substates.append(next_substate)
                weights.append(weight)
            if state_ids.setdefault(tuple(next_substates), len(states)) == len(states):
                states.append(tuple(next_substates))
            arcs[input_symbol] = (
                state_ids[tuple(next_substates)],
                symbol,
                math.prod(weights),
            )
        table.append(arcs)
    return table


class Grammar:
    """The composed transducer for an insult lexicon and per-tag weights.

    An insult ending in `*` is a stem that matches longer words.
    """

    def __init__(
        self, insults: Mapping[str, Cue], weights: Mapping[str, float]
    ) -> None:
        cascade = [
            insult_transducer(weights["insult"]),
            threat_transducer(weights["threat"], weights["negated"]),
            scope_transducer("target", "targeted", weights["targeted"]),
            scope_transducer("negation", "negated", weights["negated"]),
            reported_speech_transducer(weights["reported"]),
        ]
        self.arcs = compose(cascade, ALPHABET)
        self.lexicon = {word: ("insult", cue) for word, cue in insults.items()}
        self.lexicon |= {
            word: (symbol, Cue(1.0))
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self.stems = tuple(
            sorted(
                (word[:-1] for word in insults if word.endswith("*")),
                key=len,
                reverse=True,
            )
        )
        self.triggers = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for word in [*insults, *WORD_CLASSES["violence"].split()]:
            self.triggers.add_word(word.rstrip("*"))
        self.triggers.make_automaton()

    def attacks(self, text: str) -> Iterator[Attack]:
        """Yield all matches in `text`. Clauses without a trigger word cannot match and are skipped."""
        # Both replacements preserve offsets. The dotted capital I is the only letter that gets longer when lowercased.
        normalized = text.replace("İ", "i").replace("’", "'").lower()
        match_starts = (
            last_index + 1 - length
            for last_index, length in self.triggers.iter(normalized)
        )
        trigger_starts = [
            start
            for start in match_starts
            if not normalized[start - 1 : start].isalpha()
        ]
        if not trigger_starts:
            return
        boundaries = [
            0,
            *(match.end() for match in _CLAUSE_END_PATTERN.finditer(normalized)),
            len(normalized),
        ]
        for clause_index in sorted(
            {bisect_right(boundaries, start) for start in trigger_starts}
        ):
            start, end, state = (
                boundaries[clause_index - 1],
                boundaries[clause_index],
                0,
            )
            for token in _TOKEN_PATTERN.finditer(normalized, start, end):
                symbol, cue = self._classify(token[0])
                state, output, weight = self.arcs[state][symbol]
                if isinstance(output, tuple):
                    yield Attack(
                        start,
                        end,
                        output,
                        cue.strength * weight,
                        token.start(),
                        cue.fade_per_char * weight,
                    )

    def _classify(self, word: str) -> tuple[str, Cue | None]:
        if word not in self.lexicon:
            word = word.removesuffix("'s")
            if word not in self.lexicon and word[:-1].startswith(self.stems):
                word = next(filter(word[:-1].startswith, self.stems)) + "*"
        return self.lexicon.get(word, ("word", None))
