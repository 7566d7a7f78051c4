"""Probabilistic automata for credential formats, inferred by state merging (Carrasco and Oncina, 1994).

Transitions are labelled with character classes, so the random parts of credentials share paths in the prefix tree.
Each state also counts individual characters, so fixed prefixes are learned character by character.
"""

import math
import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np

CHAR_CLASSES = [
    string.digits,
    string.ascii_lowercase[:6],
    string.ascii_lowercase[6:],
    string.ascii_uppercase[:6],
    string.ascii_uppercase[6:],
    *"+/_.-",
]
ALPHABET = "".join(CHAR_CLASSES)
# End-of-token symbol. Every byte outside the alphabet maps to it.
END = len(ALPHABET)
BYTE_TO_SYMBOL = np.array(
    [ALPHABET.find(chr(byte)) % (END + 1) for byte in range(256)], np.uint8
)
SYMBOL_TO_CLASS = [
    class_id for class_id, chars in enumerate(CHAR_CLASSES) for _ in chars
] + [len(CHAR_CLASSES)]


@dataclass(frozen=True)
class Automaton:
    """Transition and base-2 log probability tables, indexed by state and symbol. State 0 is the initial state."""

    successors: np.ndarray
    log_chances: np.ndarray
    shortest: int
    longest: int

    def log_likelihoods(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Score each token ``symbols[start:end]``, which must be followed by ``END``. Impossible tokens get -inf."""
        scores = np.where(
            (self.shortest <= ends - starts) & (ends - starts <= self.longest),
            0.0,
            -np.inf,
        )
        tokens = np.flatnonzero(scores == 0)
        positions = starts[tokens]
        states = np.zeros(len(tokens), np.int64)
        while len(tokens):
            scores[tokens] += self.log_chances[states, symbols[positions]]
            is_active = (positions < ends[tokens]) & np.isfinite(scores[tokens])
            tokens = tokens[is_active]
            states = self.successors[states, symbols[positions]][is_active]
            positions = positions[is_active] + 1
        return scores


@dataclass(eq=False, slots=True)
class _State:
    counts: Counter = field(default_factory=Counter)
    children: dict[int, "_State"] = field(default_factory=dict)


def infer_automaton(
    tokens: Sequence[Sequence[int]], significance: float = 0.01
) -> Automaton:
    """Learn a format from encoded tokens. A smaller ``significance`` merges more states and so generalizes more."""
    states = [_build_prefix_tree(tokens)]
    margin = math.sqrt(math.log(2 / significance) / 2)
    while frontier := [
        (state, label)
        for state in states
        for label, child in state.children.items()
        if child not in states
    ]:
        parent, label = max(
            frontier, key=lambda edge: edge[0].children[edge[1]].counts.total()
        )
        candidate = parent.children[label]
        merge_target = next(
            (state for state in states if _are_compatible(state, candidate, margin)),
            None,
        )
        if merge_target:
            parent.children[label] = merge_target
            _fold(merge_target, candidate)
        else:
            states.append(candidate)
    successors = [
        [states.index(state.children.get(label, state)) for label in SYMBOL_TO_CLASS]
        for state in states
    ]
    with np.errstate(divide="ignore"):
        log_probs = np.log2([_symbol_probabilities(state) for state in states])
    return Automaton(
        np.array(successors), log_probs, min(map(len, tokens)), max(map(len, tokens))
    )


def build_bigram_automaton(counts: np.ndarray) -> Automaton:
    """Build a background model of ordinary text from bigram counts, using the previous symbol as the state.

    Each count is reduced by one (leave-one-out) because the counts include the token being scored.
    """
    smoothed = np.maximum(np.roll(counts, 1, 0) - 1, 0) + 0.5
    successors = np.tile((np.arange(END + 1) + 1) % (END + 1), (END + 1, 1))
    return Automaton(
        successors,
        np.log2(smoothed / smoothed.sum(1, keepdims=True)),
        0,
        np.iinfo(np.int64).max,
    )


def _build_prefix_tree(tokens: Sequence[Sequence[int]]) -> _State:
    root = _State()
    for token in tokens:
        state = root
        for symbol in token:
            state.counts[symbol] += 1
            state = state.children.setdefault(SYMBOL_TO_CLASS[symbol], _State())
        state.counts[END] += 1
    return root


def _transition_counts(state: _State) -> tuple[np.ndarray, np.ndarray]:
    """Return the state's outgoing transition counts per symbol and per character class."""
    symbol_counts = np.bincount(
        list(state.counts), list(state.counts.values()), END + 1
    )
    return symbol_counts, np.bincount(SYMBOL_TO_CLASS, symbol_counts)


def _are_compatible(state: _State, subtree: _State, margin: float) -> bool:
    """Return whether the frequencies of both states, and of their successors, agree within the Hoeffding bound."""
    pairs = [(state, subtree)]
    while pairs:
        left, right = pairs.pop()
        bound = margin * (left.counts.total() ** -0.5 + right.counts.total() ** -0.5)
        if bound < 1:
            frequencies = [
                np.concatenate(_transition_counts(side)) / side.counts.total()
                for side in (left, right)
            ]
            if np.abs(frequencies[0] - frequencies[1]).max() > bound:
                return False
            pairs += [
                (left.children[label], right.children[label])
                for label in left.children.keys() & right.children
            ]
    return True


def _fold(state: _State, subtree: _State) -> None:
    """Merge the counts and transitions of ``subtree`` into ``state`` and its successors."""
    pairs = [(state, subtree)]
    while pairs:
        target, source = pairs.pop()
        target.counts.update(source.counts)
        for label, child in source.children.items():
            if target.children.setdefault(label, child) is not child:
                pairs.append((target.children[label], child))


def _symbol_probabilities(state: _State) -> np.ndarray:
    """Estimate symbol probabilities from observed class frequencies, with Witten-Bell smoothing within each class."""
    symbol_counts, class_counts = _transition_counts(state)
    class_total = class_counts[SYMBOL_TO_CLASS]
    class_size = np.bincount(SYMBOL_TO_CLASS)[SYMBOL_TO_CLASS]
    n_distinct = np.maximum(
        np.bincount(SYMBOL_TO_CLASS, symbol_counts > 0)[SYMBOL_TO_CLASS], 1
    )
    return (
        class_total
        / symbol_counts.sum()
        * (symbol_counts + n_distinct / class_size)
        / (class_total + n_distinct)
    )
