"""Probabilistic automata for credential formats, inferred with ALERGIA (Carrasco and Oncina, 1994)."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import product
from math import exp, log, sqrt
from string import ascii_lowercase, ascii_uppercase, digits

# End-of-string marker, also used as the start marker in bigram counts.
BOUNDARY = "$"
# The credential alphabet, grouped into classes of symbols that tend to be interchangeable.
SYMBOL_CLASSES = (
    digits,
    "abcdef",
    ascii_lowercase[6:],
    "ABCDEF",
    ascii_uppercase[6:],
    *"+/_.=-",
    BOUNDARY,
)
SYMBOLS = "".join(SYMBOL_CLASSES)
# Smoothing: the pseudocount that covers classes unseen in a state, and the weight of the uniform prior within a class.
_CLASS_PSEUDOCOUNT = 0.05
_WITHIN_CLASS_SMOOTHING = 5


@dataclass(frozen=True)
class Automaton:
    """A transition table mapping each state and symbol to (log probability, next state). The start state is 0."""

    steps: list[dict[str, tuple[float, int]]]

    def log_likelihood(self, string: str) -> float:
        total, state = 0.0, 0
        for symbol in string + BOUNDARY:
            log_prob, state = self.steps[state][symbol]
            total += log_prob
        return total

    def length_probabilities(self, max_length: int) -> list[float]:
        """Return the probability of each string length from 0 to ``max_length``."""
        state_probs, length_probs = Counter({0: 1.0}), []
        for _ in range(max_length + 1):
            length_probs.append(
                sum(
                    mass * exp(self.steps[state][BOUNDARY][0])
                    for state, mass in state_probs.items()
                )
            )
            prev_probs, state_probs = state_probs, Counter()
            for (state, mass), symbol in product(
                prev_probs.items(), SYMBOLS.removesuffix(BOUNDARY)
            ):
                log_prob, target = self.steps[state][symbol]
                state_probs[target] += mass * exp(log_prob)
        return length_probs


class Format:
    """An inferred automaton combined with the length distribution of its examples.

    Lengths are modelled separately because merging a random body into a loop loses them. The probability of an
    unseen length is estimated from the share of examples whose length occurs only once (Good-Turing).
    """

    def __init__(self, examples: Sequence[str], significance: float):
        self._automaton = infer_automaton(examples, significance)
        length_counts = Counter(map(len, examples))
        unseen_prob = (list(length_counts.values()).count(1) + 1) / (len(examples) + 1)
        length_probs = self._automaton.length_probabilities(max(length_counts))
        self._new_length = log(unseen_prob)
        self._lengths = {
            n: log(
                unseen_prob
                + (1 - unseen_prob) * count / len(examples) / length_probs[n]
            )
            for n, count in length_counts.items()
        }

    def log_likelihood(self, string: str) -> float:
        return self._automaton.log_likelihood(string) + self._lengths.get(
            len(string), self._new_length
        )


@dataclass(eq=False)
class _State:
    counts: Counter[str] = field(default_factory=Counter)
    targets: dict[str, "_State"] = field(default_factory=dict)


def infer_automaton(examples: Iterable[str], significance: float = 0.001) -> Automaton:
    """Build a prefix tree and merge states whose suffix distributions a Hoeffding test cannot distinguish.

    Uses red-blue state merging, taking the most frequent blue (candidate) state first. It is merged into the
    compatible red (retained) state that predicts it best, or promoted to red if there is none. A fixed prefix
    therefore remains a chain of states, while a random body becomes a loop.
    """
    red_states = [_build_prefix_tree(examples)]
    while fringe := [
        (state, symbol)
        for state in red_states
        for symbol, child in state.targets.items()
        if child not in red_states
    ]:
        parent, symbol = max(fringe, key=lambda arc: arc[0].counts[arc[1]])
        blue_state = parent.targets[symbol]
        if compatible := [
            state
            for state in red_states
            if _are_compatible(state, blue_state, significance)
        ]:
            parent.targets[symbol] = max(
                compatible, key=lambda state: _log_likelihood(state, blue_state)
            )
            _merge_states(parent.targets[symbol], blue_state)
        else:
            red_states.append(blue_state)

    def build_transitions(state: _State) -> dict[str, tuple[float, int]]:
        default_target = (
            state.targets[max(state.targets, key=state.counts.get)]
            if state.targets
            else state
        )
        log_probs = _log_probabilities(state.counts)
        return {
            symbol: (
                log_probs[symbol],
                red_states.index(state.targets.get(symbol, default_target)),
            )
            for symbol in SYMBOLS
        }

    return Automaton([build_transitions(state) for state in red_states])


def build_bigram_automaton(bigram_counts: Mapping[str, int]) -> Automaton:
    """Build an automaton whose state is the previous symbol. Add-one smoothing avoids memorising rare strings."""
    states = BOUNDARY + SYMBOLS.removesuffix(BOUNDARY)

    def build_transitions(prev_symbol: str) -> dict[str, tuple[float, int]]:
        counts = Counter(
            {
                symbol: bigram_counts.get(prev_symbol + symbol, 0) + 1
                for symbol in states
            }
        )
        return {
            symbol: (log(counts[symbol] / counts.total()), state)
            for state, symbol in enumerate(states)
        }

    return Automaton([build_transitions(prev_symbol) for prev_symbol in states])


def _build_prefix_tree(examples: Iterable[str]) -> _State:
    root = _State()
    for example in sorted(examples):
        state = root
        for symbol in example:
            state.counts[symbol] += 1
            state = state.targets.setdefault(symbol, _State())
        state.counts[BOUNDARY] += 1
    return root


def _are_compatible(red_state: _State, blue_state: _State, significance: float) -> bool:
    """Check that symbol and class frequencies agree within the Hoeffding bound throughout the blue subtree."""
    stack = [(red_state, blue_state)]
    while stack:
        red, blue = stack.pop()
        red_total, blue_total = red.counts.total(), blue.counts.total()
        bound = sqrt(log(2 / significance) / 2) * (red_total**-0.5 + blue_total**-0.5)
        if bound >= 1:
            continue
        freq_diffs = {
            symbol: red.counts[symbol] / red_total - blue.counts[symbol] / blue_total
            for symbol in SYMBOLS
        }
        if any(
            abs(sum(map(freq_diffs.get, group))) > bound
            for group in (*SYMBOL_CLASSES, *SYMBOLS)
        ):
            return False
        stack += [
            (red.targets[symbol], child)
            for symbol, child in blue.targets.items()
            if symbol in red.targets
        ]
    return True


def _log_likelihood(red_state: _State, blue_state: _State) -> float:
    log_probs = _log_probabilities(red_state.counts)
    return sum(count * log_probs[symbol] for symbol, count in blue_state.counts.items())


def _merge_states(red_state: _State, blue_state: _State) -> None:
    """Merge the blue subtree into the red state, adding counts along matching paths and attaching missing branches."""
    stack = [(red_state, blue_state)]
    while stack:
        red, blue = stack.pop()
        red.counts.update(blue.counts)
        for symbol, child in blue.targets.items():
            if red.targets.setdefault(symbol, child) is not child:
                stack.append((red.targets[symbol], child))


def _log_probabilities(counts: Counter[str]) -> dict[str, float]:
    """Return smoothed log(P(class) * P(symbol | class)), so that a few examples generalise to their whole class."""
    log_probs = {}
    total = counts.total() + _CLASS_PSEUDOCOUNT * len(SYMBOL_CLASSES)
    for members in SYMBOL_CLASSES:
        class_count = sum(counts[symbol] for symbol in members)
        for symbol in members:
            conditional_prob = (
                counts[symbol] + _WITHIN_CLASS_SMOOTHING / len(members)
            ) / (class_count + _WITHIN_CLASS_SMOOTHING)
            log_probs[symbol] = log(
                (class_count + _CLASS_PSEUDOCOUNT) / total * conditional_prob
            )
    return log_probs
