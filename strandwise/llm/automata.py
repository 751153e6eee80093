"""Compile regular expressions to minimal deterministic finite automata (DFAs) over bytes.

Patterns may use literals, character classes, groups, alternation, greedy quantifiers and
``(?i:...)``. Classes and case folding apply to single bytes, as in Python's ``bytes`` patterns.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from re import _parser as syntax

import numpy as np

from strandwise.errors import SettingError

# Safe as a text delimiter: this byte never occurs in UTF-8 and no pattern matches it.
SEPARATOR = b"\xff"
MAX_STATES = 50_000
MAX_PATTERNS = 63
LANE_BYTES = 256
CATEGORIES = {
    int(value[0][1]): escape
    for escape, (opcode, value) in syntax.CATEGORIES.items()
    if opcode is syntax.IN
}


@dataclass
class Automaton:
    """A table-driven DFA. State 0 is the start state, and bit i of ``accepts`` flags pattern i."""

    classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray

    def scan(self, data: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the bytes that reach an accepting state, and the pattern masks.

        The input is split into lanes that run in lockstep, each speculatively beginning in the
        start state. Each lane's actual end state is then propagated into the next lane until it
        converges with the speculated states.
        """
        n_lanes = len(data) // LANE_BYTES + 1
        padded = data.ljust(n_lanes * LANE_BYTES, SEPARATOR).translate(self.classes)
        symbols = np.frombuffer(padded, np.uint8).reshape(n_lanes, LANE_BYTES).T.copy()
        width = self.transitions.shape[1]
        table = self.transitions.ravel() * width
        states = np.empty(symbols.shape, np.int32)
        state = 0
        for step in range(LANE_BYTES):
            states[step] = state = table[state + symbols[step]]

        lane = np.arange(1, n_lanes)
        step = 0
        state = state[:-1]
        while lane.size:
            state = table[state + symbols[step, lane]]
            mispredicted = state != states[step, lane]
            states[step, lane] = state
            step = (step + 1) % LANE_BYTES
            if step == 0:
                lane = lane + 1
                mispredicted &= lane < n_lanes
            lane = lane[mispredicted]
            state = state[mispredicted]

        # Accepting states have the highest IDs.
        step, lane = np.divmod(
            np.flatnonzero(states >= np.sum(self.accepts == 0) * width), n_lanes
        )
        return lane * LANE_BYTES + step, self.accepts[states[step, lane] // width]

    @cached_property
    def _steps(self) -> tuple[list[list[int]], list[int]]:
        """The byte-indexed transition table, with -1 for the dead state, and the accept masks."""
        is_sink = (self.transitions == np.arange(len(self.accepts))[:, None]).all(
            axis=1
        )
        state_ids = np.where(
            is_sink & (self.accepts == 0), -1, np.arange(len(self.accepts))
        )
        return (
            state_ids[self.transitions[:, list(self.classes)]].tolist(),
            self.accepts.tolist(),
        )

    def longest_match(self, data: bytes, start: int) -> int:
        """Return the end of the longest match at ``start``, or ``start`` if there is none."""
        transitions, accepts = self._steps
        state, end = 0, start
        for pos in range(start, len(data)):
            state = transitions[state][data[pos]]
            if state < 0:
                break
            if accepts[state]:
                end = pos + 1
        return end


def compile_matcher(pattern: str) -> Automaton:
    """Compile a DFA that matches ``pattern`` anchored at the first byte."""
    return _minimise(_determinise(_PositionAutomaton([pattern], backward=False)))


def compile_start_finder(patterns: Sequence[str]) -> Automaton:
    """Compile one DFA that reads text backward and accepts wherever a pattern's match starts."""
    if len(patterns) > MAX_PATTERNS:
        raise SettingError(f"one automaton takes at most {MAX_PATTERNS} patterns")
    nfa = _PositionAutomaton(patterns, backward=True)
    if any(0 in ends for ends in nfa.ends):
        raise SettingError("a pattern must not match the empty text")
    nfa.members[0][:] = True
    nfa.follow[0].add(0)
    return _minimise(_determinise(nfa))


class _PositionAutomaton:
    """A Glushkov NFA: one state per byte set in the patterns, each with its follow set."""

    def __init__(self, patterns: Sequence[str], backward: bool):
        self.backward = backward
        self.members = [np.zeros(256, bool)]
        self.follow = [set()]
        trees = [syntax.parse(pattern.encode()) for pattern in patterns]
        self.ends = [self._sequence(tree, {0}, tree.state.flags) for tree in trees]

    def _sequence(self, items: Iterable, ends: set[int], flags: int) -> set[int]:
        """Append ``items`` after the positions in ``ends`` and return the new end positions."""
        for opcode, value in list(items)[:: -1 if self.backward else 1]:
            if opcode is syntax.SUBPATTERN:
                _, add_flags, del_flags, subpattern = value
                ends = self._sequence(
                    subpattern, ends, (flags | add_flags) & ~del_flags
                )
            elif opcode is syntax.BRANCH:
                ends = set().union(
                    *[self._sequence(branch, ends, flags) for branch in value[1]]
                )
            elif opcode is syntax.MAX_REPEAT:
                ends = self._repeat(*value, ends, flags)
            else:
                ends = {self._add(_byte_set(opcode, value, flags), ends)}
        return ends

    def _repeat(
        self, min_reps: int, max_reps: int, items, ends: set[int], flags: int
    ) -> set[int]:
        unbounded = max_reps is syntax.MAXREPEAT
        for count in range(max(min_reps - 1, 0) if unbounded else max_reps):
            ends = self._sequence(items, ends, flags) | (
                ends if count >= min_reps else set()
            )
        if not unbounded:
            return ends
        loop_entry = self._add(np.zeros(256, bool), set())
        loop_ends = self._sequence(items, ends | {loop_entry}, flags) - {loop_entry}
        for position in loop_ends:
            self.follow[position] |= self.follow[loop_entry]
        return loop_ends if min_reps else loop_ends | ends

    def _add(self, byte_mask: np.ndarray, predecessors: set[int]) -> int:
        for position in predecessors:
            self.follow[position].add(len(self.members))
        self.members.append(byte_mask)
        self.follow.append(set())
        return len(self.members) - 1


def _byte_set(opcode, value, flags: int) -> np.ndarray:
    """Return a mask of the bytes matched by a single-byte pattern item."""

    def to_regex(opcode, value) -> str:
        match opcode:
            case syntax.LITERAL:
                return rf"\x{value:02x}"
            case syntax.NOT_LITERAL:
                return rf"[^\x{value:02x}]"
            case syntax.RANGE:
                return rf"\x{value[0]:02x}-\x{value[1]:02x}"
            case syntax.CATEGORY:
                return CATEGORIES[value]
            case syntax.NEGATE:
                return "^"
            case syntax.ANY:
                return "."
            case syntax.IN:
                return f"[{''.join(to_regex(*item) for item in value)}]"
        raise SettingError(f"an automaton cannot express {opcode} in a pattern")

    byte_mask = np.zeros(256, bool)
    alphabet = bytes(range(256)).replace(SEPARATOR, b"")
    byte_mask[
        list(b"".join(re.findall(to_regex(opcode, value).encode(), alphabet, flags)))
    ] = True
    return byte_mask


def _determinise(nfa: _PositionAutomaton) -> Automaton:
    """Convert an NFA to a DFA by subset construction over byte equivalence classes."""
    columns, classes = np.unique(np.array(nfa.members).T, axis=0, return_inverse=True)
    positions_by_class = [
        frozenset(np.flatnonzero(column).tolist()) for column in columns
    ]
    subsets = [frozenset({0})]
    state_ids = {frozenset({0}): 0}
    transitions = []
    for subset in subsets:
        reachable = set().union(*[nfa.follow[position] for position in subset])
        targets = [positions & reachable for positions in positions_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > MAX_STATES:
            raise SettingError(
                "the patterns need too many states; use fewer counted repeats"
            )
        transitions.append([state_ids[target] for target in targets])
    accepts = [
        sum(1 << bit for bit, ends in enumerate(nfa.ends) if subset & ends)
        for subset in subsets
    ]
    return Automaton(
        bytes(classes.ravel().tolist()), np.array(transitions), np.array(accepts)
    )


def _minimise(dfa: Automaton) -> Automaton:
    """Minimise a DFA with Moore's algorithm: partition by accept mask, then by transitions."""
    blocks, n_blocks = dfa.accepts, 0
    while True:
        signatures = np.column_stack([blocks, blocks[dfa.transitions]])
        _, first_idx, blocks = np.unique(
            signatures, axis=0, return_index=True, return_inverse=True
        )
        if len(first_idx) == n_blocks:
            break
        n_blocks = len(first_idx)
    order = np.lexsort((dfa.accepts[first_idx], first_idx != 0))
    state_ids = np.argsort(order)[blocks.ravel()]
    first_idx = first_idx[order]
    transitions = state_ids[dfa.transitions[first_idx]]
    return Automaton(dfa.classes, transitions, dfa.accepts[first_idx])
