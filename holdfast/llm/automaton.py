"""A deterministic finite automaton (DFA) that finds match start offsets for multiple patterns.

The patterns are compiled in reverse and the input is scanned backwards. The state after each byte
identifies the patterns with a match starting at that byte, regardless of match length. The cost is
one table lookup per byte, independent of the number of patterns.
"""

import re
from collections.abc import Iterator, Sequence
from re import _compiler, _parser
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so it can safely delimit texts.
SEPARATOR = b"\xff"

_MAX_STATES = 50_000
_LANE_BYTES = 256
_SWEEP_BYTES = 1 << 21


class Automaton(NamedTuple):
    """A DFA stored as lookup tables. State 0 is the start state."""

    byte_class: np.ndarray
    """Column index into ``transitions`` for each byte value."""
    transitions: np.ndarray
    """Next state for each state and byte class."""
    accepts: np.ndarray
    """For each state and pattern, whether a match starts at the byte just read."""

    def match_starts(self, data: bytes) -> list[np.ndarray]:
        """Return each pattern's match start offsets in ``data``, in ascending order."""
        reversed_data = np.frombuffer(data, np.uint8)[::-1]
        accepting = self.accepts.any(axis=1)
        offsets, states, state = [np.empty(0, np.intp)], [np.empty(0, np.int32)], 0
        for start in range(0, len(data), _SWEEP_BYTES):
            trace = self._trace(
                self.byte_class[reversed_data[start : start + _SWEEP_BYTES]], state
            )
            hits = np.flatnonzero(accepting.take(trace))
            state = trace[-1]
            offsets.append(len(data) - 1 - start - hits)
            states.append(trace[hits])
        offsets, states = np.concatenate(offsets)[::-1], np.concatenate(states)[::-1]
        return [offsets[mask] for mask in self.accepts[states].T]

    def _trace(self, classes: np.ndarray, initial_state: int) -> np.ndarray:
        """Return the DFA state after each byte.

        The input is split into vectorized lanes that all run speculatively from state 0. Each lane
        is then rerun from its actual initial state until the two runs converge.
        """
        table = self.transitions.ravel()
        width = self.transitions.shape[1]
        size = len(classes)
        lanes = (
            np.pad(classes, (0, -size % _LANE_BYTES)).reshape(-1, _LANE_BYTES).T.copy()
        )
        steps = np.empty(lanes.shape, np.int32)
        states = np.zeros(lanes.shape[1], np.int32)
        for step, column in enumerate(lanes):
            steps[step] = states = table.take(states * width + column)
        trace = steps.T.ravel()[:size]

        for pos in range(0, size, _LANE_BYTES):
            state = trace[pos - 1] if pos else initial_state
            while (
                pos < size
                and (state := table[state * width + classes[pos]]) != trace[pos]
            ):
                trace[pos] = state
                pos += 1
        return trace


def compile_automaton(patterns: Sequence[str]) -> Automaton:
    """Compile byte patterns without anchors, lookarounds or backreferences into a minimal DFA."""
    nfa = _PositionNFA()
    finals = [nfa.append(_parser.parse(pattern.encode()), {0}) for pattern in patterns]
    if any(0 in final for final in finals):
        raise ValueError("A pattern must not match the empty text")

    # Bytes that are equivalent in every pattern share a transition table column.
    classes, byte_class = np.unique(
        np.array(nfa.matches).T, axis=0, return_inverse=True
    )
    positions_by_class = [frozenset(np.flatnonzero(mask).tolist()) for mask in classes]
    subsets, transitions = zip(*_subset_construction(nfa.follows, positions_by_class))
    accepts = np.array(
        [[not final.isdisjoint(subset) for final in finals] for subset in subsets]
    )
    return Automaton(
        byte_class.astype(np.uint8), *_minimise(np.array(transitions), accepts)
    )


class _PositionNFA:
    """A combined NFA for the reversed patterns, with one state per byte position."""

    def __init__(self):
        self.matches = [np.zeros(256, bool)]
        self.follows = [set()]

    def append(
        self, pattern: _parser.SubPattern, ends: set[int], flags: int | None = None
    ) -> set:
        """Append the reversed ``pattern`` after ``ends`` and return the new end positions."""
        flags = pattern.state.flags if flags is None else flags
        for op, value in reversed(pattern):
            if op in (_parser.LITERAL, _parser.NOT_LITERAL, _parser.IN, _parser.ANY):
                regex = _compiler.compile(
                    _parser.SubPattern(_parser.State(), [(op, value)]), flags
                )
                ends = self._position(regex, ends)
            elif op is _parser.SUBPATTERN:
                _, add_flags, del_flags, body = value
                ends = self.append(body, ends, (flags | add_flags) & ~del_flags)
            elif op is _parser.BRANCH:
                ends = set().union(
                    *(self.append(branch, ends, flags) for branch in value[1])
                )
            elif op in (_parser.MAX_REPEAT, _parser.MIN_REPEAT):
                ends = self._repeat(*value, ends, flags)
            else:
                raise ValueError(f"A finite automaton cannot scan for {op}")
        return ends

    def _position(self, byte_regex: re.Pattern, ends: set[int]) -> set[int]:
        all_bytes = (bytes([value]) for value in range(256))
        self.matches.append(
            [b != SEPARATOR and bool(byte_regex.match(b)) for b in all_bytes]
        )
        self.follows.append(set())
        for end in ends:
            self.follows[end].add(len(self.follows) - 1)
        return {len(self.follows) - 1}

    def _repeat(
        self, min_count: int, max_count: int, body, ends: set[int], flags: int
    ) -> set[int]:
        for _ in range(min_count):
            ends = self.append(body, ends, flags)
        if max_count != _parser.MAXREPEAT:
            for _ in range(max_count - min_count):
                ends = ends | self.append(body, ends, flags)
            return ends
        # A dummy position that never matches collects the loop's entry transitions.
        (entry,) = self._position(re.compile(b"(?!)"), set())
        ends = ends | self.append(body, {entry}, flags) - {entry}
        for end in ends:
            self.follows[end] |= self.follows[entry]
        return ends


def _subset_construction(
    follows: list[set[int]], positions_by_class: list[frozenset[int]]
) -> Iterator[tuple[frozenset[int], list[int]]]:
    """Yield each reachable position set and its transitions. A match may start at any byte."""
    subsets = [frozenset()]
    state_ids = {subsets[0]: 0}
    for subset in subsets:
        reachable = follows[0].union(*(follows[position] for position in subset))
        targets = [positions & reachable for positions in positions_by_class]
        for target in targets:
            if state_ids.setdefault(target, len(subsets)) == len(subsets):
                subsets.append(target)
        if len(subsets) > _MAX_STATES:
            raise ValueError(
                "The patterns need too many states; use fewer counted repeats"
            )
        yield subset, [state_ids[target] for target in targets]


def _minimise(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge equivalent states using Moore's partition refinement."""
    signature, num_blocks = accepts, 0
    while True:
        _, first_idx, block = np.unique(
            signature, axis=0, return_index=True, return_inverse=True
        )
        if len(first_idx) == num_blocks:
            break
        signature = np.column_stack([block, block[transitions]])
        num_blocks = len(first_idx)
    # Number blocks by their first member so that the start state remains 0.
    state_ids = np.argsort(np.argsort(first_idx))
    representatives = np.sort(first_idx)
    return (
        state_ids[block[transitions[representatives]]].astype(np.int32),
        accepts[representatives],
    )
