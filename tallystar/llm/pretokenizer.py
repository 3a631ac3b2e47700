r"""Regex-free pre-tokenization: split texts into the pieces that byte-level BPE encodes independently.

The pieces are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that encodes the limited lookahead the pattern needs. Each
class maps to a transition function of an eight-state DFA. Function composition is associative, so a prefix
scan computes the state at every position in a logarithmic number of array operations.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. LAST_BLANK (U+0020) and LAST_SPACE end a whitespace run that is followed by non-whitespace.
# QUOTE_1 and QUOTE_2 are apostrophes that start a one- or two-letter contraction.
LETTER, NUMBER, OTHER, SPACE, LAST_BLANK, LAST_SPACE, QUOTE_1, QUOTE_2 = CLASSES = (
    range(8)
)
# DFA states. OWED_1 and OWED_2 track the number of letters remaining in a contraction.
CLOSED, IN_LETTERS, IN_NUMBER, IN_OTHER, IN_SPACE, AFTER_BLANK, OWED_1, OWED_2 = (
    STATES
) = range(8)

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Code points with the Unicode White_Space property.
WHITESPACE_CODE_POINTS = [
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]


def _transition(state: int, char_class: int) -> tuple[int, bool]:
    """Return the next state for a code point of the given class, and whether that code point starts a piece."""
    if state in (OWED_1, OWED_2):
        return (CLOSED if state == OWED_1 else OWED_1), False
    if char_class in (QUOTE_1, QUOTE_2) and state not in (IN_OTHER, AFTER_BLANK):
        return (OWED_1 if char_class == QUOTE_1 else OWED_2), True
    if char_class in (LAST_BLANK, LAST_SPACE):
        return (AFTER_BLANK if char_class == LAST_BLANK else CLOSED), True
    next_state = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER, SPACE: IN_SPACE}.get(
        char_class, IN_OTHER
    )
    return next_state, state not in (next_state, AFTER_BLANK)


def _build_class_table() -> np.ndarray:
    """Map each code point to its context-free class using Arrow's Unicode tables, which are newer than Python's."""
    characters = pa.array(
        list(
            np.arange(sys.maxunicode + 1, dtype="<u4")
            .tobytes()
            .decode("utf-32-le", "replace")
        )
    )
    table = np.full(len(characters), OTHER, np.uint8)
    table[pc.utf8_is_alpha(characters).to_numpy(zero_copy_only=False)] = LETTER
    table[pc.utf8_is_numeric(characters).to_numpy(zero_copy_only=False)] = NUMBER
    table[WHITESPACE_CODE_POINTS] = SPACE
    return table


def _build_transition_functions() -> list[tuple[int, ...]]:
    """Enumerate all reachable transition functions: the constants first, then those generated by the classes."""
    functions = [(state,) * len(STATES) for state in STATES] + [tuple(STATES)]
    for function in functions:
        successors = (
            tuple(_transition(state, char_class)[0] for state in function)
            for char_class in CLASSES
        )
        functions.extend(
            successor
            for successor in dict.fromkeys(successors)
            if successor not in functions
        )
    return functions


class Pretokenizer:
    """Table-driven DFA pre-tokenizer. The ID of each constant transition function equals the state it returns."""

    def __init__(self) -> None:
        functions = _build_transition_functions()
        function_ids = {function: index for index, function in enumerate(functions)}
        self.classes = _build_class_table()
        self.opens = np.array(
            [
                [_transition(state, char_class)[1] for char_class in CLASSES]
                for state in STATES
            ]
        )
        self.first_state = np.array(
            [_transition(CLOSED, char_class)[0] for char_class in CLASSES], np.uint16
        )
        self.function_of = np.array(
            [
                function_ids[
                    tuple(_transition(state, char_class)[0] for state in STATES)
                ]
                for char_class in CLASSES
            ],
            np.uint16,
        )
        self.composed = np.array(
            [
                [
                    function_ids[tuple(second[state] for state in first)]
                    for second in functions
                ]
                for first in functions
            ],
            np.uint16,
        )

    def piece_bounds(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the pieces in a batch of UTF-8 texts. Pieces never cross text boundaries."""
        code_points = np.frombuffer(data.decode().encode("utf-32-le"), "<u4")
        byte_positions = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        offsets = np.unique(np.searchsorted(byte_positions, text_offsets))
        char_classes = self._classify(code_points, offsets)

        functions = self.function_of.take(char_classes)
        # Start each text with a constant function, so every prefix composition is constant and its ID is a state.
        functions[offsets[:-1]] = self.first_state[char_classes[offsets[:-1]]]
        prev_states = np.roll(self._scan(functions), 1)
        prev_states[offsets[:-1]] = CLOSED
        return np.append(
            byte_positions.compress(
                self.opens.take(prev_states * len(CLASSES) + char_classes)
            ),
            len(data),
        )

    def _classify(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        char_classes = self.classes.take(code_points)
        is_space = char_classes == SPACE
        is_run_end = is_space & ~np.roll(is_space, -1)
        is_run_end[offsets[1:] - 1] = False
        run_ends = np.flatnonzero(is_run_end)
        char_classes[run_ends] = np.where(
            code_points[run_ends] == ord(" "), LAST_BLANK, LAST_SPACE
        )

        quote_positions = np.flatnonzero(code_points == ord("'"))
        remaining_lengths = (
            offsets[np.searchsorted(offsets, quote_positions, "right")]
            - quote_positions
        )
        for contraction in CONTRACTIONS:
            matches = quote_positions[remaining_lengths > len(contraction)]
            for distance, letter in enumerate(contraction, 1):
                matches = matches[code_points[matches + distance] == ord(letter)]
            char_classes[matches] = QUOTE_1 if len(contraction) == 1 else QUOTE_2
        return char_classes

    def _scan(self, functions: np.ndarray) -> np.ndarray:
        """Compute all prefix compositions: compose adjacent pairs, scan them recursively, then fill in even indices."""
        if len(functions) < 2:
            return functions
        prefixes = functions.copy()
        prefixes[1::2] = self._scan(self._compose(functions[:-1:2], functions[1::2]))
        prefixes[2::2] = self._compose(prefixes[1:-1:2], functions[2::2])
        return prefixes

    def _compose(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        return self.composed.take(first.astype(np.intp) * len(self.composed) + second)
