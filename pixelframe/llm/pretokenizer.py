r"""Split texts into pre-tokens for byte-level BPE without using a regular expression.

Pre-tokens are the matches of ``'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+``. With a
short lookahead encoded in each character's class, an eight-state finite-state machine can find them. Each class defines
a state transition function. Function composition is associative, so a parallel prefix scan computes all states in a
logarithmic number of array operations.
"""

from __future__ import annotations

from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelframe.llm import ragged
from pixelframe.llm.texts import character_starts, build_character_table, to_code_points

# Suffixes that can follow the apostrophe in a contraction.
_CONTRACTION_SUFFIXES = ("s", "t", "re", "ve", "m", "ll", "d")

# LAST_SPACE (a space) and LAST_BLANK (other whitespace) directly precede a non-whitespace character. SHORT_QUOTE and
# LONG_QUOTE are apostrophes followed by a one-letter and a two-letter contraction suffix, respectively.
Kind = IntEnum(
    "Kind",
    "LETTER NUMBER OTHER BLANK LAST_SPACE LAST_BLANK SHORT_QUOTE LONG_QUOTE",
    start=0,
)
State = IntEnum(
    "State",
    "BETWEEN LETTERS NUMBERS OTHERS BLANKS AFTER_SPACE ONE_TO_GO TWO_TO_GO",
    start=0,
)

_START_STATE_BY_KIND = {
    Kind.LETTER: State.LETTERS,
    Kind.NUMBER: State.NUMBERS,
    Kind.OTHER: State.OTHERS,
    Kind.BLANK: State.BLANKS,
    Kind.LAST_SPACE: State.AFTER_SPACE,
    Kind.LAST_BLANK: State.BETWEEN,
    Kind.SHORT_QUOTE: State.ONE_TO_GO,
    Kind.LONG_QUOTE: State.TWO_TO_GO,
}


def split(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the pre-tokens of all texts as byte slices, and each text's offsets into that array."""
    data, byte_offsets = ragged.from_binary(texts)
    code_points, char_offsets = to_code_points(texts)
    text_starts = char_offsets[:-1][np.diff(char_offsets) > 0]
    kinds = _classify_characters(code_points, char_offsets)

    end_states, composition, is_token_start = _build_state_machine()
    transitions = kinds.astype(composition.dtype)
    transitions[text_starts] = composition[len(Kind), kinds[text_starts]]
    previous_states = np.roll(end_states.take(_scan(transitions, composition)), 1)
    previous_states[text_starts] = State.BETWEEN
    token_starts = character_starts(data)[
        _look_up(is_token_start, previous_states, kinds)
    ]
    return ragged.to_binary(data, np.append(token_starts, len(data))), np.searchsorted(
        token_starts, byte_offsets
    )


def _transition(state: State, kind: Kind) -> tuple[State, bool]:
    """Return the next state and whether the character starts a new pre-token."""
    if state == State.TWO_TO_GO:
        return State.ONE_TO_GO, False
    if state == State.ONE_TO_GO:
        return State.BETWEEN, False
    if state in (State.AFTER_SPACE, State.OTHERS) and kind in (
        Kind.SHORT_QUOTE,
        Kind.LONG_QUOTE,
    ):
        return State.OTHERS, False
    return _START_STATE_BY_KIND[kind], state == State.BETWEEN or state not in (
        State.AFTER_SPACE,
        _START_STATE_BY_KIND[kind],
    )


@cache
def _build_state_machine() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Enumerate all transition functions: one per character kind, then a reset, then their compositions.

    Returns each function's end state when starting from ``BETWEEN``, the composition table indexed by
    ``[first, second]``, and a ``[state, kind]`` table of whether a character starts a new pre-token.
    """
    base_functions = [
        tuple(_transition(state, kind)[0] for state in State) for kind in Kind
    ] + [(State.BETWEEN,) * len(State)]
    functions = list(base_functions)
    for first in functions:
        functions.extend(
            sorted(
                {tuple(second[state] for state in first) for second in base_functions}
                - set(functions)
            )
        )
    function_ids = {function: index for index, function in enumerate(functions)}
    composition = [
        [function_ids[tuple(second[state] for state in first)] for second in functions]
        for first in functions
    ]
    return (
        np.array([function[State.BETWEEN] for function in functions], np.uint8),
        np.array(composition, np.min_scalar_type(len(functions) ** 2)),
        np.array([[_transition(state, kind)[1] for kind in Kind] for state in State]),
    )


def _scan(transitions: np.ndarray, composition: np.ndarray) -> np.ndarray:
    """Compute an inclusive prefix scan: compose adjacent pairs, scan them recursively, then fill in the rest."""
    if len(transitions) < 2:
        return transitions
    prefixes = transitions.copy()
    prefixes[1::2] = _scan(
        _look_up(composition, transitions[:-1:2], transitions[1::2]), composition
    )
    prefixes[2::2] = _look_up(composition, prefixes[1:-1:2], transitions[2::2])
    return prefixes


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)


@cache
def _build_kind_table() -> np.ndarray:
    kinds = np.where(
        build_character_table(pc.utf8_is_alpha), Kind.LETTER, Kind.OTHER
    ).astype(np.uint8)
    kinds[build_character_table(pc.utf8_is_numeric)] = Kind.NUMBER
    kinds[build_character_table(pc.utf8_is_space)] = Kind.BLANK
    # Arrow treats the four information separators as whitespace, but Unicode does not.
    kinds[0x1C:0x20] = Kind.OTHER
    return kinds


def _classify_characters(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kinds = _build_kind_table().take(code_points)
    is_whitespace = kinds == Kind.BLANK.value
    is_non_whitespace = np.append(~is_whitespace, False)
    is_non_whitespace[offsets] = False
    last_whitespace = np.flatnonzero(is_whitespace & is_non_whitespace[1:])
    kinds[last_whitespace] = np.where(
        code_points[last_whitespace] == ord(" "), Kind.LAST_SPACE, Kind.LAST_BLANK
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    n_remaining = (
        offsets[np.searchsorted(offsets, apostrophes, "right")] - apostrophes - 1
    )
    for suffix in _CONTRACTION_SUFFIXES:
        matches = apostrophes[n_remaining >= len(suffix)]
        for lookahead, letter in enumerate(suffix, 1):
            matches = matches[code_points[matches + lookahead] == ord(letter)]
        kinds[matches] = Kind.SHORT_QUOTE if len(suffix) == 1 else Kind.LONG_QUOTE
    return kinds
