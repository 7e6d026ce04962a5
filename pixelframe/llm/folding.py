"""Normalize text so that obfuscated words (homoglyphs, accents, leetspeak) match their plain spellings."""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pixelframe.llm import ragged
from pixelframe.llm.texts import build_character_table, to_code_points

# Cyrillic, Greek and other homoglyphs of each Latin letter. "l" is folded to "i" because the digit "1" can
# represent either.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "вВьΒβ",
    "c": "сСς",
    "d": "ԁđ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "нНһΗ",
    "i": "lіІӏιΙıł",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "пηΝո",
    "o": "оОοΟσøօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υμս",
    "v": "ѵν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols that replace letters in leetspeak.
_LEET_SUBSTITUTIONS = dict(zip("01345789@$!", "oieastbgasi"))

_SPACE = ord(" ")
_TEXT_EDGE = ord("\n")
_DROPPED = 0
_COMBINING_MARKS = range(0x300, 0x370)


def fold_texts(texts: pa.Array) -> list[str]:
    """Return each text as normalized words separated by single spaces, with a leading and a trailing space.

    Case and homoglyphs are folded, and accents and invisible characters are removed. Leetspeak is decoded for digits
    adjacent to a letter, symbols inside a word, and one or two dollar signs at a word boundary.
    """
    code_points, offsets = to_code_points(pc.replace_substring(texts, "ß", "ss"))
    separators = np.tile([_SPACE, _TEXT_EDGE, _SPACE], len(offsets))
    folded = np.insert(
        _build_skeleton_table().take(code_points), np.repeat(offsets, 3), separators
    )
    folded = folded[folded != _DROPPED]
    _decode_leetspeak(folded)
    is_space = folded == _SPACE
    folded = folded[1:][~(is_space[1:] & is_space[:-1])]
    return folded.tobytes().decode("utf-32-le").split("\n")[1:-1]


def _decode_leetspeak(folded: np.ndarray) -> None:
    positions = np.flatnonzero((folded > _SPACE) & (folded < ord("A")))
    runs = ragged.find_run_offsets(positions - np.arange(len(positions)))
    lengths = np.diff(runs)
    n_adjacent = (folded[positions[runs[:-1]] - 1] > _SPACE).astype(int) + (
        folded[positions[runs[1:] - 1] + 1] > _SPACE
    )
    n_adjacent = np.repeat(n_adjacent, lengths)
    lengths = np.repeat(lengths, lengths)
    chars = folded[positions]
    is_digit = (chars >= ord("0")) & (chars <= ord("9"))
    is_letter = (n_adjacent == 2) | (n_adjacent == 1) & (
        is_digit | (chars == ord("$")) & (lengths <= 2)
    )
    leet_table = np.array(
        [ord(_LEET_SUBSTITUTIONS.get(chr(code), chr(code))) for code in range(ord("A"))]
    )
    folded[positions] = np.where(
        is_letter, leet_table[chars], np.where(is_digit, chars, _SPACE)
    )


@cache
def _build_skeleton_table() -> np.ndarray:
    """Map each code point to its normalized form, to a space if it is a word separator, or to zero to drop it."""
    to_latin = {
        glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
    }
    is_foldable = build_character_table(
        lambda characters: pc.match_substring_regex(
            characters, r"[\pL\pM\pN\p{So}\p{Cf}@$!]"
        )
    )
    skeletons = np.full(len(is_foldable), _SPACE, np.uint32)
    for code in np.flatnonzero(is_foldable).tolist():
        base = "".join(
            char
            for char in unicodedata.normalize("NFKD", chr(code))
            if ord(char) not in _COMBINING_MARKS
        )
        if not base or unicodedata.category(chr(code)) == "Cf":
            skeletons[code] = _DROPPED
            continue
        base = base if len(base) == 1 else chr(code)
        if unicodedata.category(base)[0] in "LMN" or base in _LEET_SUBSTITUTIONS:
            skeletons[code] = ord(
                to_latin.get(base) or to_latin.get(base.lower(), base.lower()[0])
            )
    return skeletons
