"""Text normalization that folds common obfuscations of a word to one canonical form."""

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from gridcast.llm import arrays
from gridcast.llm.words import code_points

# Cyrillic and Greek homoglyphs of Latin letters, plus leetspeak digits and symbols. The letter l
# maps to i because the digit 1 can replace either.
_HOMOGLYPHS = {
    "a": "аАαΑ4",
    "b": "ВΒ8",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "9",
    "h": "һНΗ",
    "i": "іІιΙıl1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "МΜ",
    "n": "Ν",
    "o": "оОοΟ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "ТτΤ7",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
_SYMBOL_SUBSTITUTIONS = {"@": "a", "$": "s", "!": "i"}

_DROPPED, _SPACE = 0, ord(" ")


@cache
def _build_folding_table() -> np.ndarray:
    """Map code points to folded forms. Leetspeak symbols are kept, as they depend on context."""
    to_latin = {
        glyph.lower(): letter
        for letter, glyphs in _HOMOGLYPHS.items()
        for glyph in glyphs
    }
    table = np.full(sys.maxunicode + 1, _SPACE, "<u4")
    for code in range(sys.maxunicode + 1):
        category = unicodedata.category(chr(code))
        if category in ("Mn", "Cf"):
            table[code] = _DROPPED
        elif category[0] in "LMN":
            base_char = unicodedata.normalize("NFKD", chr(code)).lower()[0]
            table[code] = ord(to_latin.get(base_char, base_char))
    table[list(map(ord, _SYMBOL_SUBSTITUTIONS))] = list(map(ord, _SYMBOL_SUBSTITUTIONS))
    return table


def fold_texts(texts: arrays.ArrowColumn) -> tuple[str, np.ndarray, np.ndarray]:
    """Return the folded texts as one string, along with their offsets and word counts.

    Normalizes case and width, strips accents and invisible characters, and maps homoglyphs to Latin
    letters. A leetspeak symbol becomes a letter if a letter follows it, directly or after one more
    such symbol. Everything else is a word separator. Each output text has single spaces between
    its words, plus one leading and one trailing space.
    """
    codes, offsets = code_points(texts)
    codes = _build_folding_table()[codes]
    visible = codes != _DROPPED
    codes, offsets = codes[visible], arrays.sizes_to_offsets(
        arrays.row_sums(visible, offsets)
    )

    is_symbol = np.logical_or.reduce(
        [codes == ord(symbol) for symbol in _SYMBOL_SUBSTITUTIONS]
    )
    is_letter = np.append(~is_symbol & (codes != _SPACE), False)
    for symbol, letter in _SYMBOL_SUBSTITUTIONS.items():
        indices = np.flatnonzero(codes == ord(symbol))
        in_word = is_letter[indices + 1] | (
            is_symbol[indices + 1] & is_letter[indices + 2]
        )
        codes[indices] = np.where(in_word, ord(letter), _SPACE)

    is_space = codes == _SPACE
    keep_mask = ~(is_space & np.roll(is_space, 1))
    keep_mask[offsets[:-1]] = True
    n_words = arrays.row_sums(is_space & keep_mask, offsets) - 1
    joined = codes[keep_mask].tobytes().decode("utf-32-le")
    return joined, arrays.sizes_to_offsets(arrays.row_sums(keep_mask, offsets)), n_words


def fold(phrase: str) -> str:
    """Fold a single phrase and strip the surrounding spaces."""
    return fold_texts(pa.array([phrase]))[0].strip(" ")
