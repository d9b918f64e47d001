"""Vectorized word tokenization and feature hashing for language identification."""

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np

FEATURE_BITS = 18

_WORD_SEPARATOR = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_AFFIX_LENGTH = 4


@dataclass(frozen=True)
class Words:
    """Tokens made of letters and combining marks. Digits, punctuation and case are ignored.

    Attributes:
        starts, ends: Offsets of each word in the text, in code points.
        hashes: A hash of each word's spelling.
        affixes: Feature indices, with a row per prefix or suffix length and a column per word.
        ngrams: Feature indices, with a row per n-gram length and a column per character. A
            word's columns start at its entry in `firsts` and include the trailing separator.
    """

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    affixes: np.ndarray
    ngrams: np.ndarray
    firsts: np.ndarray


class WordReader:
    """Tokenizes text into `Words`."""

    @functools.cached_property
    def _folded(self) -> np.ndarray:
        """Lookup table that lowercases letters and marks and maps the rest to the separator."""
        table = np.full(sys.maxunicode + 1, _WORD_SEPARATOR, np.uint32)
        for code_point in range(0x40000):
            if unicodedata.category(chr(code_point))[0] in "LM":
                table[code_point] = ord(chr(code_point).lower()[0])
        return table

    def read(self, text: str) -> Words:
        """Tokenize `text` and extract the features of each word."""
        code_points = self._folded.take(
            np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
        )
        in_word = code_points != _WORD_SEPARATOR
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts, ends = boundaries[::2], boundaries[1::2]
        chars = np.pad(
            code_points[1:][in_word[1:] | in_word[:-1]],
            (2, 0),
            constant_values=_WORD_SEPARATOR,
        )
        lengths = ends - starts
        offsets = np.cumsum(lengths + 1) - lengths - 1

        # Each n-gram ends at its character and never extends past the separator before the word.
        prev_chars = chars[1:-1]
        ngram_chars = [
            chars[2:],
            prev_chars,
            np.where(
                prev_chars == _WORD_SEPARATOR, np.uint32(_WORD_SEPARATOR), chars[:-2]
            ),
        ]
        ngrams = _prefix_hashes(1, ngram_chars)

        affix_offsets = [np.minimum(n, lengths) for n in range(_MAX_AFFIX_LENGTH)]
        prefixes = _prefix_hashes(2, [chars[2 + offsets + n] for n in affix_offsets])
        suffixes = _prefix_hashes(
            3, [chars[1 + offsets + lengths - n] for n in affix_offsets]
        )
        word_hashes = np.add.reduceat(ngrams[-1], offsets, dtype=np.uint32)
        affixes = feature_indices(np.concatenate([prefixes, suffixes]))
        return Words(
            starts, ends, word_hashes, affixes, feature_indices(ngrams), offsets
        )


def feature_indices(hashes: np.ndarray) -> np.ndarray:
    """Map 32-bit hashes to row indices in the weight table."""
    return hashes >> np.uint32(32 - FEATURE_BITS)


def _prefix_hashes(seed: int, char_arrays: list[np.ndarray]) -> np.ndarray:
    """Return cumulative hashes, where row n combines the first n + 1 of `char_arrays`."""
    hashes = np.empty((len(char_arrays), len(char_arrays[0])), np.uint32)
    state = np.uint32(seed << 24)
    for row, chars in zip(hashes, char_arrays):
        state = np.multiply(
            (state ^ (state >> np.uint32(15))) + chars, _HASH_MULTIPLIER, out=row
        )
    return hashes
