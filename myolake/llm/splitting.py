"""Pre-tokenization for the byte-level vocabularies, splitting text exactly as tiktoken does.

Regex engines follow different versions of Unicode, so they disagree on whether thousands of recent
characters are letters or numbers, and would produce different token ids around them. The character
classes are therefore extracted from tiktoken's own engine and written out as explicit ranges.
"""

import functools
import re
import sys
from dataclasses import dataclass

import numpy as np
import tiktoken

# The split pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SURROGATES = range(0xD800, 0xE000)
_MAX_BMP_CODE_POINT = 0xFFFF


@dataclass(frozen=True)
class Splitter:
    """Splits text into matches of `pattern`. Every `boundary` is the start of a match."""

    pattern: re.Pattern
    boundary: re.Pattern

    def matches(self, text: str) -> list[str]:
        """Return the matches in order. Concatenating them reproduces `text`."""
        return self.pattern.findall(text)

    def next_cut(self, text: str, start: int) -> int | None:
        """Return a split offset at or after `start` that leaves all matches unchanged, or None."""
        match = self.boundary.search(text, start)
        return match.start() if match else None


@functools.cache
def byte_level_splitter() -> Splitter:
    """Build the splitter for `SPLIT_PATTERN`. Its boundary is whitespace after non-whitespace."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    letters, numbers, spaces = (
        _matching_code_points(char_class, code_points)
        for char_class in (r"\p{L}", r"\p{N}", r"\s")
    )
    others = np.setdiff1d(
        code_points, np.concatenate([letters, numbers, spaces]), assume_unique=True
    )
    run_patterns = "|".join(
        f" ?{_build_run_pattern(members)}" for members in (letters, numbers, others)
    )
    whitespace = _format_char_ranges(spaces)
    pattern = f"'s|'t|'re|'ve|'m|'ll|'d|{run_patterns}|[{whitespace}]+(?![^{whitespace}])|[{whitespace}]+"
    return Splitter(
        re.compile(pattern), re.compile(f"(?<=[^{whitespace}])[{whitespace}]")
    )


def _matching_code_points(pattern: str, code_points: np.ndarray) -> np.ndarray:
    """Return the code points that match `pattern` in tiktoken's regex engine.

    Encoding skips unmatched text, so a round trip leaves only the members of the character class.
    """
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matched_chars = encoding.decode(
        encoding.encode_ordinary(code_points.tobytes().decode("utf-32-le"))
    )
    return np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")


def _build_run_pattern(code_points: np.ndarray) -> str:
    """Build a regex that matches one or more of the given code points.

    `re` checks ranges outside the Basic Multilingual Plane (BMP) one by one, so a lookahead skips
    them for BMP characters.
    """
    bmp = _format_char_ranges(code_points[code_points <= _MAX_BMP_CODE_POINT])
    non_bmp = _format_char_ranges(code_points[code_points > _MAX_BMP_CODE_POINT])
    return rf"(?:[{bmp}]+|(?=[^\x00-\uffff])[{non_bmp}])++"


def _format_char_ranges(code_points: np.ndarray) -> str:
    """Format sorted code points as ranges for use inside a regex character class."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
