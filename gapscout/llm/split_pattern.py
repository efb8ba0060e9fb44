"""Regex pre-tokenization, matching how byte-level vocabularies split their training text.

Python's ``re`` does not support Unicode categories and treats four more characters as whitespace than Unicode does.
Character classes are therefore expanded from Arrow's tables, so Arrow's Unicode version defines what a letter is.
"""

import re
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Pre-tokenization pattern used by public byte-level vocabularies. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Unicode's White_Space property.
_WHITESPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_ESCAPE_PATTERN = r"\\p\{\w+\}|\\."
_MAX_BMP_CODE_POINT = 0xFFFF


def pretokenize(text: str, pattern: str = SPLIT_PATTERN) -> list[str]:
    r"""Return all matches of ``pattern``, which must have no capturing groups and may use ``\p{L}`` and ``\p{N}``."""
    # Character classes within the Basic Multilingual Plane compile to a bitmap; beyond it, ranges are scanned linearly.
    is_bmp = len(text.encode("utf-16-le")) == 2 * len(text)
    return _compile_pattern(
        pattern, _MAX_BMP_CODE_POINT if is_bmp else sys.maxunicode
    ).findall(text)


@cache
def _compile_pattern(pattern: str, last_code: int) -> re.Pattern:
    characters = pa.array(
        (
            chr(code) if not 0xD800 <= code <= 0xDFFF else ""
            for code in range(last_code + 1)
        ),
        "utf8",
    )

    def to_char_ranges(is_member: pa.Array) -> str:
        boundaries = np.flatnonzero(
            np.diff(
                is_member.to_numpy(zero_copy_only=False), prepend=False, append=False
            )
        )
        return "".join(
            f"{chr(start)}-{chr(stop - 1)}" for start, stop in boundaries.reshape(-1, 2)
        )

    class_ranges = {
        r"\p{L}": to_char_ranges(pc.utf8_is_alpha(characters)),
        r"\p{N}": to_char_ranges(pc.utf8_is_numeric(characters)),
        r"\s": _WHITESPACE,
    }
    standalone_classes = {
        name: f"[{ranges}]" for name, ranges in class_ranges.items()
    } | {r"\S": f"[^{_WHITESPACE}]"}

    def expand_escapes(match: re.Match) -> str:
        return standalone_classes.get(match[0]) or re.sub(
            _ESCAPE_PATTERN,
            lambda escape: class_ranges.get(escape[0], escape[0]),
            match[0],
        )

    return re.compile(
        re.sub(rf"{_ESCAPE_PATTERN}|\[(?:\\.|[^]\\])*\]", expand_escapes, pattern)
    )
