"""Language-independent text statistics."""

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from gapscout.llm.arrays import from_matrix, lengths_to_parent_indices
from gapscout.llm.tasks import map_texts
from gapscout.llm.words import (
    Characters,
    Words,
    split_lines,
    split_on_whitespace,
    unicode_categories,
)

SIZE_STATISTICS = ("words", "characters_per_word", "words_per_line")
RATIO_STATISTICS = (
    "capitals",
    "digits",
    "punctuation",
    "exclamations",
    "symbols",
    "short_words",
    "words_without_letters",
    "words_said_twice_in_a_row",
    "repeated_words",
    "commonest_word",
    "repeated_lines",
)
STATISTICS = SIZE_STATISTICS + RATIO_STATISTICS

_CHAR_CLASSES = (
    _LETTER,
    _CAPITAL,
    _DIGIT,
    _SPACE,
    _PUNCTUATION,
    _EXCLAMATION,
    _SYMBOL,
) = range(7)
# Punctuation used in ordinary prose; other punctuation counts as symbols.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”„«»¿…。、，？"
_MAX_SHORT_WORD_LENGTH = 3


def text_statistics(text: Column | str = "text") -> Column:
    """Return an array column with the :data:`STATISTICS` of the full text. An empty text yields all zeros.

    Sizes are transformed with log(1 + x) and ratios with a square root to reduce skew.
    """
    return map_texts(_compute_statistics, "array<double>", text)


def _compute_statistics(texts: list[str]) -> pa.Array:
    characters = Characters(texts)
    words = split_on_whitespace(characters)
    lines = split_lines(characters)
    char_classes = _build_char_class_table().take(characters.codes)
    bin_indices = (
        lengths_to_parent_indices(characters.counts) * len(_CHAR_CLASSES) + char_classes
    )
    class_counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(_CHAR_CLASSES))
        .reshape(len(texts), -1)
        .T
    )
    n_non_space = np.maximum(characters.counts - class_counts[_SPACE], 1)
    n_words = np.maximum(words.counts, 1)
    n_lines = np.maximum(lines.counts, 1)
    letter_cumsum = np.concatenate(
        [[0], np.cumsum(char_classes <= _CAPITAL, dtype=np.int32)]
    )
    consecutive_repeats = np.flatnonzero(
        (np.diff(words.hashes) == 0) & (np.diff(words.owners) == 0)
    )
    n_repeats, max_repeats = _count_repeated_words(words)

    def word_ratio(selection: np.ndarray) -> np.ndarray:
        return np.bincount(words.owners[selection], minlength=len(texts)) / n_words

    stats = {
        "words": words.counts,
        "characters_per_word": (characters.counts - class_counts[_SPACE]) / n_words,
        "words_per_line": words.counts / n_lines,
        "capitals": class_counts[_CAPITAL] / n_non_space,
        "digits": class_counts[_DIGIT] / n_non_space,
        "punctuation": class_counts[_PUNCTUATION] / n_non_space,
        "exclamations": class_counts[_EXCLAMATION] / n_non_space,
        "symbols": class_counts[_SYMBOL] / n_non_space,
        "short_words": word_ratio(words.stops - words.starts <= _MAX_SHORT_WORD_LENGTH),
        "words_without_letters": word_ratio(
            letter_cumsum[words.stops] == letter_cumsum[words.starts]
        ),
        "words_said_twice_in_a_row": word_ratio(consecutive_repeats),
        "repeated_words": n_repeats / n_words,
        "commonest_word": max_repeats / n_words,
        "repeated_lines": _count_repeated_words(lines)[0] / n_lines,
    }
    columns = [np.log1p(stats[name]) for name in SIZE_STATISTICS] + [
        np.sqrt(stats[name]) for name in RATIO_STATISTICS
    ]
    return from_matrix(np.column_stack(columns))


def _count_repeated_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of duplicate words and the number of repeats of the most frequent word."""
    keys, counts = np.unique(
        words.owners << 40 | (words.hashes >> 24).astype(np.int64), return_counts=True
    )
    max_repeats = np.zeros(len(words.counts), np.int64)
    np.maximum.at(max_repeats, keys >> 40, counts - 1)
    return (
        words.counts - np.bincount(keys >> 40, minlength=len(max_repeats)),
        max_repeats,
    )


@cache
def _build_char_class_table() -> np.ndarray:
    categories = unicode_categories()
    major = categories.astype("S1")
    conditions = [
        categories == b"Lu",
        (major == b"L") | (major == b"M"),
        major == b"N",
        major == b"Z",
    ]
    table = np.select(conditions, [_CAPITAL, _LETTER, _DIGIT, _SPACE], _SYMBOL).astype(
        np.uint8
    )
    for chars, char_class in (
        ("\t\n\v\f\r", _SPACE),
        (_PROSE_PUNCTUATION, _PUNCTUATION),
        ("!¡！", _EXCLAMATION),
    ):
        table[[ord(char) for char in chars]] = char_class
    return table
