"""Detect and collapse periodic runs (consecutively repeated word sequences) in scraped and generated text.

Periods below 8 are detected by comparing each word with the word one period later. Longer periods are detected one
scale at a time: periods in ``[s, 2s)`` use the minimisers (Roberts et al. 2004) of word n-grams of length ``2s``. Two
windows one period apart within a run have the same minimum, and since the n-gram is longer than the period, it
doesn't recur between them. Each pair of consecutive equal minimisers is therefore a seed, which is extended word by
word. No run is missed, the cost is near-linear in the text length, and no shuffle is needed.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gapscout.llm.arrays import splitmix64, lengths_to_offsets, to_list_array
from gapscout.llm.tasks import map_texts, map_texts_to_columns
from gapscout.llm.words import ExactWords

_WHITESPACE = b" \t\n\v\f\r"
_INITIAL_SCALE = 8
_POSITION_BITS = 32
_COLLAPSE_RESULT_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_SPANS_SCHEMA = "spans array<struct<start long, length long, period long, start_byte long, stop_byte long, phrase string>>"


@dataclass(frozen=True)
class PeriodicRunConfig:
    """Detection thresholds: a run needs at least ``min_repeats`` full periods and ``min_words`` words."""

    min_repeats: int = 4
    min_words: int = 6

    def __post_init__(self) -> None:
        if self.min_repeats < 3:
            raise ValueError("min_repeats must be at least 3")


def collapse_runs(
    documents: DataFrame, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the detected ``runs`` and the ``collapsed`` text for each row of ``documents``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span, described by its
    ``start`` (zero-based word index), ``length`` and smallest ``period``. Runs may overlap or nest, and are sorted
    by start and then period. A word is removed, along with its preceding whitespace, if it falls after the first
    period of any run that contains it; the rest of the text keeps its formatting.

    Null and empty texts have no runs and are unchanged. Duplicate rows each produce a result, other columns are
    ignored, and an empty input returns no rows. Long texts are processed whole, using about 150 bytes of memory
    per word.
    """
    result_df = documents.select(
        "doc_id",
        "text",
        map_texts(partial(_collapse_texts, rule=rule), _COLLAPSE_RESULT_SCHEMA).alias(
            "found"
        ),
    )
    collapsed = F.coalesce("found.collapsed", "text").alias("collapsed")
    return result_df.select("doc_id", "found.n_words", "found.runs", collapsed)


def with_collapsed_text(
    documents: DataFrame, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Collapse ``text`` as in :func:`collapse_runs`, preserving all rows and all other columns regardless of name."""
    collapsed = map_texts(
        lambda texts: _collapse_texts(texts, rule).field("collapsed"), "string"
    )
    return documents.withColumn("text", F.coalesce(collapsed, "text"))


def find_run_spans(
    documents: DataFrame, rule: PeriodicRunConfig = PeriodicRunConfig()
) -> DataFrame:
    """Return one row per run of :func:`collapse_runs`, for highlighting runs or counting their phrases over a corpus.

    The columns are ``doc_id``, ``start``, ``length``, ``period``, the UTF-8 byte range from ``start_byte`` to
    ``stop_byte`` (exclusive), and ``phrase``, the first period joined by single spaces. Texts without runs are omitted.
    """
    spans_df = map_texts_to_columns(
        documents.select("doc_id", "text"),
        partial(_compute_spans, rule=rule),
        _SPANS_SCHEMA,
    )
    return spans_df.select("doc_id", F.inline("spans"))


def _compute_spans(texts: list[str], rule: PeriodicRunConfig) -> dict:
    words = ExactWords([text.encode() for text in texts], _WHITESPACE)
    text_indices, starts, stops, periods = _find_runs(words, rule)
    phrases = [
        b" ".join(words.strings.slice(*first_period).to_pylist())
        for first_period in zip(starts.tolist(), periods.tolist())
    ]
    spans = {
        "start": starts - words.offsets[text_indices],
        "length": stops - starts,
        "period": periods,
        "start_byte": words.stops[starts]
        - pc.binary_length(words.strings.take(starts)).to_numpy(),
        "stop_byte": words.stops[stops - 1],
        "phrase": pa.array(phrases, pa.string()),
    }
    return {
        "spans": to_list_array(
            pa.record_batch(spans).to_struct_array(),
            np.bincount(text_indices, minlength=len(texts)),
        )
    }


def _collapse_texts(texts: list[str], rule: PeriodicRunConfig) -> pa.StructArray:
    """Return each text's word count, runs and collapsed text, which is null if there are no runs."""
    encoded = [text.encode() for text in texts]
    words = ExactWords(encoded, _WHITESPACE)
    text_indices, starts, stops, periods = _find_runs(words, rule)
    n_runs = np.bincount(text_indices, minlength=len(texts))
    collapsed = [None] * len(texts)
    byte_ranges = np.column_stack(
        [words.stops[starts + periods - 1], words.stops[stops - 1]]
    ).tolist()
    for text_idx, (start_idx, stop_idx) in enumerate(
        itertools.pairwise(lengths_to_offsets(n_runs).tolist())
    ):
        if start_idx < stop_idx:
            collapsed[text_idx] = _remove_byte_ranges(
                encoded[text_idx], byte_ranges[start_idx:stop_idx]
            )
    runs = pa.StructArray.from_arrays(
        [starts - words.offsets[text_indices], stops - starts, periods],
        ["start", "length", "period"],
    )
    columns = [
        words.counts,
        to_list_array(runs, n_runs),
        pa.array(collapsed, pa.string()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_words", "runs", "collapsed"])


def _find_runs(words: ExactWords, rule: PeriodicRunConfig) -> tuple[np.ndarray, ...]:
    """Return each run's text index, its start and stop as word offsets within the batch, and its period."""
    # Insert a unique sentinel before each text and after the last, so that no run crosses a text boundary.
    word_ids = words.strings.dictionary_encode().indices.to_numpy()
    symbols = np.insert(word_ids, words.offsets, ~np.arange(len(words.offsets)))
    text_lengths = np.repeat(words.counts, words.counts + 1)
    candidates = [_find_runs_at_lag(symbols, lag) for lag in range(1, _INITIAL_SCALE)]
    candidates += [
        _extend_seeds(symbols, positions, lags)
        for positions, lags in _generate_seeds(symbols, text_lengths, rule)
    ]
    starts, stops, periods = spans = np.hstack(candidates)
    is_long_enough = stops - starts >= np.maximum(
        rule.min_words, rule.min_repeats * periods
    )

    # Multiples of a period match the same span, so deduplicate and keep the smallest period.
    spans = np.unique(spans[:, is_long_enough], axis=1)
    runs = spans[:, np.diff(spans[:2], prepend=-1).any(axis=0)]
    starts, stops, periods = runs[:, np.lexsort((runs[2], runs[0]))]
    n_sentinels = np.searchsorted(lengths_to_offsets(words.counts + 1), starts)
    return n_sentinels - 1, starts - n_sentinels, stops - n_sentinels, periods


def _find_runs_at_lag(symbols: np.ndarray, lag: int) -> np.ndarray:
    """Return the starts, stops and periods of all maximal spans with period ``lag``."""
    edges = np.flatnonzero(
        np.diff(symbols[:-lag] == symbols[lag:], prepend=False, append=False)
    )
    return np.array([edges[::2], edges[1::2] + lag, np.full(len(edges) // 2, lag)])


def _generate_seeds(
    symbols: np.ndarray, text_lengths: np.ndarray, rule: PeriodicRunConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the positions and lags of recurring minimisers at each scale, keeping one seed per chain of nearby seeds."""
    positions = np.arange(len(text_lengths))
    hashes = splitmix64(symbols[:-1].astype(np.uint64))
    ngram_length = 1
    scale = _INITIAL_SCALE
    while (is_long_enough := text_lengths[positions] >= rule.min_repeats * scale).any():
        positions = positions[is_long_enough]
        hashes = hashes[is_long_enough]
        while ngram_length < 2 * scale:
            hashes = splitmix64(3 * hashes + np.roll(hashes, -ngram_length) + 1)
            ngram_length *= 2
        # The shortest run at this scale must fit a period, an n-gram and a window.
        minimisers = _find_minimisers(
            hashes, window=scale if rule.min_repeats > 3 else 1
        )
        minimisers = minimisers[np.argsort(hashes[minimisers], kind="stable")]
        seed_starts = positions[minimisers[:-1]]
        lags = np.diff(positions[minimisers])
        is_seed = (
            (np.diff(hashes[minimisers]) == 0) & (scale <= lags) & (lags < 2 * scale)
        )
        lags, seed_starts = np.unique([lags[is_seed], seed_starts[is_seed]], axis=1)
        is_chain_start = (np.diff(lags, prepend=0) != 0) | (
            np.diff(seed_starts, prepend=0) > ngram_length
        )
        yield seed_starts[is_chain_start], lags[is_chain_start]
        scale *= 2


def _find_minimisers(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the sorted, distinct positions of each sliding window's leftmost minimum. ``window`` must be a power of two."""
    minima = hashes << _POSITION_BITS | np.arange(len(hashes), dtype=np.uint64)
    for shift in 2 ** np.arange(window.bit_length() - 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    positions = (minima & (2**_POSITION_BITS - 1)).astype(np.int64)
    return positions[np.diff(positions, prepend=-1) != 0]


def _extend_seeds(
    symbols: np.ndarray, positions: np.ndarray, lags: np.ndarray
) -> np.ndarray:
    """Extend the seeds in both directions and return the starts, stops and periods of the maximal spans."""
    n_before = _count_matching_symbols(symbols, positions - 1, lags, -1)
    n_after = _count_matching_symbols(symbols, positions, lags, 1)
    return np.array([positions - n_before, positions + n_after + lags, lags])


def _count_matching_symbols(
    symbols: np.ndarray, positions: np.ndarray, lags: np.ndarray, direction: int
) -> np.ndarray:
    """Count the consecutive symbols from each position that match the symbol one lag later, using doubling strides."""
    n_matches = np.zeros_like(positions)
    active = np.arange(len(positions))
    stride = _INITIAL_SCALE
    while len(active):
        indices = positions[active, None] + direction * (
            n_matches[active, None] + np.arange(stride)
        )
        mismatches = symbols.take(indices, mode="clip") != symbols.take(
            indices + lags[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        n_matches[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active, stride = active[~has_mismatch], 2 * stride
    return n_matches


def _remove_byte_ranges(text: bytes, byte_ranges: list[list[int]]) -> str:
    parts, cursor = [], 0
    for start, stop in sorted(byte_ranges):
        parts.append(text[cursor:start])
        cursor = max(cursor, stop)
    return b"".join([*parts, text[cursor:]]).decode()
