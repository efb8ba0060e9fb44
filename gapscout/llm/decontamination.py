"""Detect documents that quote or paraphrase benchmark items.

Each document passage is compared with the benchmark passages that share its rare terms, using the latent space from
:mod:`gapscout.llm.latent_index`. The region around each candidate is aligned with the benchmark passage by longest
common subsequence (LCS), weighted by IDF so that stop words carry little weight. A high overlap counts as a leak on
its own, while a lower one also requires the item's answer nearby. The passage's two clauses may appear in either
order. Items too short for alignment are searched by exact match in the same pass.

The corpus is scanned three times: for term weights, for the SVD and for the search. No text is shuffled. A benchmark
is partitioned only if it exceeds ``characters_per_index`` (about 35,000 items), which bounds the index size per task.
"""

import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gapscout.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    to_list_array,
)
from gapscout.llm.latent_index import (
    BLOCK_TERMS,
    TermBlocks,
    LatentIndex,
    ProbeLists,
    fit_latent_index,
    hash_terms,
)
from gapscout.llm.tasks import clean_text, map_texts, text_digest
from gapscout.llm.words import RollingHash
from gapscout.operators.skew import size_aware_join, skew_join
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df

log = logging.getLogger(__name__)

_LEAK_SCHEMA = (
    "item_id long, overlap double, has_answer boolean, cosine double, is_weak boolean"
)
_MAX_PASSAGE_TERMS = 64
# Enough overlapping passages that any quote of up to 3/4 of a passage's length is fully contained in one of them.
_BRIDGES_PER_SPLIT = 3
# The document window aligned for each candidate, as term offsets from the start of the matched passage.
_REGION_OFFSETS = np.arange(-3 * BLOCK_TERMS, 5 * BLOCK_TERMS)
_N_TRAILING_TERMS = 4
_ROWS_PER_BATCH = 2_048


@dataclass(frozen=True)
class ContaminationConfig:
    rank: int = 128
    # Minimum cosine similarity for a candidate, as a fraction of what an exact copy would score.
    min_relative_cosine: float = 0.5
    # Minimum weighted fraction of a passage's terms that must match in order, without and with the answer nearby.
    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.5
    # Shorter subsequences can match by chance, so shorter items require an exact match with the answer nearby.
    min_terms: int = 8
    # Subtracted from the overlap when the two clauses are aligned separately, which makes chance matches more likely.
    swap_penalty: float = 0.1
    characters_per_index: int = 8_000_000


def mark_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``is_contaminated``, the sorted leaked ``item_ids`` and the max ``overlap`` per document.

    See :func:`find_leaks`. Null and empty texts are clean, as are all documents if the benchmark is empty. A clean
    document has no item ids and an overlap of 0, and duplicate texts get the same result. Weak matches don't count
    as contamination and are listed in ``weak_item_ids``. Other columns are ignored, and empty input returns no rows.
    Very long texts are searched without chunking, using about 60 bytes of memory per character.
    """
    is_weak = F.col("is_weak")
    item_id = F.col("item_id")
    leaks = (
        find_leaks(documents, benchmark, rule)
        .groupBy("digest")
        .agg(
            F.array_sort(F.collect_set(F.when(~is_weak, item_id))).alias("item_ids"),
            F.max(F.when(~is_weak, F.col("overlap"))).alias("overlap"),
            F.array_sort(F.collect_set(F.when(is_weak, item_id))).alias(
                "weak_item_ids"
            ),
        )
    )
    return skew_join(
        documents.select("doc_id", text_digest().alias("digest")),
        leaks,
        "digest",
        "left",
    ).select(
        "doc_id",
        F.col("overlap").isNotNull().alias("is_contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        F.coalesce("overlap", F.lit(0.0)).alias("overlap"),
        F.coalesce("weak_item_ids", F.array()).alias("weak_item_ids"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that :func:`mark_contaminated` flags as contaminated, preserving all columns."""
    leaks = find_leaks(documents, benchmark, rule).filter(~F.col("is_weak"))
    contaminated_digests = materialize(leaks.select("digest").distinct(), leaks.count())
    rows = documents.select(text_digest().alias("digest"), F.struct("*").alias("row"))
    return size_aware_join(rows, contaminated_digests, "digest", "left_anti").select(
        "row.*"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and leaked passage, with ``doc_id``, ``digest``, ``item_id`` and match details.

    The match details are ``overlap``, ``has_answer`` and the latent ``cosine`` similarity. ``benchmark`` must have
    an integer ``item_id`` and ``text``, and may have an ``answer``. An item without one is treated as a completion
    task whose answer is its last four terms. Items are split into evenly sized passages of at most 64 terms. Each
    passage is matched independently, as are the overlapping passages that span each split point.

    An item with fewer than ``min_terms`` terms requires an exact match with its answer nearby, and has a null
    ``cosine``. ``is_weak`` is set if such an item has no answer and at most four terms, since any text could contain
    those by chance. Only items with no terms are skipped, and their count is logged.
    """
    leaks = create_literal_df(
        documents.sparkSession, [], f"digest binary, {_LEAK_SCHEMA}"
    )
    leaks = (
        documents.select("doc_id").limit(0).unionByName(leaks, allowMissingColumns=True)
    )
    n_unmatchable = 0
    for items in map(_items_to_passages, _partition_benchmark(benchmark, rule)):
        detectors = []
        if long_items := [item for item in items if len(item.terms) >= rule.min_terms]:
            detectors.append(_fit_leak_detector(documents, long_items, rule))
        if short_items := [
            item for item in items if 0 < len(item.terms) < rule.min_terms
        ]:
            detectors.append(_ShortItemDetector(short_items))
        n_unmatchable += len(items) - len(long_items) - len(short_items)
        if detectors:
            matches = F.concat(
                *(
                    map_texts(detector, f"array<struct<{_LEAK_SCHEMA}>>")
                    for detector in detectors
                )
            ).alias("found")
            matches = documents.select("doc_id", text_digest().alias("digest"), matches)
            matches = matches.select(
                "doc_id", "digest", F.inline_outer("found")
            ).filter(F.col("overlap").isNotNull())
            leaks = leaks.unionByName(materialize(matches))
    if n_unmatchable:
        log.warning(
            "%d benchmark items can't be matched, as they have no terms", n_unmatchable
        )
    return leaks


def weighted_subsequences(
    passages: np.ndarray, regions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the weighted LCS score of each row of terms in ``passages`` against the same row of ``regions``."""
    return _prefix_lcs_scores(passages, regions, weights)[-1]


def clause_subsequences(
    passages: np.ndarray, regions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the maximum sum of :func:`weighted_subsequences` over all splits of each passage into two clauses."""
    suffix_scores = _prefix_lcs_scores(passages[:, ::-1], regions[:, ::-1], weights)[
        ::-1
    ]
    return (_prefix_lcs_scores(passages, regions, weights) + suffix_scores).max(axis=0)


def _prefix_lcs_scores(
    passages: np.ndarray, regions: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    dp = np.zeros((len(regions), regions.shape[1] + 1), np.float32)
    prefix_scores = np.zeros((passages.shape[1] + 1, len(regions)), np.float32)
    for length, terms in enumerate(passages.T, 1):
        match_scores = (
            dp[:, :-1] + (regions == terms[:, None]) * weights[terms][:, None]
        )
        dp[:, 1:] = np.maximum.accumulate(np.maximum(dp[:, 1:], match_scores), axis=1)
        prefix_scores[length] = dp[:, -1]
    return prefix_scores


@dataclass(frozen=True)
class _Passage:
    item_id: int | None
    terms: np.ndarray
    answer: np.ndarray
    n_item_terms: int
    # True for completion items, whose answer is the item's own trailing terms.
    is_continued: bool

    @property
    def has_question(self) -> bool:
        return self.n_item_terms > (len(self.answer) if self.is_continued else 0)


class _LeakDetector:
    """Executor-side candidate search and verification for one benchmark partition."""

    def __init__(
        self, index: LatentIndex, passages: list[_Passage], rule: ContaminationConfig
    ):
        self._index = index
        self._passages = passages
        self._rule = rule
        self._terms = np.zeros(
            (len(passages), max(len(passage.terms) for passage in passages)), np.int32
        )
        for row, passage in zip(self._terms, passages):
            row[: len(passage.terms)] = index.vocabulary.columns[passage.terms]
        self._lists = ProbeLists(self._terms, index.idf)
        size_ratios = np.count_nonzero(self._terms, axis=1) / (2 * BLOCK_TERMS)
        self._min_cosines = rule.min_relative_cosine * np.sqrt(
            np.minimum(size_ratios, 1 / size_ratios), dtype="f4"
        )

    def __call__(self, texts: list[str]) -> pa.Array:
        blocks = self._index.blocks(texts)
        best_matches = {}
        for starts, passages, cosines in self._candidates(blocks):
            for idx, overlap in self._aligned(blocks, starts, passages):
                key = int(blocks.owners[starts[idx]]), int(passages[idx])
                first_term = int(starts[idx] - blocks.offsets[key[0]]) * BLOCK_TERMS
                best_matches[key] = max(
                    best_matches.get(key, ()),
                    (overlap, float(cosines[idx]), first_term),
                )

        leaks, text_indices = [], []
        for text_idx, keys in itertools.groupby(
            sorted(best_matches), lambda key: key[0]
        ):
            term_ids, _ = hash_terms([texts[text_idx]])
            for key in keys:
                passage, (overlap, cosine, first_term) = (
                    self._passages[key[1]],
                    best_matches[key],
                )
                has_answer = _has_answer(term_ids, first_term, passage)
                if has_answer or overlap >= self._rule.min_overlap:
                    leaks.append(
                        (passage.item_id, overlap, has_answer, round(cosine, 3), False)
                    )
                    text_indices.append(text_idx)
        return _leaks_to_arrow(leaks, text_indices, len(texts))

    def _candidates(
        self, blocks: TermBlocks
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of (start blocks of corpus passages, similar benchmark passages, cosine similarities)."""
        for pairs in self._lists.visits(blocks):
            for offset in range(0, len(pairs[0]), _ROWS_PER_BATCH):
                starts, passages = (
                    indices[offset : offset + _ROWS_PER_BATCH] for indices in pairs
                )
                cosines = self._index.cosines(blocks, starts, passages)
                if (is_similar := cosines >= self._min_cosines[passages]).any():
                    yield starts[is_similar], passages[is_similar], cosines[is_similar]

    def _aligned(
        self, blocks: TermBlocks, starts: np.ndarray, passages: np.ndarray
    ) -> Iterator[tuple[int, float]]:
        """Yield (index, overlap) for each candidate whose LCS meets ``min_overlap_with_answer`` and ``min_terms``."""
        text_indices = blocks.owners[starts]
        idf = self._index.idf
        # Positions outside a text are clipped to the empty padding block before or after it.
        first = blocks.offsets[text_indices] * BLOCK_TERMS - 1
        last = blocks.offsets[text_indices + 1] * BLOCK_TERMS - 1
        regions = blocks.terms.ravel()[
            np.clip(
                starts[:, None] * BLOCK_TERMS + _REGION_OFFSETS,
                first[:, None],
                last[:, None],
            )
        ]
        terms, rule = self._terms[passages], self._rule
        total_weights = idf[terms].sum(axis=1)
        in_order = weighted_subsequences(terms, regions, idf) / total_weights
        swapped = np.zeros(len(terms))
        # Neither clause can score higher than the full passage, so twice the in-order overlap is an upper bound.
        if len(
            eligible := np.flatnonzero(
                2 * in_order - rule.swap_penalty >= rule.min_overlap_with_answer
            )
        ):
            swapped[eligible] = (
                clause_subsequences(terms[eligible], regions[eligible], idf)
                / total_weights[eligible]
                - rule.swap_penalty
            )
        swapped *= swapped > in_order
        for overlaps, align in (
            (in_order, weighted_subsequences),
            (swapped, clause_subsequences),
        ):
            if len(matched := np.flatnonzero(overlaps >= rule.min_overlap_with_answer)):
                n_terms = align(terms[matched], regions[matched], np.sign(idf))
                for idx in matched[n_terms >= rule.min_terms].tolist():
                    yield idx, round(float(overlaps[idx]), 4)


class _ShortItemDetector:
    """Executor-side exact-match search for the short items in one benchmark partition."""

    def __init__(self, items: list[_Passage]):
        self._items = defaultdict(list)
        self._hashes = defaultdict(list)
        for item in items:
            self._items[item.terms.tobytes()].append(item)
            self._hashes[len(item.terms)].extend(
                _hash_ngrams(item.terms, len(item.terms))
            )

    def __call__(self, texts: list[str]) -> pa.Array:
        term_ids, lengths = hash_terms(texts)
        offsets = lengths_to_offsets(lengths)
        text_indices = lengths_to_parent_indices(lengths)
        matches = {}
        for n_terms, hashes in self._hashes.items():
            for start in np.flatnonzero(
                np.isin(_hash_ngrams(term_ids, n_terms), hashes)
            ):
                text_idx = text_indices[start]
                text_terms = term_ids[offsets[text_idx] : offsets[text_idx + 1]]
                first_term = start - offsets[text_idx]
                ngram = text_terms[first_term : first_term + n_terms].tobytes()
                for item_idx, item in enumerate(self._items.get(ngram, ())):
                    if item.is_continued or _has_answer_outside_question(
                        text_terms, first_term, item
                    ):
                        matches[text_idx, ngram, item_idx] = (
                            item.item_id,
                            1.0,
                            True,
                            None,
                            not item.has_question,
                        )
        keys = sorted(matches)
        return _leaks_to_arrow(
            [matches[key] for key in keys], [key[0] for key in keys], len(texts)
        )


def _hash_ngrams(term_ids: np.ndarray, n_terms: int) -> np.ndarray:
    starts = np.arange(len(term_ids) - n_terms + 1)
    return RollingHash(term_ids.view(np.uint64)).between(starts, starts + n_terms)


def _leaks_to_arrow(
    leaks: list[tuple], text_indices: list[int], n_texts: int
) -> pa.Array:
    fields = {
        "item_id": pa.int64(),
        "overlap": pa.float64(),
        "has_answer": pa.bool_(),
        "cosine": pa.float64(),
    }
    structs = pa.array(leaks, pa.struct(fields | {"is_weak": pa.bool_()}))
    return to_list_array(
        structs, np.bincount(np.array(text_indices, int), minlength=n_texts)
    )


def _fit_leak_detector(
    documents: DataFrame, items: list[_Passage], rule: ContaminationConfig
) -> _LeakDetector:
    passages, bridges = [], []
    for item in items:
        chunks = np.array_split(
            item.terms, math.ceil(len(item.terms) / _MAX_PASSAGE_TERMS)
        )
        passages += [replace(item, terms=chunk) for chunk in chunks]
        for left, right in itertools.pairwise(chunks):
            shifts = np.linspace(0, len(left), _BRIDGES_PER_SPLIT + 2, dtype=int)[1:-1]
            bridges += [
                replace(item, terms=np.append(left[shift:], right[:shift]))
                for shift in shifts
            ]
    passage_terms = [passage.terms for passage in passages]
    bridge_terms = [bridge.terms for bridge in bridges]
    return _LeakDetector(
        fit_latent_index(documents, passage_terms, rule.rank, bridges=bridge_terms),
        passages + bridges,
        rule,
    )


def _has_answer(term_ids: np.ndarray, first_term: int, passage: _Passage) -> bool:
    distance = passage.n_item_terms + len(passage.answer) + len(_REGION_OFFSETS)
    return (
        passage.answer.tobytes()
        in term_ids[max(first_term - distance, 0) : first_term + distance].tobytes()
    )


def _has_answer_outside_question(
    term_ids: np.ndarray, first_term: int, item: _Passage
) -> bool:
    """Check for the answer near an exact match, excluding the question since it may contain its own answer."""
    distance = len(item.answer) + len(_REGION_OFFSETS)
    stop = first_term + len(item.terms)
    windows = (
        term_ids[max(first_term - distance, 0) : first_term],
        term_ids[stop : stop + distance],
    )
    return any(item.answer.tobytes() in window.tobytes() for window in windows)


def _partition_benchmark(
    benchmark: DataFrame, rule: ContaminationConfig
) -> Iterator[list[Row]]:
    """Yield the deduplicated items in hash partitions of about ``characters_per_index`` characters."""
    answer = (
        F.col("answer").cast("string") if "answer" in benchmark.columns else F.lit("")
    )
    item_id = F.col("item_id").cast("long")
    items = benchmark.select(
        item_id, clean_text().alias("text"), clean_text(answer).alias("answer")
    ).distinct()
    (n_characters,) = items.agg(
        F.sum(F.greatest(F.length("text") + F.length("answer"), F.lit(1)))
    ).first()
    n_partitions = math.ceil((n_characters or 0) / rule.characters_per_index)
    for partition_id in range(n_partitions):
        partition = items.filter(
            F.pmod(F.xxhash64(*items.columns), F.lit(n_partitions)) == partition_id
        )
        yield sorted(partition.collect(), key=lambda item: item.text)


def _items_to_passages(items: list[Row]) -> list[_Passage]:
    def tokenize(texts: list[str]) -> list[np.ndarray]:
        term_ids, lengths = hash_terms(texts)
        return np.split(term_ids, lengths_to_offsets(lengths)[1:-1])

    texts = tokenize([item.text for item in items])
    answers = tokenize([item.answer for item in items])
    return [
        _Passage(
            item.item_id,
            terms,
            answer if len(answer) else terms[-_N_TRAILING_TERMS:],
            len(terms),
            not len(answer),
        )
        for item, terms, answer in zip(items, texts, answers)
    ]
