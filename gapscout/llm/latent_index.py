"""Latent semantic index for matching corpus passages against benchmark passages.

Texts are split into blocks of 16 terms, and each pair of adjacent blocks forms a passage. Passages are TF-IDF
vectors over the benchmark vocabulary, with each term counted once per block. Out-of-vocabulary terms only
contribute to a vector's norm.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame

from gapscout.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    slices_by_cost,
)
from gapscout.llm.tasks import (
    Batches,
    clean_text,
    sum_over_partitions,
    iter_text_chunks,
)
from gapscout.llm.words import Characters, terms

BLOCK_TERMS = 16
_TERM_BITS = 22
_MAX_COLUMNS = 2**15
_OVERSAMPLING = 8
# A probe (benchmark passage) is indexed under its rarest terms until they cover _LISTED_SHARE of its weight.
# It becomes a candidate for a corpus passage that matches at least _VISITING_SHARE of its weight.
_LISTED_SHARE, _VISITING_SHARE = 0.6, 0.125
_POSTINGS_PER_BATCH = 2**17


def hash_terms(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated term hashes and the term count per text."""
    # The German sharp s is the only common letter that uppercases to two letters.
    words = terms(Characters([text.replace("ß", "ss") for text in texts]))
    return (words.hashes >> (64 - _TERM_BITS)).astype(np.int64), words.counts


@dataclass(frozen=True)
class Vocabulary:
    """Maps benchmark terms to column indices starting at 2. Column 0 is padding and column 1 is out-of-vocabulary.

    The terms of a large benchmark share 32,768 columns, as in feature hashing, to bound the size of the latent basis.
    """

    ids: np.ndarray

    def __len__(self) -> int:
        return min(len(self.ids), _MAX_COLUMNS) + 2

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ids,)

    @cached_property
    def columns(self) -> np.ndarray:
        columns = np.ones(2**_TERM_BITS, np.int32)
        columns[self.ids] = np.arange(len(self.ids)) % _MAX_COLUMNS + 2
        return columns


class TermBlocks:
    """Sequences of vocabulary column indices packed into rows of 16, with a padding row after each sequence."""

    def __init__(self, columns: np.ndarray, lengths: np.ndarray):
        n_blocks = -(-lengths // BLOCK_TERMS) + 1
        self.offsets = lengths_to_offsets(n_blocks)
        self.owners = lengths_to_parent_indices(n_blocks)
        self.terms = np.zeros((self.offsets[-1], BLOCK_TERMS), np.int32)
        shifts = np.repeat(
            self.offsets[:-1] * BLOCK_TERMS - lengths_to_offsets(lengths)[:-1], lengths
        )
        self.terms.reshape(-1)[np.arange(len(columns)) + shifts] = columns
        # Index of the first block of each passage.
        self.passages = np.flatnonzero(self.terms[:, 0])
        self.distinct = np.sort(self.terms, axis=1)
        self.distinct[:, 1:] *= (self.distinct[:, 1:] != self.distinct[:, :-1]) | (
            self.distinct[:, 1:] == 1
        )

    def passage_sums(self, values: np.ndarray) -> np.ndarray:
        """For each passage, sum the rows of ``values`` that correspond to its terms."""
        sums = values.take(self.distinct[:, 0], axis=0)
        for column in self.distinct.T[1:]:
            sums += values.take(column, axis=0)
        return sums[self.passages] + sums[self.passages + 1]

    def add_to_terms(self, sums: np.ndarray, passage_values: np.ndarray) -> None:
        """Add each passage's values to the rows of its in-vocabulary terms (the transpose of :meth:`passage_sums`)."""
        block_values = np.zeros((len(self.terms), passage_values.shape[1]), np.float32)
        block_values[self.passages] += passage_values
        block_values[self.passages + 1] += passage_values
        blocks, positions = np.nonzero(self.distinct > 1)
        entries = np.sort(
            self.distinct[blocks, positions].astype(np.int64) << 32 | blocks
        )
        term_starts = np.flatnonzero(np.diff(entries >> 32, prepend=0))
        counts = np.diff(term_starts, append=len(entries))
        # Sum all terms with the same frequency in one vectorised operation.
        for count in np.unique(counts):
            starts = term_starts[counts == count]
            sums[entries[starts] >> 32] += block_values[
                entries[starts + np.arange(count)[:, None]] & 0xFFFFFFFF
            ].sum(axis=0)


class ProbeLists:
    """Inverted index of benchmark passages, used to limit each corpus passage to a few candidate comparisons."""

    def __init__(self, terms: np.ndarray, idf: np.ndarray):
        unique_terms = np.sort(terms, axis=1)
        unique_terms[:, 1:] *= unique_terms[:, 1:] != unique_terms[:, :-1]
        unique_terms = np.take_along_axis(
            unique_terms, np.argsort(-idf[unique_terms], axis=1, kind="stable"), axis=1
        )
        weights = idf[unique_terms] / idf[unique_terms].sum(axis=1, keepdims=True)
        probes, positions = np.nonzero(
            np.cumsum(weights, axis=1) - weights < _LISTED_SHARE
        )
        # Scale up the weights of probes longer than a corpus passage, which can only match part of them.
        weights *= np.maximum(
            np.count_nonzero(terms, axis=1, keepdims=True) / (2 * BLOCK_TERMS), 1
        )
        order = np.argsort(unique_terms[probes, positions], kind="stable")
        self._offsets = lengths_to_offsets(
            np.bincount(unique_terms[probes, positions], minlength=len(idf))
        )
        self._probes = probes[order]
        self._shares = weights[probes, positions][order]

    def visits(self, blocks: TermBlocks) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate pairs (corpus passage start blocks, probes) that share enough rare terms."""
        n_postings = np.diff(self._offsets)[blocks.distinct]
        for batch in slices_by_cost(n_postings.sum(axis=1), _POSTINGS_PER_BATCH):
            rows, positions = np.nonzero(n_postings[batch.start : batch.stop + 1])
            columns = blocks.distinct[rows := rows + batch.start, positions]
            postings = concat_ranges(self._offsets[columns], self._offsets[columns + 1])
            pair_keys = self._probes[postings] << 32 | np.repeat(
                rows, n_postings[rows, positions]
            )
            pairs, pair_indices = np.unique(pair_keys, return_inverse=True)
            overlaps = np.bincount(pair_indices, self._shares[postings])
            overlaps[:-1] += overlaps[1:] * (np.diff(pairs) == 1)
            candidates = pairs[
                (overlaps >= _VISITING_SHARE) & (pairs & 0xFFFFFFFF < batch.stop)
            ]
            yield candidates & 0xFFFFFFFF, candidates >> 32


@dataclass(frozen=True)
class LatentIndex:
    vocabulary: Vocabulary
    idf: np.ndarray
    # Each term's TF-IDF vector projected onto the top right singular vectors.
    term_vectors: np.ndarray
    # One row per benchmark passage, rescaled to compensate for the norm its unit vector loses in the projection.
    probes: np.ndarray

    def blocks(self, texts: list[str]) -> TermBlocks:
        ids, lengths = hash_terms(texts)
        return TermBlocks(self.vocabulary.columns.take(ids), lengths)

    def cosines(
        self, blocks: TermBlocks, starts: np.ndarray, probes: np.ndarray
    ) -> np.ndarray:
        """Estimate in latent space the cosine similarity of each passage at ``starts`` to its paired probe."""
        terms = np.hstack([blocks.distinct[starts], blocks.distinct[starts + 1]])
        vectors = sum(self.term_vectors.take(column, axis=0) for column in terms.T)
        return np.einsum("ij,ij->i", vectors, self.probes[probes]) / np.linalg.norm(
            self.idf[terms], axis=1
        )


def fit_latent_index(
    documents: DataFrame,
    passages: list[np.ndarray],
    rank: int,
    seed: int = 0,
    bridges: Sequence[np.ndarray] = (),
) -> LatentIndex:
    """Index benchmark ``passages`` (from :func:`hash_terms`) by a randomised SVD of benchmark and corpus passages.

    The benchmark and the whole corpus are weighted equally. The random test matrix is first multiplied by the
    benchmark's Gram matrix alone, which needs no corpus scan. A single pass in which each partition applies its own
    Gram matrix is then enough for a Nyström factorisation (Halko, Martinsson and Tropp 2011).

    ``bridges`` are additional passages over the same terms. Their probes are appended after those of ``passages``,
    but they are excluded from the fit because they would inflate the frequencies of their terms.
    """
    vocabulary = Vocabulary(np.unique(np.concatenate(passages)))
    texts_df = documents.select(clean_text().alias("text"))

    def iter_blocks(batches: Batches) -> Iterator[TermBlocks]:
        for batch in batches:
            for _, chunk in iter_text_chunks(batch["text"]):
                ids, lengths = hash_terms(chunk)
                yield TermBlocks(vocabulary.columns.take(ids), lengths)

    def count_blocks(counts: np.ndarray, batches: Batches) -> None:
        for blocks in iter_blocks(batches):
            counts[0] += len(blocks.passages)
            counts[1:] += np.bincount(blocks.distinct.ravel(), minlength=len(counts))[
                1:
            ]

    counts = sum_over_partitions(texts_df, count_blocks, (len(vocabulary),))
    n_passages = counts[0]
    rows = [np.unique(vocabulary.columns[passage]) for passage in passages]
    counts += np.bincount(np.concatenate(rows), minlength=len(counts))
    idf = np.log((n_passages + len(passages) + 1) / np.maximum(counts, 1)).astype(
        np.float32
    )
    idf[:2] = 0, np.median(idf[2:])
    rows += [np.unique(vocabulary.columns[bridge]) for bridge in bridges]
    weights = [idf[row] / np.linalg.norm(idf[row]) for row in rows]

    def project_benchmark(basis: np.ndarray) -> np.ndarray:
        return np.array(
            [row_weights @ basis[row] for row, row_weights in zip(rows, weights)]
        )

    def apply_benchmark_gram(basis: np.ndarray) -> np.ndarray:
        product = np.zeros(basis.shape)
        for row, row_weights, projected in zip(
            rows[: len(passages)], weights, project_benchmark(basis)
        ):
            product[row] += np.outer(row_weights, projected)
        return product

    sketch_size = min(rank + _OVERSAMPLING, len(vocabulary) - 2)
    random_basis = np.random.default_rng(seed).standard_normal(
        (len(vocabulary), sketch_size)
    )
    basis = np.pad(
        np.linalg.qr(apply_benchmark_gram(random_basis)[2:]).Q, ((2, 0), (0, 0))
    )
    weighted_basis = (basis * idf[:, None]).astype(np.float32)

    def accumulate_corpus_sketch(sums: np.ndarray, batches: Batches) -> None:
        for blocks in iter_blocks(batches):
            blocks.add_to_terms(
                sums,
                blocks.passage_sums(weighted_basis)
                / blocks.passage_sums(idf**2)[:, None],
            )

    corpus_sketch = (
        sum_over_partitions(texts_df, accumulate_corpus_sketch, basis.shape)
        * idf[:, None]
    )
    sketch = apply_benchmark_gram(basis) + corpus_sketch * len(passages) / max(
        n_passages, 1
    )
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    factor = (
        sketch @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors = np.linalg.svd(factor, full_matrices=False).U[:, :rank]

    projected = project_benchmark(singular_vectors)
    probes = projected / np.maximum((projected**2).sum(axis=1, keepdims=True), 1e-12)
    term_vectors = np.ascontiguousarray(singular_vectors * idf[:, None], np.float32)
    return LatentIndex(vocabulary, idf, term_vectors, probes.astype(np.float32))
