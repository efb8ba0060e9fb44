"""Toxicity scoring with a classifier chain (Read, Pfahringer, Holmes and Frank 2011).

Each category has a logistic regression model over a text's words and word stems, plus the probabilities of the
preceding categories. Training uses out-of-fold predictions for these, so that later models learn how reliable the
earlier ones are on unseen texts. Spark counts the features in a bounded sample of labelled documents and selects the
informative ones. The examples are then partitioned into shards of bounded size, one task fits the chain on each
shard, and the weights are averaged (Zhang, Duchi and Wainwright 2013), so no example leaves the executors. If only
an overall label is available, categories are learned by clustering the positive examples.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.llm.arrays import (
    flatten_list_array,
    from_matrix,
    lengths_to_parent_indices,
    to_list_array,
)
from gapscout.llm.logistic import SparseRows, fit_logistic, sigmoid
from gapscout.llm.tasks import (
    Batches,
    clean_text,
    map_arrays,
    map_groups,
    map_texts,
    sum_over_partitions,
)
from gapscout.llm.words import Characters, terms
from gapscout.scratch import materialize
from gapscout.tally import ObservedMetrics

TOXIC = "toxic"
_STEM_LENGTH = 5
_N_FOLDS = 4
_L2_PENALTY = 0.1
# Scales feature values so that a word occurring once in 100 words has value 1.
_VALUE_SCALE = 10.0
# A feature is selected if its excess of positive documents has a p-value below about e**-x, for this threshold x.
_MIN_LOG_LIKELIHOOD_RATIO = 9.0
_PREFILTER_BITS = 18
_N_KMEANS_RUNS = 8
_N_KMEANS_ITERATIONS = 4


@dataclass(frozen=True)
class ToxicityChain:
    """A fitted chain: sorted feature hashes and, per category, weights for features, intercept and earlier categories."""

    categories: list[str]
    vocabulary: np.ndarray
    weights: list[np.ndarray]

    def probabilities(self, text: Column | str = "text") -> Column:
        """Return an array column with the probability of each category."""

        def predict(texts: list[str]) -> pa.Array:
            features = _vectorize_texts(texts, self.vocabulary)
            chain_inputs = np.ones((len(texts), 1))
            for weights in self.weights:
                chain_inputs = np.column_stack(
                    [
                        chain_inputs,
                        sigmoid(features.beside(chain_inputs).times(weights)),
                    ]
                )
            return from_matrix(chain_inputs[:, 1:])

        return map_texts(predict, "array<double>", text)


def score_toxicity(
    documents: DataFrame, chain: ToxicityChain, min_score: float = 0.5
) -> DataFrame:
    """Score each document, returning ``doc_id``, ``is_toxic``, the last category's ``score`` and ``categories``.

    ``categories`` maps each earlier category to its probability. Scores depend only on the full text. Null and empty
    texts score the same as any text with no in-vocabulary features. Duplicate rows get identical scores, other columns
    are ignored, and an empty input returns no rows. A very long text is processed in full, using about 40 bytes of
    memory per character.
    """
    scored = documents.select("doc_id", chain.probabilities().alias("probabilities"))
    score = F.element_at("probabilities", -1)
    earlier_categories = chain.categories[:-1]
    categories = F.map_from_arrays(
        F.lit(earlier_categories).cast("array<string>"),
        F.slice("probabilities", 1, len(earlier_categories)),
    )
    return scored.select(
        "doc_id",
        (score > min_score).alias("is_toxic"),
        score.alias("score"),
        categories.alias("categories"),
    )


def sample_labelled_examples(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = (TOXIC,),
    max_examples: int = 100_000,
) -> DataFrame:
    """Sample up to ``max_examples`` labelled ids by a hash of the id, and return their ``text`` and ``categories``.

    ``labels`` has ``doc_id`` and one 0/1 column per category. Rows with a null in any of these columns are dropped,
    conflicting labels resolve to 1, and an id with multiple texts keeps the one that sorts last.
    """
    doc_labels = labels.select(
        "doc_id", *(F.col(name).cast("int") for name in categories)
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(
        *(F.max(name).alias(name) for name in categories)
    )
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    )
    examples = documents.select("doc_id", clean_text().alias("text")).join(
        sample, "doc_id"
    )
    return examples.groupBy("doc_id", *categories).agg(F.max("text").alias("text"))


def fit_toxicity_chain(
    examples: DataFrame,
    categories: Sequence[str],
    n_learned: int = 0,
    entries_per_task: int = 500_000,
) -> ToxicityChain:
    """Fit a chain on the output of :func:`sample_labelled_examples`.

    ``categories`` are fitted in order, so the overall label should come last. Up to ``n_learned`` learned categories
    are prepended. These cluster the examples with a positive overall label by their selected features, and each is
    named after its most representative word. Examples are deduplicated by text, taking the union of their labels.
    With no examples every probability is 0.5, which flags nothing.
    """
    examples = materialize(
        examples.groupBy("text").agg(F.array(*map(F.max, categories)).alias("flags"))
    )
    vocabulary = _select_features(examples)
    is_toxic = F.element_at("flags", -1) > 0

    def to_sparse_vectors(texts: list[str]) -> pa.Array:
        rows = _vectorize_texts(texts, vocabulary)
        lengths = np.bincount(rows.rows, minlength=len(texts))
        arrays = to_list_array(rows.columns.astype(np.int32), lengths), to_list_array(
            rows.values.astype(np.float32), lengths
        )
        return pa.StructArray.from_arrays(arrays, ["columns", "values"])

    vector_col = map_texts(
        to_sparse_vectors, "columns array<int>, values array<float>"
    ).alias("row")
    vectorized = examples.select(
        F.xxhash64("text").alias("text_hash"), "flags", vector_col
    )
    observed = ObservedMetrics(vectorized, n_entries=total(F.size("row.columns") + 1))
    rows, n_shards = materialize(observed.rows), max(
        math.ceil(observed.figures()["n_entries"] / entries_per_task), 1
    )
    centroids = _fit_spherical_kmeans(
        rows.filter(is_toxic).coalesce(n_shards), len(vocabulary), n_learned
    )
    if len(centroids):
        nearest_cluster = map_arrays(
            lambda vectors: pa.array(
                _assign_clusters(_to_sparse_matrix(vectors, len(vocabulary)), centroids)
            ),
            "long",
            "row",
        )
        cluster_labels = F.array(
            *(
                (is_toxic & (F.col("nearest") == cluster)).cast("int")
                for cluster in range(len(centroids))
            )
        )
        rows = rows.withColumn("nearest", nearest_cluster).withColumn(
            "flags", F.concat(cluster_labels, "flags")
        )
        categories = [
            *_get_feature_names(
                examples.filter(is_toxic), vocabulary[centroids.argmax(axis=1)]
            ),
            *categories,
        ]
    return ToxicityChain(
        list(categories),
        vocabulary,
        _fit_averaged_classifiers(rows, len(vocabulary), len(categories), n_shards),
    )


def _fit_averaged_classifiers(
    rows: DataFrame, n_features: int, n_links: int, n_shards: int
) -> list[np.ndarray]:
    def fit_shard(shard: pa.Table) -> dict:
        shard = shard.sort_by("text_hash")
        labels = flatten_list_array(shard["flags"])[0].reshape(-1, n_links)
        folds = shard["text_hash"].to_numpy() % _N_FOLDS
        weights = np.concatenate(
            _fit_chain_classifiers(
                _to_sparse_matrix(shard["row"].combine_chunks(), n_features),
                labels,
                folds,
            )
        )
        return {"place": np.flatnonzero(weights), "weight": weights[weights != 0]}

    shards = rows.withColumn(
        "shard", F.pmod(F.hash("text_hash"), F.lit(n_shards))
    ).repartition(2 * n_shards, "shard")
    weight_sums = (
        map_groups(shards, ["shard"], fit_shard, "place long, weight double")
        .groupBy("place")
        .sum("weight")
    )
    end_offsets = np.cumsum(n_features + 1 + np.arange(n_links))
    weights = np.zeros(end_offsets[-1])
    for index, weight_sum in weight_sums.collect():
        weights[index] = weight_sum / n_shards
    return np.split(weights, end_offsets[:-1])


def _fit_spherical_kmeans(
    rows: DataFrame, n_features: int, n_clusters: int
) -> np.ndarray:
    """Return the centroids of the best of several spherical k-means runs, which share each pass over the data."""
    if not (n_clusters and n_features):
        return np.zeros((0, n_features))
    centroids = np.random.default_rng(0).random(
        (_N_KMEANS_RUNS, n_clusters, n_features)
    )

    def accumulate(sums: np.ndarray, batches: Batches) -> None:
        for features in (
            _to_sparse_matrix(batch["row"], n_features) for batch in batches
        ):
            normalized_values = (
                features.values
                / np.sqrt(np.bincount(features.rows, features.values**2))[features.rows]
            )
            for run_sums, run_centroids in zip(sums, centroids):
                np.add.at(
                    run_sums,
                    (
                        _assign_clusters(features, run_centroids)[features.rows],
                        features.columns,
                    ),
                    normalized_values,
                )

    for _ in range(_N_KMEANS_ITERATIONS):
        sums = sum_over_partitions(rows.select("row"), accumulate, centroids.shape)
        norms = np.linalg.norm(sums, axis=2)
        centroids = sums / np.maximum(norms, 1e-12)[:, :, None]
    best_run = norms.sum(axis=1).round(6).argmax()
    return centroids[best_run, norms[best_run] > 0]


def _assign_clusters(features: SparseRows, centroids: np.ndarray) -> np.ndarray:
    return np.argmax([features.times(centroid) for centroid in centroids], axis=0)


def _to_sparse_matrix(rows: pa.StructArray, n_features: int) -> SparseRows:
    (columns, lengths), (values, _) = flatten_list_array(
        rows.field("columns")
    ), flatten_list_array(rows.field("values"))
    return SparseRows(
        lengths_to_parent_indices(lengths).astype(np.int32),
        columns,
        values,
        (len(rows), n_features),
    )


def _get_feature_names(examples: DataFrame, features: np.ndarray) -> list[str]:
    """Name each feature by its 1-based position and the most common word in ``examples`` that maps to it."""

    def find_matching_words(texts: list[str]) -> pa.Array:
        words = terms(Characters(texts))
        joined = "\n".join(texts)
        matches = [[None] * len(features) for _ in texts]
        for word_index, _, feature_index in np.argwhere(
            _hash_features(texts)[0][:, :, None] == features
        ):
            matches[words.owners[word_index]][feature_index] = joined[
                words.starts[word_index] : words.stops[word_index]
            ].lower()
        return pa.array(matches, pa.list_(pa.string()))

    matched_words = examples.select(
        map_texts(find_matching_words, "array<string>").alias("words")
    )
    most_common = matched_words.agg(
        *(F.mode(F.col("words")[i], True) for i in range(len(features)))
    ).first()
    return [f"{i}_{word}" for i, word in enumerate(most_common, 1)]


def _fit_chain_classifiers(
    features: SparseRows, labels: np.ndarray, folds: np.ndarray
) -> list[np.ndarray]:
    def fit(
        chain_inputs: np.ndarray, targets: np.ndarray, train_mask: np.ndarray
    ) -> np.ndarray:
        n_documents = features.column_sums(train_mask, power=0)
        n_positive = features.column_sums(train_mask * targets, power=0)
        llr = _log_likelihood_ratio(
            n_positive,
            n_documents,
            _smoothed_positive_rate(targets[train_mask].sum(), train_mask.sum()),
        )
        return fit_logistic(
            features.with_only(llr >= _MIN_LOG_LIKELIHOOD_RATIO).beside(chain_inputs),
            targets,
            train_mask,
            _L2_PENALTY,
        )

    classifiers, chain_inputs = [], np.ones((len(folds), 1))
    for targets in labels.T:
        classifiers.append(fit(chain_inputs, targets, np.ones(len(folds), bool)))
        if len(classifiers) < labels.shape[1]:
            margins = [
                features.beside(chain_inputs).times(
                    fit(chain_inputs, targets, folds != fold)
                )
                for fold in range(_N_FOLDS)
            ]
            chain_inputs = np.column_stack(
                [chain_inputs, sigmoid(np.choose(folds, margins))]
            )
    return classifiers


def _select_features(examples: DataFrame) -> np.ndarray:
    """Select the features that are significantly overrepresented (G-test) in documents with any positive label."""

    def extract_distinct_features(texts: list[str]) -> pa.Array:
        hashes, n_words = _hash_features(texts)
        distinct = [
            np.unique_counts(doc_hashes).values
            for doc_hashes in np.split(hashes, np.cumsum(n_words)[:-1])
        ]
        return to_list_array(
            np.concatenate(distinct).view(np.int64),
            [len(doc_hashes) for doc_hashes in distinct],
        )

    def compute_llr(counts: pa.StructArray) -> pa.Array:
        return pa.array(
            _log_likelihood_ratio(
                counts.field("n_positive").to_numpy(),
                counts.field("n").to_numpy(),
                base_rate,
            )
        )

    is_positive = (F.array_max("flags") > 0).alias("is_positive")
    base_rate = _smoothed_positive_rate(
        *examples.agg(F.count_if(is_positive), F.count("*")).first()
    )
    doc_features = examples.select(
        is_positive,
        map_texts(extract_distinct_features, "array<long>").alias("features"),
    )
    counts = doc_features.select(
        "is_positive", F.explode_outer("features").alias("feature")
    ).groupBy("feature")
    counts = counts.agg(
        F.count_if("is_positive").alias("n_positive"), F.count("*").alias("n")
    )
    # Prefilter on an upper bound: a feature scores highest when it occurs only in positive documents.
    counts = counts.filter(
        F.col("feature").isNotNull()
        & (F.col("n_positive") >= _MIN_LOG_LIKELIHOOD_RATIO / -np.log(base_rate))
    )
    scored = counts.select(
        "feature",
        map_arrays(compute_llr, "double", F.struct("n_positive", "n")).alias(
            "evidence"
        ),
    )
    selected = (
        scored.filter(F.col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO)
        .select("feature")
        .toArrow()
    )
    return np.sort(selected["feature"].to_numpy().view(np.uint64))


def _smoothed_positive_rate(n_positive: int, n_documents: int) -> float:
    return (n_positive + 0.5) / (n_documents + 1)


def _log_likelihood_ratio(
    n_positive: np.ndarray, n_documents: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio of each feature's positive rate against the base rate, or 0 if it is lower."""
    rate = np.clip(n_positive / np.maximum(n_documents, 1), base_rate, 1 - 1e-12)
    return n_positive * np.log(rate / base_rate) + (n_documents - n_positive) * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _hash_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return one (word hash, stem hash) row per word, and the word count of each text."""
    words = terms(Characters(texts))
    return (
        np.column_stack([words.hashes, words.stem_hashes(_STEM_LENGTH)]),
        words.counts,
    )


def _vectorize_texts(texts: list[str], vocabulary: np.ndarray) -> SparseRows:
    """Vectorize texts as scaled square roots of relative term frequencies, which normalizes for text length."""
    hashes, n_words = _hash_features(texts)
    prefilter = np.zeros(2**_PREFILTER_BITS, bool)
    prefilter[vocabulary >> (64 - _PREFILTER_BITS)] = True
    word_indices, hash_types = np.nonzero(prefilter[hashes >> (64 - _PREFILTER_BITS)])
    columns = np.minimum(
        np.searchsorted(vocabulary, hashes[word_indices, hash_types]),
        len(vocabulary) - 1,
    )
    in_vocabulary = vocabulary[columns] == hashes[word_indices, hash_types]
    entries, counts = np.unique(
        lengths_to_parent_indices(n_words)[word_indices[in_vocabulary]] << 32
        | columns[in_vocabulary],
        return_counts=True,
    )
    values = _VALUE_SCALE * np.sqrt(counts / n_words[entries >> 32])
    return SparseRows(
        entries >> 32, entries & 0xFFFFFFFF, values, (len(texts), len(vocabulary))
    )
