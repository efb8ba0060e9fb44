"""Bag-of-words representation of documents: term frequencies over a vocabulary.

A term is a run of ASCII letters, digits and non-ASCII characters. Only ASCII letters are lowercased.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.functions.numbers import total
from gapscout.llm.arrays import lengths_to_parent_indices, to_list_array
from gapscout.llm.tasks import map_texts, map_texts_to_columns
from gapscout.llm.words import ExactWords
from gapscout.operators.ranking import with_running_total
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize

MAX_BROADCAST_BYTES = 16 * 2**20
_HASH_ENTRY_BYTES = 32
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_BAG_SCHEMA = "n_terms long, terms array<int>, counts array<int>"


def extract_terms(text: Column | str = "text") -> Column:
    """Return all terms of a text in order, including duplicates. A null text gives an empty array."""

    def tokenize_chunk(texts: list[str]) -> pa.Array:
        terms = _tokenize(texts)
        return to_list_array(terms.strings.cast(pa.string()), terms.counts)

    return map_texts(tokenize_chunk, "array<string>", text)


def build_vocabulary(terms: DataFrame) -> DataFrame:
    """Return a materialized vocabulary that maps each distinct ``term`` to an integer ID, ``term_no``."""
    vocabulary = with_running_total(
        terms.select("term").distinct(), "term_no", F.lit(1), [F.col("term")]
    )
    return materialize(vocabulary.withColumn("term_no", F.col("term_no").cast("int")))


def build_term_bags(
    documents: DataFrame,
    vocabulary: DataFrame,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``doc_id``, the sorted vocabulary IDs of its ``terms``, and their ``counts``.

    ``n_terms`` is the total term count, including out-of-vocabulary terms. Texts are read once and never shuffled.
    The vocabulary is broadcast if its estimated size is at most ``max_broadcast_bytes``, and joined otherwise.
    """
    texts = documents.select("doc_id", "text")
    (n_bytes,) = vocabulary.agg(
        total(F.octet_length("term") + _HASH_ENTRY_BYTES)
    ).first()
    return (
        _count_terms_by_broadcast(texts, vocabulary)
        if n_bytes <= max_broadcast_bytes
        else _count_terms_by_join(texts, vocabulary)
    )


def _count_terms_by_broadcast(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        vocabulary.toArrow().combine_chunks()
    )

    def count_terms(chunk: list[str]) -> dict:
        terms = _tokenize(chunk)
        vocab_indices = (
            pc.index_in(
                terms.strings, broadcast_vocab.value["term"].cast(pa.large_binary())
            )
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = vocab_indices >= 0
        term_ids = broadcast_vocab.value["term_no"].to_numpy()[vocab_indices[in_vocab]]
        doc_term_keys, counts = np.unique(
            lengths_to_parent_indices(terms.counts)[in_vocab] << 32 | term_ids,
            return_counts=True,
        )
        sizes = np.bincount(doc_term_keys >> 32, minlength=len(chunk))
        bags = {
            "terms": to_list_array(doc_term_keys.astype(np.int32), sizes),
            "counts": to_list_array(counts.astype(np.int32), sizes),
        }
        return {"n_terms": terms.counts} | bags

    return map_texts_to_columns(texts, count_terms, _BAG_SCHEMA)


def _count_terms_by_join(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    # Materialize so that task retries can't assign different IDs.
    tokenized = materialize(
        texts.select(
            "doc_id",
            extract_terms().alias("words"),
            F.monotonically_increasing_id().alias("tag"),
        )
    )
    term_counts = (
        tokenized.select("tag", F.explode("words").alias("term"))
        .groupBy("tag", "term")
        .count()
    )
    entries = F.sort_array(
        F.collect_list(F.struct("term_no", F.col("count").cast("int").alias("count")))
    )
    bags = (
        skew_join(term_counts, vocabulary, "term")
        .groupBy("tag")
        .agg(entries.alias("entries"))
    )
    doc_lengths = tokenized.select(
        "tag", "doc_id", F.size("words").cast("long").alias("n_terms")
    )
    return doc_lengths.join(bags, "tag", "left").select(
        "doc_id",
        "n_terms",
        F.coalesce("entries.term_no", F.array()).alias("terms"),
        F.coalesce("entries.count", F.array()).alias("counts"),
    )


def _tokenize(texts: list[str]) -> ExactWords:
    return ExactWords([text.encode().lower() for text in texts], _SEPARATORS)
