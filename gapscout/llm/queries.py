"""Queries that run each corpus operator over a full table with production settings and return a flat schema.

Large outputs are reported as digests, which can be used to compare runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.llm import toxicity
from gapscout.llm.bpe import Tokenizer, encode_documents
from gapscout.llm.corpus import is_held_out, read_table, read_training_labels
from gapscout.llm.decontamination import mark_contaminated
from gapscout.llm.jaccard import ShingleConfig, find_near_duplicate_groups
from gapscout.llm.json_tokenizer import JsonTokenizer
from gapscout.llm.language import fit_text_model, identify_languages
from gapscout.llm.lexical_search import rank_documents
from gapscout.llm.neighbours import find_nearest_neighbours
from gapscout.llm.quality import score_quality
from gapscout.llm.repeats import remove_duplicate_substrings
from gapscout.llm.sharding import assign_shards
from gapscout.llm.token_store import write_token_store
from gapscout.scratch import new_temp_path

N_SHARDS = 16
QUERY_ID_MODULUS = 20
N_TOXIC_CATEGORIES = 4
NEAR_DUPLICATE_CONFIG = ShingleConfig(n_words=3, min_percent=90)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's calibrated quality score and whether its label was held out from training."""
    scores = score_quality(
        read_table(spark, folder, "documents"), read_training_labels(spark, folder)
    )
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def close_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.9 on three-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, folder, "documents"), NEAR_DUPLICATE_CONFIG
    )


def shard_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's position, size and checksum after shuffling into 16 shards of equal row count.

    The size includes a trailing separator. ``grown_shard`` is null because adding a shard would reassign most rows.
    """
    content = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    size = (F.length(content).cast("long") + 1).alias("size")
    checksum = F.crc32(content).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, folder, "documents").select("doc_id", size, checksum),
        N_SHARDS,
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "row_number",
    )


def inner_product_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each page, using a text model trained on all documents."""
    model = fit_text_model(read_table(spark, folder, "documents"))
    return identify_languages(read_table(spark, folder, "pages"), model)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    encoded = encode_documents(
        read_table(spark, folder, "documents"), Tokenizer.load(spark)
    )
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, overall and by category. Held-out labels are excluded from training."""
    documents = read_table(spark, folder, "documents")
    examples = toxicity.sample_labelled_examples(
        documents, read_training_labels(spark, folder)
    )
    chain = toxicity.fit_toxicity_chain(examples, [toxicity.TOXIC], N_TOXIC_CATEGORIES)
    return toxicity.score_toxicity(documents, chain)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove duplicated 400-byte substrings and return each document's removal counts and remaining text.

    The digest covers the kept bytes. In ``kept_text``, a character split by a removal is replaced with U+FFFD.
    """
    n_removed = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.size("removed") > 0).alias("has_repeats"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("kept_text"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that quote or paraphrase benchmark items, and report the matching items."""
    return mark_contaminated(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each benchmark item."""
    return rank_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write a temporary token store and read back each document's offset, token count and checksum."""
    documents = read_table(spark, folder, "documents")
    temp_path = new_temp_path(spark, "tokens")
    stored = write_token_store(
        documents, JsonTokenizer.load(spark), temp_path
    ).documents(as_bytes=True)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )
