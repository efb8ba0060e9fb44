"""From raw documents to token ids: filter by quality, deduplicate, decontaminate, redact and encode.

    spark-submit --conf spark.checkpoint.dir=SCRATCH corpus_pipeline.py TABLES OUTPUT

``TABLES`` contains ``documents.parquet``, ``labels.parquet`` and ``benchmark.parquet``. Each stage consumes the full
output of the previous one, and all but the last preserve the document schema. Empty input produces empty output.
Extra columns pass through regardless of name. Long texts are not truncated, so memory use grows with text length.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapscout.llm.bpe import Tokenizer, encode_documents
from gapscout.llm.corpus import read_table, read_training_labels
from gapscout.llm.decontamination import drop_contaminated
from gapscout.llm.jaccard import drop_near_duplicates
from gapscout.llm.quality import filter_by_quality
from gapscout.llm.secret_scan import redact_secrets
from gapscout.scratch import run_materialized_stages
from gapscout.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring below 0.3. Null and empty texts are also scored; duplicate rows get the same result."""
    return filter_by_quality(docs, read_training_labels(spark, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per near-duplicate group.

    The threshold is a Jaccard similarity of 0.8 on five-word shingles. Texts with no words are kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all copies of documents that quote or paraphrase a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars``, if present, for non-null texts. Keeps all rows."""
    length_columns = (
        {"n_chars": F.coalesce(F.length("text"), "n_chars")}
        if "n_chars" in docs.columns
        else {}
    )
    return redact_secrets(docs).withColumns(length_columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and digests of the ids and decoded text for each row.

    Duplicate rows are kept. Null text produces no tokens.
    """
    return encode_documents(docs, Tokenizer.load(spark))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", redact),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing intermediate results as Parquet."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return run_materialized_stages(read_table(spark, sf_dir, "documents"), stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder with the input tables")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.tables).write.parquet(arguments.output)
