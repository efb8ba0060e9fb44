import hashlib
import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import apply_random_edits, generate_text

CLEAN_DOCS = [(doc_id, generate_text(doc_id, 80 + doc_id)) for doc_id in range(100)]
# The low-quality documents, benchmark leak and password are synthetic test data.
LOW_QUALITY_DOCS = [
    (doc_id, generate_text(doc_id, doc_id).upper().replace(" ", "!! "))
    for doc_id in range(100, 140)
]
BENCHMARK_TEXT = generate_text(500, 30)
COPY = (200, CLEAN_DOCS[7][1])
NEAR_COPY = (201, apply_random_edits(random.Random(0), CLEAN_DOCS[90][1], 1))
LEAK = (202, f"{generate_text(202, 50)} {BENCHMARK_TEXT} {generate_text(203, 50)}")
SECRET = (203, f"{generate_text(204, 150)} password: madeupword")


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = {"doc_id": list(range(0, 140, 2)), "quality": [1] * 50 + [0] * 20}
    pq.write_table(pa.table(labels), corpus_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_TEXT]}),
        corpus_dir / "benchmark.parquet",
    )
    return corpus_dir


def test_empty_input_returns_empty_result(spark, folder, no_documents):
    no_documents.write.parquet(str(folder / "documents.parquet"))
    result_df = corpus_pipeline.run(spark, str(folder))
    assert result_df.columns == [
        "doc_id",
        "token_ids",
        "ids_sha256",
        "decoded_sha256",
        "n_tokens",
    ]
    assert result_df.collect() == []
