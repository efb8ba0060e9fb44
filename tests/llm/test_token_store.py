"""Test the token store against full-text encoding with the tokenizers library."""

import json
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tokenizers
import zstandard
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from gapscout.llm import json_tokenizer
from gapscout.llm.json_tokenizer import BYTE_LEVEL_FILE, JsonTokenizer
from gapscout.llm.planes import PlaneCodec
from gapscout.llm.queries import stored_token_ids
from gapscout.llm.token_store import (
    StoreLayout,
    TokenStore,
    concatenate_stores,
    write_token_store,
)
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.metrics import count_output_rows

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = JsonTokenizer((FOLDER / BYTE_LEVEL_FILE).read_bytes())
REFERENCE_TOKENIZER = tokenizers.Tokenizer.from_buffer(TOKENIZER.definition)
SMALL_LAYOUT = StoreLayout(ids_per_block=100, ids_per_chunk=700)
ROWS = [
    (doc_id, generate_text(doc_id, doc_id % 90))
    for doc_id in random.Random(1).sample(range(-500, 500), 300)
]
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x1c\x85\xa0   　",
    " ",
    " ",
    "'s",
    "'",
    "a",
    "é",
    "7",
    "—",
    "<|endoftext|>",
]
EDGE_CASE_FRAGMENTS += ["\n", "\n", "word", "'re", "l", ",", "_", "|>"]


def ids_of(
    text: str | None, tokenizer: tokenizers.Tokenizer = REFERENCE_TOKENIZER
) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_token_stream(rows: list[tuple]) -> list[int]:
    return [token for _, text in sorted(rows) for token in [*ids_of(text), 0]]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    store_dir = tmp_path_factory.mktemp("store")
    write_token_store(
        create_documents_df(spark, ROWS), TOKENIZER, str(store_dir), SMALL_LAYOUT
    )
    return store_dir


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        max_size=4,
    )
)
@example(["\n\n", "0"])
@example(["a\n\n<|endoftext|>\n\n<b"])
def test_piecewise_encoding_matches_full_text_encoding(texts):
    ids, counts = TOKENIZER.encode(texts)
    assert ids.tolist() == [token for text in texts for token in ids_of(text)]
    assert counts.tolist() == [len(ids_of(text)) for text in texts]


def test_cross_word_tokenizers_fall_back_to_full_text_encoding():
    cross_word_config = json.loads(TOKENIZER.definition)
    cross_word_config["added_tokens"][0]["rstrip"] = True
    text = "One <|endoftext|> two  Three"
    for definition in (
        json.dumps(cross_word_config).encode(),
        (FOLDER / "word_bpe_49k.json").read_bytes(),
    ):
        expected = ids_of(text, tokenizers.Tokenizer.from_buffer(definition))
        assert JsonTokenizer(definition).encode([text])[0].tolist() == expected


def test_recognizes_added_token_that_is_a_plain_word():
    reference_tokenizer = tokenizers.Tokenizer.from_buffer(TOKENIZER.definition)
    reference_tokenizer.add_tokens(["venlo"])
    text = "venlo, bavenlomi\nvenlo"
    assert JsonTokenizer(reference_tokenizer.to_str().encode()).encode([text])[
        0
    ].tolist() == ids_of(text, reference_tokenizer)


def test_full_piece_cache_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(json_tokenizer, "_MAX_REMEMBERED_PIECES", 20)
    text = generate_text(5, 3_000)
    assert TOKENIZER.encode([text])[0].tolist() == ids_of(text)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize("id_bits", [1, 16, 17, 32])
def test_plane_codec_round_trips_any_range(id_bits, plane_bits):
    codec = PlaneCodec(id_bits, plane_bits, ids_per_block=21)
    ids = np.random.default_rng(0).integers(2**id_bits, size=100, dtype=np.uint32)
    frames = codec.compress(ids)
    assert len(frames) == 5 * codec.n_planes
    for start, stop in [(0, 100), (0, 0), (20, 22), (21, 42), (99, 100)]:
        assert (
            codec.decompress(frames, start, stop).tolist() == ids[start:stop].tolist()
        )


def test_corrupt_plane_is_detected_and_does_not_affect_other_blocks():
    codec = PlaneCodec(16, ids_per_block=50)
    ids = np.arange(0, 60_000, 600, dtype=np.uint32)
    first_frame, *other_frames = codec.compress(ids)
    # Simulate corruption by flipping one bit in the first frame.
    frames = [
        first_frame[:20] + bytes([first_frame[20] ^ 1]) + first_frame[21:],
        *other_frames,
    ]
    assert codec.decompress(frames, 50, 100).tolist() == ids[50:].tolist()
    with pytest.raises(zstandard.ZstdError):
        codec.decompress(frames, 0, 1)
    with pytest.raises(ValueError, match="more than 8 bits"):
        PlaneCodec(8).compress(ids)


def test_stored_sample_matches_reference_tokenizer(spark, sample):
    expected, start = [], 0
    for row in sorted(read_sample_rows(sample), key=lambda row: row["doc_id"]):
        ids = np.array([*ids_of(row["text"]), 0], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(stored_token_ids(spark, str(sample)).collect()) == expected


def test_files_are_readable_using_only_the_format_spec(folder):
    stream = []
    for entry in pq.read_table(folder / "index").sort_by("start").to_pylist():
        file = folder / "chunks" / entry["file"]
        (chunk,) = pq.read_table(
            file, filters=[("offset", "=", entry["offset"])]
        ).to_pylist()
        planes = [zstandard.decompress(frame) for frame in chunk["frames"]]
        assert entry["start"] == len(stream) and {
            len(plane) for plane in planes[:-2]
        } <= {SMALL_LAYOUT.ids_per_block}
        stream += [
            low + 256 * high
            for low, high in zip(
                b"".join(planes[::2]), b"".join(planes[1::2]), strict=True
            )
        ]
    assert stream == expected_token_stream(ROWS)


def test_reads_token_range_across_blocks_chunks_and_segments(spark, folder):
    store = TokenStore(spark, str(folder))
    stream = expected_token_stream(ROWS)
    segment_boundary = store.index.filter("segment = 1 AND offset = 0").first().start
    assert (store.manifest.n_documents, store.manifest.n_ids) == (
        len(ROWS),
        len(stream),
    )
    for start, stop in [
        (0, 1),
        (segment_boundary - 900, segment_boundary + 900),
        (len(stream) - 5, len(stream)),
    ]:
        assert store.ids_between(start, stop).tolist() == stream[start:stop]
    with pytest.raises(IndexError):
        store.ids_between(0, len(stream) + 1)


@pytest.mark.parametrize(
    "layout",
    [StoreLayout(), StoreLayout(end_id=70_000, plane_bits=1, ids_per_chunk=50)],
)
def test_stores_all_edge_case_rows_in_order(odd_documents, tmp_path, layout):
    stored = (
        write_token_store(odd_documents, TOKENIZER, str(tmp_path), layout)
        .documents()
        .orderBy("start")
        .collect()
    )
    expected = [
        (doc_id, [*ids_of(text), layout.end_id])
        for doc_id, text in make_edge_case_rows()
    ]
    assert sorted(((row.doc_id, row.token_ids) for row in stored), key=str) == sorted(
        expected, key=str
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        -7,
        -6,
        -5,
        -4,
        -4,
        -4,
        -3,
        -2,
        -1,
    ]
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]


def test_document_range_query_prunes_unrelated_chunks(spark, folder):
    store = TokenStore(spark, str(folder))
    all_documents = sorted(store.documents().collect())
    for first_id, last_id in [
        (-999, 999),
        (900, 999),
        (5, -5),
        (all_documents[7].doc_id,) * 2,
        (-70, 70),
    ]:
        range_df = store.documents_between(first_id, last_id)
        assert sorted(range_df.collect()) == [
            row for row in all_documents if first_id <= row.doc_id <= last_id
        ]
    assert (
        0
        < count_output_rows(range_df, "Scan") - store.index.count()
        < store.index.count() / 2
    )


def test_range_query_finds_documents_in_chunks_with_null_ids(odd_documents, tmp_path):
    store = write_token_store(odd_documents, TOKENIZER, str(tmp_path))
    assert sorted(row.doc_id for row in store.documents_between(-7, -4).collect()) == [
        -7,
        -6,
        -5,
        -4,
        -4,
        -4,
    ]
    assert store.damaged_chunks().collect() == []


def test_reports_all_damaged_chunks_and_intact_chunks_remain_readable(spark, tmp_path):
    index = write_token_store(
        create_documents_df(spark, ROWS), TOKENIZER, str(tmp_path), SMALL_LAYOUT
    ).index.collect()
    files = {entry.segment: tmp_path / "chunks" / entry.file for entry in index}
    # Simulate corruption: a missing file, a duplicated file, a truncated file and a flipped bit.
    for checksum_file in tmp_path.glob("chunks/.*.crc"):
        checksum_file.unlink()
    files[0].unlink()
    files[1].with_name("copy.parquet").write_bytes(files[1].read_bytes())
    files[2].write_bytes(files[2].read_bytes()[:100])
    chunks = (table := pq.read_table(files[3])).to_pylist()
    frame = chunks[0]["frames"][0]
    chunks[0]["frames"][0] = frame[:20] + bytes([frame[20] ^ 1]) + frame[21:]
    pq.write_table(pa.Table.from_pylist(chunks, table.schema), files[3])

    store = TokenStore(spark, str(tmp_path))
    faults = {0: "missing", 1: "repeated", 2: "missing"}
    expected = [
        (entry.segment, entry.offset, faults[entry.segment])
        for entry in index
        if entry.segment in faults
    ]
    actual = store.damaged_chunks().select("segment", "offset", "fault").collect()
    assert sorted(actual) == sorted([*expected, (3, 0, "corrupt")])
    files[2].unlink()
    assert store.documents_between(400, 500).count() == sum(
        doc_id >= 400 for doc_id, _ in ROWS
    )
    with pytest.raises(ValueError, match="chunks of these documents"):
        store.documents_between(-500, -490)


def test_empty_input_creates_empty_store(no_documents, tmp_path):
    store = write_token_store(no_documents, TOKENIZER, str(tmp_path))
    assert store.manifest.n_ids == 0 and store.documents().collect() == []


def test_raises_on_overwrite_and_on_read_with_missing_file(spark, tmp_path):
    documents_df = create_documents_df(spark, ROWS)
    write_token_store(documents_df, TOKENIZER, str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(documents_df, TOKENIZER, str(tmp_path))
    next(tmp_path.glob("chunks/*.parquet")).unlink()
    with pytest.raises(ValueError, match="ids instead of"):
        TokenStore(spark, str(tmp_path)).documents()


def test_concatenated_stores_match_full_corpus_token_stream(
    spark, folder, tmp_path, no_documents
):
    new_rows = [(1_000 + i, generate_text(i, 40)) for i in range(30)] + [(2_000, None)]
    first_store = TokenStore(spark, str(folder))
    empty_store = write_token_store(
        no_documents, TOKENIZER, str(tmp_path / "empty"), SMALL_LAYOUT
    )
    second_store = write_token_store(
        create_documents_df(spark, new_rows),
        TOKENIZER,
        str(tmp_path / "second"),
        SMALL_LAYOUT,
    )
    combined_store = concatenate_stores(
        [first_store, empty_store, second_store], str(tmp_path / "whole")
    )
    stream = expected_token_stream(ROWS + new_rows)

    documents = sorted(combined_store.documents().collect())
    assert [token for row in documents for token in row.token_ids] == stream
    assert all(
        stream[row.start : row.start + row.n_tokens] == row.token_ids
        for row in documents
    )
    boundary = first_store.manifest.n_ids
    assert (
        combined_store.ids_between(boundary - 50, boundary + 600).tolist()
        == stream[boundary - 50 : boundary + 600]
    )

    with pytest.raises(ValueError, match="must follow"):
        concatenate_stores([second_store, first_store], str(tmp_path / "refused"))
    with pytest.raises(ValueError, match="codec"):
        concatenate_stores(
            [
                first_store,
                write_token_store(no_documents, TOKENIZER, str(tmp_path / "other")),
            ],
            str(tmp_path),
        )
