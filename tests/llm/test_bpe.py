import codecs
import hashlib
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscout.llm.bpe import Tokenizer, encode_documents
from gapscout.llm.queries import token_round_trip
from gapscout.llm.split_pattern import SPLIT_PATTERN
from gapscout.llm.transducer import MergeTransducer, StreamDecoder, parse_ranks
from gapscout.sources.literals import create_literal_df
from tests.llm.corpora import (
    collect_multiset,
    create_documents_df,
    make_edge_case_rows,
    read_sample_rows,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def library(tokenizer):
    return make_tiktoken_encoder(parse_ranks(tokenizer.rank_file), SPLIT_PATTERN)


def make_tiktoken_encoder(ranks, pattern):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_sample_encoding_matches_tiktoken_and_round_trips(spark, sample, library):
    def sha256(content) -> str:
        return hashlib.sha256(content).hexdigest()

    assert collect_multiset(token_round_trip(spark, str(sample))) == Counter(
        (
            row["doc_id"],
            len(ids),
            sha256(np.array(ids, "<u4")),
            sha256(row["text"].encode()),
        )
        for row in read_sample_rows(sample)
        for ids in [library(row["text"])]
    )


def test_edge_case_rows_and_unicode_characters_round_trip(spark, tokenizer, library):
    code_points = [code for code in range(0x33500) if not 0xD800 <= code < 0xE000]
    rows = [
        (i, "".join(f"{chr(code)}'s " for code in code_points[i : i + 64]))
        for i in range(0, len(code_points), 64)
    ]
    rows += [*make_edge_case_rows(), (1, "<|endoftext|> it's  \n\n  12345\x1c\x85 ᠎  ")]
    encoded_df = encode_documents(
        create_documents_df(spark, rows, clashing=True), tokenizer
    )
    actual = (
        encoded_df.select(
            "doc_id", tokenizer.decode("token_ids").alias("text"), "token_ids"
        )
        .toArrow()
        .to_pylist()
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert [
        row["doc_id"] for row in actual if row["token_ids"] != library(row["text"])
    ] == []


@pytest.mark.parametrize("seed", range(30))
def test_transducer_matches_tiktoken_for_random_ranks_and_transition_limits(seed):
    rng = random.Random(seed)
    tokens = sorted(
        {
            "".join(rng.choices("abc"[: 2 + seed % 2], k=rng.randint(2, 5))).encode()
            for _ in range(60)
        }
    )
    rng.shuffle(tokens)
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, 256)}
    transducer = MergeTransducer(ranks, max_transitions=20 + 100 * seed)
    reference_encode = make_tiktoken_encoder(ranks, ".+")
    for length in [*range(1, 60), 3_000]:
        text = "".join(rng.choices("abc", weights=(5, 3, 1), k=length))
        assert np.frombuffer(
            transducer.encode(text.encode()), "<u4"
        ).tolist() == reference_encode(text)


def test_state_count_does_not_grow_with_input_length(tokenizer):
    transducer = MergeTransducer(parse_ranks(tokenizer.rank_file))
    transducer.encode(b"ha" * 100)
    n_states = transducer.n_states
    transducer.encode(b"ha" * 100_000)
    assert transducer.n_states == n_states


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(
                b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe1\xf0\xf1\xf4\xff"
            ),
            max_size=4,
        )
    )
)
def test_stream_decoder_matches_incremental_utf8_decoder(chunks):
    decoder = StreamDecoder(BYTE_RANKS)
    codec = codecs.getincrementaldecoder("utf-8")("replace")
    assert [decoder.feed(chunk) for chunk in chunks] == [
        codec.decode(bytes(chunk)) for chunk in chunks
    ]
    assert decoder.finish() == codec.decode(b"", final=True)


def test_unknown_and_null_ids_decode_to_replacement_character(
    spark, tokenizer, library
):
    df = create_literal_df(
        spark, [([*library("a"), -5, None, 999_999],), (None,), ([],)], "ids array<int>"
    )
    assert [text for (text,) in df.select(tokenizer.decode("ids")).collect()] == [
        "a" + "�" * 3,
        "",
        "",
    ]


def test_handles_empty_input(no_documents, tokenizer):
    assert encode_documents(no_documents, tokenizer).collect() == []
