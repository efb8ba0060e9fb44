import re

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gapscout.llm.tasks import iter_text_chunks
from gapscout.llm.words import Characters, split_on_whitespace, terms


@settings(deadline=None)
@given(st.lists(st.text("aAbé É\t\x00\x1c \n", max_size=12), min_size=1, max_size=5))
def test_whitespace_token_hashes_match_iff_tokens_match(texts):
    expected = [
        re.findall(rb"[^\x20\x09-\x0D]+", text.encode().lower()) for text in texts
    ]
    actual = split_on_whitespace(Characters(texts))
    assert actual.counts.tolist() == [len(tokens) for tokens in expected]
    all_tokens = [token for tokens in expected for token in tokens]
    assert (
        len(set(zip(all_tokens, actual.hashes)))
        == len(set(all_tokens))
        == len(set(actual.hashes))
    )


def test_thue_morse_words_avoid_polynomial_hash_collision():
    thue_morse = ["ab"[i.bit_count() % 2] for i in range(2048)]
    word = "".join(thue_morse)
    assert (
        len(
            set(
                split_on_whitespace(
                    Characters([word, word.translate({97: 98, 98: 97})])
                ).hashes
            )
        )
        == 2
    )


def test_terms_ignore_case_and_punctuation_and_split_cjk_characters():
    tokens = terms(Characters(["“Élan”—ÉLAN, x2 漢字a", "élan élan X2 漢 字 a"]))
    assert tokens.counts.tolist() == [6, 6]
    assert tokens.hashes[:6].tolist() == tokens.hashes[6:].tolist()


def test_chunking_preserves_text_boundaries_and_order():
    texts = ["a" * size for size in (0, 400_000, 3, 2_000_000, 0, 300_000, 300_000, 1)]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 1 and [text for _, chunk in chunks for text in chunk] == texts
    assert all(texts[row_slice] == chunk for row_slice, chunk in chunks)
