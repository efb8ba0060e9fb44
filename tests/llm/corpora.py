"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq

from gapscout.sources.literals import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "digest row score statistics owner content first_id found tag position text_hash secrets toxic".split()
_SYLLABLES = "ba ke lo mi nu pra sto ven dul gor tish wem".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def generate_text(seed: int, n_words: int) -> str:
    return " ".join(words(random.Random(seed), n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    result = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = words(rng, rng.randint(0, 2))
    return " ".join(result)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text) rows with nulls, duplicate rows and IDs, and empty, blank, Unicode and very long texts."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\n"),
        (None, None),
        (None, generate_text(901, 120)),
        (-4, generate_text(902, 120)),
        (-4, generate_text(902, 120)),
        (-4, generate_text(903, 120)),
        (-5, "Ünï çødé 漢字かな 😀 \x00 İß é"),
        (-6, generate_text(904, 150_000)),
        (-7, "x" * 20_000),
    ]


def create_documents_df(spark, rows, clashing: bool = False):
    """Create a documents DataFrame from (doc_id, text) rows, with null metadata columns."""
    extra_columns = CONFLICTING_COLUMNS if clashing else []
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in extra_columns)]
    )
    return create_literal_df(
        spark,
        [(doc_id, text, None, None, None, *extra_columns) for doc_id, text in rows],
        schema,
    )


def read_sample_rows(data_dir, table: str = "documents") -> list[dict]:
    return pq.read_table(data_dir / f"{table}.parquet").to_pylist()


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))
