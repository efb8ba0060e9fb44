"""Language identification for web pages by Bayesian fusion of text, markup and URL signals.

    P(language | page)  ∝  P(text | language) · P(declared language | language) · P(language | host)

The first factor is a character n-gram model trained on labelled documents. The other two are estimated from the
pages themselves, by summing their text-only posteriors (votes) per declared language and per host. Priors are
smoothed hierarchically: host towards domain, domain towards domain suffix, and suffix towards the global prior.
Each page's own vote is excluded from its estimates (leave-one-out), and duplicate pages count once.

All visible text is scored. Boilerplate elements and text outside the main content are down-weighted.
"""

import html
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapscout.llm.arrays import from_matrix
from gapscout.llm.tasks import (
    Batches,
    clean_text,
    map_texts,
    sum_over_partitions,
    iter_text_chunks,
)
from gapscout.llm.words import Characters, term_folding
from gapscout.operators.skew import skew_join
from gapscout.scratch import materialize
from gapscout.sources.literals import create_literal_df

UNDETERMINED = "und"
MAX_LANGUAGES = 200
_MAX_NGRAM_LENGTH = 4
_NGRAM_HASH_BITS = 16
_NGRAM_SMOOTHING = 0.01
# Each character appears in nine n-grams of length two to four, but should only count once.
_NGRAM_WEIGHT = 1 / 9

# Markup with no visible text. An unclosed element extends to the end of the page.
_HIDDEN_HTML_PATTERN = (
    r"(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script|$)>?|<style\b.*?(?:</style|$)>?"
)
_BOILERPLATE_PATTERN = "(?is)" + "|".join(
    rf"<{name}\b.*?</{name}>" for name in ("nav", "aside", "footer")
)
_MAIN_TAG_PATTERN = re.compile(r"<(/?)(?i:article|main)(?=[\s>])")
_BOILERPLATE_WEIGHT = 0.2
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:\s]*[^/?#:\s.])"
)
# The top-level domain, plus the second-level label for country-code suffixes such as co.uk.
_DOMAIN_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"
_DECLARED_LANG_PATTERN = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
)


@dataclass(frozen=True)
class TextModel:
    """Language model holding the log probability of each hashed character n-gram per language."""

    languages: list[str]
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: list[str]) -> np.ndarray:
        """Return a (texts, languages) matrix of log-likelihoods. A text without letters gets a row of zeros."""
        characters = Characters(texts)
        sums = np.zeros((len(self.languages), len(texts)))
        for buckets in _hash_ngrams(characters):
            for language_sums, log_probs in zip(sums, self.log_probabilities):
                language_sums += np.add.reduceat(
                    log_probs.take(buckets), characters.offsets[:-1], dtype=np.float64
                )
        return sums.T * _NGRAM_WEIGHT


def fit_text_model(documents: DataFrame) -> TextModel:
    """Fit an n-gram model on the ``documents`` (``text``, ``lang``) with a non-null language.

    If there are none, the model's only language is :data:`UNDETERMINED`. Raises ``ValueError`` if there are more
    than :data:`MAX_LANGUAGES` languages.
    """
    labelled_df = documents.select(clean_text().alias("text"), "lang").filter(
        F.col("lang").isNotNull()
    )
    languages = sorted(
        row.lang
        for row in labelled_df.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the documents have more than {MAX_LANGUAGES} languages")
    languages = languages or [UNDETERMINED]

    def count_ngrams(counts: np.ndarray, batches: Batches) -> None:
        for batch in batches:
            lang_indices = (
                pc.index_in(batch["lang"], pa.array(languages))
                .to_numpy()
                .astype(np.int64)
            )
            for rows, texts in iter_text_chunks(batch["text"]):
                characters = Characters(texts)
                lang_offsets = np.repeat(
                    lang_indices[rows] << _NGRAM_HASH_BITS, characters.counts
                )
                for buckets in _hash_ngrams(characters):
                    np.add.at(counts.reshape(-1), lang_offsets + buckets, 1.0)

    counts = sum_over_partitions(
        labelled_df, count_ngrams, (len(languages), 2**_NGRAM_HASH_BITS)
    )[:, 1:]
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    # Smooth all languages equally so that unseen n-grams don't favour the one with the least training text.
    smoothed = frequencies + _NGRAM_SMOOTHING * (
        frequencies.mean(axis=0) + 2**-_NGRAM_HASH_BITS
    )
    return TextModel(
        languages, np.pad(np.log(smoothed), ((0, 0), (1, 0))).astype(np.float32)
    )


def identify_languages(
    pages: DataFrame, model: TextModel, smoothing: float = 5.0
) -> DataFrame:
    """Return ``page_id``, ``lang`` and ``confidence`` for each row of ``pages`` (``page_id``, ``url``, ``html``).

    The ``host``, ``declared_lang`` and ``text_lang`` columns report the individual signals and are null when a
    signal is missing. Missing signals are omitted from the product, as are declared languages unknown to the model.
    A page with no signals gets the most common language, and ties are broken alphabetically. ``smoothing`` is the
    weight of the parent prior, as a pseudo-count of pages.

    Duplicate rows are preserved and get identical results. Extra columns are ignored, and empty input returns no
    rows. Long pages are not truncated and use about 60 bytes of memory per character.
    """
    languages = model.languages
    signals_df = materialize(_extract_page_signals(pages, model))
    votes_df = materialize(
        signals_df.drop("page_id", "log_likelihoods").dropDuplicates(["page_hash"])
    )
    joined_df = skew_join(
        signals_df, _compute_host_priors(votes_df, len(languages), smoothing), "host"
    )
    declared_votes_df = _aggregate_declared_lang_votes(votes_df, languages, smoothing)
    joined_df = joined_df.join(F.broadcast(declared_votes_df), "declared_lang", "left")

    host_prior = _add_vectors(
        _subtract_vectors_clamped("host_votes", "vote"),
        _scale_vector("domain_prior", smoothing),
    )
    declared_likelihood = F.zip_with(
        _subtract_vectors_clamped("declaring", "vote"),
        _subtract_vectors_clamped("declaring_any", "vote"),
        lambda votes, total: votes / total,
    )
    log_prior = F.zip_with(
        host_prior,
        F.coalesce(declared_likelihood, F.lit([1.0] * len(languages))),
        lambda a, b: F.log(a * b),
    )
    posterior_df = joined_df.withColumn(
        "log_posterior", _add_vectors("log_likelihoods", log_prior)
    )
    posterior_df = posterior_df.withColumn("best", F.array_max("log_posterior"))

    def argmax_language(scores_col: str) -> Column:
        return F.lit(languages)[
            F.array_position(scores_col, F.array_max(scores_col)) - 1
        ]

    normalizer = F.aggregate(
        "log_posterior", F.lit(0.0), lambda acc, x: acc + F.exp(x - F.col("best"))
    )
    return posterior_df.select(
        "page_id",
        argmax_language("log_posterior").alias("lang"),
        F.round(1 / normalizer, 9).alias("confidence"),
        F.nullif("host", F.lit("")).alias("host"),
        "declared_lang",
        F.when(F.array_max("vote") > 0, argmax_language("log_likelihoods")).alias(
            "text_lang"
        ),
    )


def extract_visible_texts(html_pages: list[str]) -> tuple[list[str], list[str]]:
    """Return the full visible text of each page, and its main content with boilerplate removed."""

    def strip_pattern(pages: list[str], pattern: str) -> list[str]:
        return pc.replace_substring_regex(
            pa.array(pages, pa.large_string()), pattern, " "
        ).to_pylist()

    def html_to_text(pages: list[str]) -> list[str]:
        return list(map(html.unescape, strip_pattern(pages, r"<[^<>]*>")))

    visible_html = strip_pattern(html_pages, _HIDDEN_HTML_PATTERN)
    return html_to_text(visible_html), html_to_text(
        list(
            map(
                _extract_main_content, strip_pattern(visible_html, _BOILERPLATE_PATTERN)
            )
        )
    )


def _extract_main_content(page: str) -> str:
    tags = list(_MAIN_TAG_PATTERN.finditer(page))
    start = min((tag.start() for tag in tags if not tag[1]), default=0)
    return page[start : tags[-1].start() if tags and tags[-1][1] else None]


def _extract_page_signals(pages: DataFrame, model: TextModel) -> DataFrame:
    """Extract per-page language signals. ``vote`` is the text-only posterior, or all zeros if there is no text."""

    def score_pages(html_pages: list[str]) -> pa.Array:
        full_scores, main_scores = map(
            model.log_likelihoods, extract_visible_texts(html_pages)
        )
        log_likelihoods = (
            _BOILERPLATE_WEIGHT * full_scores + (1 - _BOILERPLATE_WEIGHT) * main_scores
        )
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=1, keepdims=True))
        votes = (
            odds
            / odds.sum(axis=1, keepdims=True)
            * log_likelihoods.any(axis=1, keepdims=True)
        )
        return pa.StructArray.from_arrays(
            map(from_matrix, (log_likelihoods, votes)), ["log_likelihoods", "vote"]
        )

    signals_df = pages.select(
        "page_id",
        F.xxhash64(clean_text("url"), "html").alias("page_hash"),
        F.regexp_extract(F.lower(clean_text("url")), _HOST_PATTERN, 1).alias("host"),
        F.nullif(
            F.lower(F.regexp_extract("html", _DECLARED_LANG_PATTERN, 1)), F.lit("")
        ).alias("declared_lang"),
        map_texts(
            score_pages, "log_likelihoods array<double>, vote array<double>", "html"
        ).alias("text"),
    )
    return signals_df.select("page_id", "page_hash", "host", "declared_lang", "text.*")


def _compute_host_priors(
    votes_df: DataFrame, n_languages: int, smoothing: float
) -> DataFrame:
    """Return each ``host`` with its summed ``host_votes`` and a ``domain_prior`` estimated from all other hosts."""
    hosts_df = votes_df.groupBy("host").agg(
        _sum_vectors("vote", n_languages).alias("host_votes")
    )
    domain = F.regexp_extract(
        "host", rf"(?:^|\.)((?:[^.]++\.)?{_DOMAIN_SUFFIX_PATTERN})", 1
    ).alias("domain")
    hosts_df = materialize(
        hosts_df.select(
            "*",
            domain,
            F.regexp_extract("host", rf"(?:^|\.)({_DOMAIN_SUFFIX_PATTERN})", 1).alias(
                "suffix"
            ),
        )
    )
    (all_votes,) = hosts_df.agg(_sum_vectors("host_votes", n_languages)).first()
    priors_df = hosts_df
    for level in ("domain", "suffix"):
        level_votes_df = hosts_df.groupBy(level).agg(
            _sum_vectors("host_votes", n_languages).alias(f"{level}_votes")
        )
        priors_df = skew_join(priors_df, level_votes_df, level)

    priors_df = priors_df.withColumns(
        {"all_votes": F.lit(all_votes), "prior": F.lit([1 / n_languages] * n_languages)}
    )
    for parent, child in (("all", "suffix"), ("suffix", "domain"), ("domain", "host")):
        weights = _add_vectors(
            _subtract_vectors_clamped(f"{parent}_votes", f"{child}_votes"),
            _scale_vector("prior", smoothing),
        )
        priors_df = priors_df.withColumn("prior", weights).withColumn(
            "sum", F.aggregate("prior", F.lit(0.0), F.try_add)
        )
        priors_df = priors_df.withColumn(
            "prior", _scale_vector("prior", 1 / F.col("sum"))
        )
    return priors_df.select("host", "host_votes", F.col("prior").alias("domain_prior"))


def _aggregate_declared_lang_votes(
    votes_df: DataFrame, languages: list[str], smoothing: float
) -> DataFrame:
    """Return smoothed vote sums per known ``declared_lang`` (``declaring``) and their total (``declaring_any``)."""
    # The prior assumes that a declared language is correct 80% of the time and uniformly random otherwise.
    votes = smoothing * (0.8 * np.eye(len(languages)) + 0.2 / len(languages))
    by_declared_lang = votes_df.filter(F.col("declared_lang").isin(languages)).groupBy(
        "declared_lang"
    )
    for declared_lang, vote_sums in by_declared_lang.agg(
        _sum_vectors("vote", len(languages))
    ).collect():
        votes[languages.index(declared_lang)] += vote_sums
    rows = [
        (language, row.tolist(), votes.sum(axis=0).tolist())
        for language, row in zip(languages, votes)
    ]
    schema = (
        "declared_lang string, declaring array<double>, declaring_any array<double>"
    )
    return create_literal_df(votes_df.sparkSession, rows, schema)


def _hash_ngrams(characters: Characters):
    """Yield, for each n-gram length from 2 upward, the hash bucket of the n-gram ending at each character.

    An n-gram may include word boundaries but never crosses them. Bucket 0 means no n-gram.
    """
    folded = np.pad(term_folding().take(characters.codes), (_MAX_NGRAM_LENGTH - 1, 0))
    folded *= folded > ord("9")
    shifted = [
        folded[_MAX_NGRAM_LENGTH - 1 - lag : len(folded) - lag]
        for lag in range(_MAX_NGRAM_LENGTH)
    ]
    hashes = (shifted[0] + 1) * np.uint32(0x85EBCA6B)
    is_ngram = (shifted[0] != 0) | (shifted[1] != 0)
    for prev_codes in shifted[1:]:
        hashes = (hashes + prev_codes + 1) * np.uint32(0x9E3779B1)
        yield (hashes >> (32 - _NGRAM_HASH_BITS)) * is_ngram
        is_ngram &= prev_codes != 0


def _sum_vectors(vector_col: str, length: int) -> Column:
    return F.array(
        *(F.coalesce(F.sum(F.col(vector_col)[i]), F.lit(0.0)) for i in range(length))
    )


def _add_vectors(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: a + b)


def _subtract_vectors_clamped(left: Column | str, right: Column | str) -> Column:
    return F.zip_with(left, right, lambda a, b: F.greatest(a - b, F.lit(0.0)))


def _scale_vector(vector: Column | str, factor: Column | float) -> Column:
    return F.transform(vector, lambda value: value * factor)
