"""Secret scanning tests. All keys, tokens and passwords here are synthetic test data."""

import builtins
import hashlib
import random
import re

import numpy as np
import pytest
from gapscout.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    select_p_value_threshold,
    randomness_p_value,
    runs_test,
    serial_correlation_test,
    uniformity_test,
)

HEX, BASE62 = ENCODINGS[0], ENCODINGS[6]


def find_pattern_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_fake_key(seed: int, length: int, encoding=BASE62) -> str:
    return "".join(random.Random(seed).choices(encoding.alphabet, k=length))


@pytest.mark.parametrize("encoding", ENCODINGS, ids=lambda encoding: encoding.name)
@pytest.mark.parametrize("length", [20, 64])
def test_random_strings_have_approximately_uniform_p_values(encoding, length):
    p_values = np.array(
        [
            randomness_p_value(generate_fake_key(seed, length, encoding), encoding)
            for seed in range(1_000)
        ]
    )
    assert np.mean(p_values < 0.01) < 0.035 and 0.4 < np.mean(p_values < 0.5) < 0.6


@pytest.mark.parametrize(
    "test, token",
    [
        (uniformity_test, "0f00ff0f0ff0f00f0f0ff000ff0f0ff0"),
        (runs_test, "7869" * 8),
        (serial_correlation_test, "0123456789abcdeffedcba9876543210"),
    ],
)
def test_each_randomness_test_rejects_its_target_pattern(test, token):
    assert test(HEX.digits(token), 16) < 1e-4


def test_infers_smallest_matching_encoding_and_none_for_words():
    tokens = [
        "0a1b",
        "0A1B",
        "X2Y7Z",
        "x0y9z",
        "aB3x",
        "aB+/",
        "aB-_",
        "internationalisation",
        "1234",
        "a/b/c",
        "aB+_",
    ]
    names = [getattr(infer_encoding(token), "name", None) for token in tokens]
    assert names == [
        "hex",
        "hex",
        "base32",
        "base36",
        "base62",
        "base64",
        "base64url",
        None,
        None,
        None,
        None,
    ]


def test_threshold_increases_with_excess_of_low_p_values():
    p_values = np.linspace(0.001, 0.999, 999)
    uniform_threshold = select_p_value_threshold(p_values, np.full(999, 10), 0.01, 0.05)
    skewed_threshold = select_p_value_threshold(
        p_values, 10 + 500 * (p_values < 0.1), 0.01, 0.05
    )
    assert uniform_threshold == 0.001 and 0.09 < skewed_threshold <= 0.1
    assert (
        0.69
        < select_p_value_threshold(p_values, 10 + 500 * (p_values < 0.7), 0.01, 0.05)
        <= 0.701
    )
