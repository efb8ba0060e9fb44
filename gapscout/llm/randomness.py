"""Five statistical tests for whether a string is random over its alphabet, with multiple-testing correction."""

import math
import re
import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# The letters that make up about four fifths of English and other Latin-script text.
_FREQUENT_LETTERS = "etaoinsrldcu"


@dataclass(frozen=True)
class Encoding:
    name: str
    alphabet: str
    # Regex that a token must contain a match for, to distinguish this encoding from a plain word or number.
    marks: str

    def writes(self, token: str) -> bool:
        return (
            not token.strip(self.alphabet) and re.search(self.marks, token) is not None
        )

    def digits(self, token: str) -> np.ndarray:
        """Return the alphabet index of each character."""
        return np.frombuffer(token.encode().translate(self._places), np.uint8).astype(
            np.int64
        )

    @cached_property
    def kinds(self) -> np.ndarray:
        """Character class ID (uppercase, lowercase or other) for each alphabet index."""
        return np.unique_inverse(
            [char.isupper() - char.islower() for char in self.alphabet]
        ).inverse_indices

    @cached_property
    def pools(self) -> np.ndarray:
        """Pool ID for each alphabet index: :attr:`kinds` further split into frequent and rare letters."""
        is_frequent = [char.lower() in _FREQUENT_LETTERS for char in self.alphabet]
        return np.unique_inverse(2 * self.kinds + is_frequent).inverse_indices

    @cached_property
    def _places(self) -> bytes:
        return bytes.maketrans(self.alphabet.encode(), bytes(range(len(self.alphabet))))


_BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_MIXED_CASE_PATTERN = r"[a-z][A-Z]|[A-Za-z][0-9]+[A-Za-z]"
# Ordered by alphabet size, because the smallest matching alphabet is the most likely one.
ENCODINGS = (
    Encoding("hex", string.digits + "abcdef", "[a-f]"),
    Encoding("hex", string.digits + "ABCDEF", "[A-F]"),
    Encoding("base32", "234567" + string.ascii_uppercase, "[2-7][A-Z]"),
    Encoding("base32", "234567" + string.ascii_lowercase, "[2-7][a-z]"),
    Encoding("base36", string.digits + string.ascii_uppercase, "[0-9][A-Z]"),
    Encoding("base36", string.digits + string.ascii_lowercase, "[0-9][a-z]"),
    Encoding("base62", _BASE62, _MIXED_CASE_PATTERN),
    Encoding("base64", "+/" + _BASE62, _MIXED_CASE_PATTERN),
    Encoding("base64url", "-_" + _BASE62, _MIXED_CASE_PATTERN),
)


def infer_encoding(token: str) -> Encoding | None:
    return next((encoding for encoding in ENCODINGS if encoding.writes(token)), None)


def randomness_p_value(token: str, encoding: Encoding) -> float:
    """Combine the tests' p-values with Fisher's method: roughly uniform for random strings, near 0 otherwise."""
    digits = encoding.digits(token)
    base = len(encoding.alphabet)
    p_values = [
        test(digits, base)
        for test in (uniformity_test, runs_test, serial_correlation_test)
    ]
    p_values += [
        pooled_uniformity_test(digits, encoding.pools),
        char_class_runs_test(digits, encoding.kinds),
    ]
    # The five tests are correlated, so they are weighted as four independent tests (Brown 1975).
    half_chi2 = -0.8 * sum(math.log(max(p_value, 1e-60)) for p_value in p_values)
    return min(
        math.exp(-half_chi2) * (1 + half_chi2 + half_chi2**2 / 2 + half_chi2**3 / 6),
        1.0,
    )


def uniformity_test(digits: np.ndarray, base: int) -> float:
    """Return the p-value of Pearson's chi-squared test that all alphabet characters are equally likely.

    Most expected counts are far below 5, so the statistic is more skewed than the chi-squared distribution. It is
    compared to a gamma distribution matching its exact first three moments, via the Wilson-Hilferty approximation.
    """
    n, dof = len(digits), base - 1
    statistic = int((np.bincount(digits) ** 2).sum()) * base / n - n
    variance = 2 * dof * (1 - 1 / n)
    skewness = 4 * dof * (n - 1) * (2 * n + base - 6) / n**2 / variance**1.5
    z_score = (statistic - dof) / math.sqrt(variance)
    return _normal_survival(
        6 / skewness * (math.cbrt(1 + skewness * z_score / 2) - 1) + skewness / 6
    )


def pooled_uniformity_test(digits: np.ndarray, pool_ids: np.ndarray) -> float:
    """Run the chi-squared test on a few character pools, which suits short strings. Names favour frequent letters."""
    expected = np.bincount(pool_ids) * len(digits) / len(pool_ids)
    statistic = (
        (np.bincount(pool_ids[digits], minlength=len(expected)) - expected) ** 2
        / expected
    ).sum()
    variance = 2 / (9 * (len(expected) - 1))
    return _normal_survival(
        (math.cbrt(statistic / (len(expected) - 1)) - 1 + variance)
        / math.sqrt(variance)
    )


def char_class_runs_test(digits: np.ndarray, char_classes: np.ndarray) -> float:
    """Return the p-value of a runs test on uppercase, lowercase and digits. Names change case too rarely to pass."""
    class_probs = np.bincount(char_classes) / len(char_classes)
    n_pairs = len(digits) - 1
    p_same = class_probs @ class_probs
    variance = n_pairs * p_same * (1 - p_same) + 2 * (n_pairs - 1) * (
        (class_probs**3).sum() - p_same**2
    )
    return 2 * _normal_survival(
        abs(np.count_nonzero(np.diff(char_classes[digits])) - n_pairs * (1 - p_same))
        / math.sqrt(variance)
    )


def runs_test(digits: np.ndarray, base: int) -> float:
    """Return the p-value of a runs test on the lower and upper halves of the alphabet. Words have too few runs."""
    n_changes = np.count_nonzero(np.diff(digits < base // 2))
    n_pairs = len(digits) - 1
    return 2 * _normal_survival(abs(2 * n_changes - n_pairs) / math.sqrt(n_pairs))


def serial_correlation_test(digits: np.ndarray, base: int) -> float:
    """Return the p-value of the lag-1 autocorrelation, which detects sequential and repeated characters."""
    z_scores = (digits - (base - 1) / 2) / math.sqrt((base**2 - 1) / 12)
    return 2 * _normal_survival(
        abs(z_scores[1:] @ z_scores[:-1]) / math.sqrt(len(digits) - 1)
    )


def select_p_value_threshold(
    p_values: np.ndarray, counts: np.ndarray, max_miss_rate: float, max_fdr: float
) -> float:
    """Return the minimum p-value to report, given ascending ``p_values`` and the number of strings with each.

    First, the Benjamini-Hochberg procedure rejects strings as non-random, so that random strings make up at most
    ``max_miss_rate`` of the rejections. The threshold is then raised until the estimated false discovery rate of the
    reported strings is at most ``max_fdr``. Random strings have uniform p-values, so any excess between the
    threshold and a pivot, relative to the density above that pivot, counts as false positives. This is Storey's
    estimator, evaluated at the pivot with the largest excess.
    """
    is_rejected = p_values < max_miss_rate * np.cumsum(counts) / counts.sum()
    start_idx = np.flatnonzero(is_rejected).max(initial=-1) + 1
    n_reported = np.cumsum(counts[::-1])[::-1]
    for i in range(start_idx, len(p_values)):
        fractions_below = (p_values[i + 1 :] - p_values[i]) / (1 - p_values[i])
        n_below = n_reported[i] - n_reported[i + 1 :]
        expected = n_reported[i] * fractions_below
        # Allow two standard errors so that sampling noise among a few real secrets does not suppress any of them.
        excess = n_below - expected - 2 * np.sqrt(expected * (1 - fractions_below) + 1)
        if excess.max(initial=0) <= max_fdr * n_reported[i]:
            return float(p_values[i])
    return max_miss_rate


def _normal_survival(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2
