"""Statistical tests for whether a token was sampled uniformly from its encoding's alphabet.

The tests are chi-squared uniformity over character classes and over individual symbols, the
Wald-Wolfowitz runs test, and serial correlation. They are summed into one statistic, which is
approximately chi-squared for a random token and grows with length for words, names and paths.
"""

import math
import string
from collections import Counter
from collections.abc import Mapping
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

# Character classes for each encoding, ordered from the smallest alphabet to the largest.
ENCODINGS = {
    "hex": (string.digits, "abcdef"),
    "upper_hex": (string.digits, "ABCDEF"),
    "base32": ("234567", string.ascii_uppercase),
    "base36": (string.digits, string.ascii_lowercase),
    "upper_base36": (string.digits, string.ascii_uppercase),
    "letters": (string.ascii_uppercase, string.ascii_lowercase),
    "base62": (string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64": ("+/", string.digits, string.ascii_uppercase, string.ascii_lowercase),
    "base64url": ("-_", string.digits, string.ascii_uppercase, string.ascii_lowercase),
}
# Assumed minimum contribution to the statistic per character of ordinary text.
TEXT_STRUCTURE = 0.7
# P-values are rounded up to a log-scale grid with this many steps per halving, so that they can be
# counted in a histogram.
STEPS_PER_HALVING = 4
MAX_EVIDENCE = 64 * STEPS_PER_HALVING

_NON_RANDOM_THRESHOLD = 1e-4
_SYMBOL_VALUES = {
    name: {symbol: value for value, symbol in enumerate("".join(classes))}
    for name, classes in ENCODINGS.items()
}


class RandomnessTestResults(NamedTuple):
    """A token's chi-squared test statistics. All except `classes` have one degree of freedom."""

    classes: float
    symbols: float
    runs: float
    serial: float


def infer_encoding(token: str) -> str | None:
    """Return the smallest matching encoding, if any. Plain numbers and single-case words get None."""
    if token.isdigit() or token.isalpha() and (token.islower() or token.isupper()):
        return None
    symbols = set(token)
    return next(
        (name for name, values in _SYMBOL_VALUES.items() if symbols <= values.keys()),
        None,
    )


def run_randomness_tests(token: str, encoding: str) -> RandomnessTestResults:
    """Test a token of at least three characters against uniform sampling from the alphabet."""
    counts = Counter(token)
    length = len(token)
    alphabet_size = len(_SYMBOL_VALUES[encoding])

    def chi_squared(groups: tuple[str, ...]) -> float:
        observed = (
            (sum(counts[symbol] for symbol in group), len(group)) for group in groups
        )
        return (
            sum(count**2 / group_size for count, group_size in observed)
            * alphabet_size
            / length
            - length
        )

    excess = max(
        0.0, chi_squared(tuple(_SYMBOL_VALUES[encoding])) - (alphabet_size - 1)
    )
    centred = [
        _SYMBOL_VALUES[encoding][symbol] - (alphabet_size - 1) / 2 for symbol in token
    ]
    lag_products = [a * b for a, b in pairwise(centred)]
    sign_changes = sum(product < 0 for product in lag_products)
    return RandomnessTestResults(
        classes=chi_squared(ENCODINGS[encoding]),
        symbols=excess**2 / (2 * (alphabet_size - 1)),
        runs=(2 * sign_changes - len(lag_products)) ** 2 / len(lag_products),
        serial=(sum(lag_products) * 12 / (alphabet_size**2 - 1)) ** 2
        / len(lag_products),
    )


def _chi_squared_cdf(value: float, dof: int, noncentrality: float = 0.0) -> float:
    """Approximate the noncentral chi-squared CDF at `value` (Patnaik, Wilson and Hilferty)."""
    variance = 2 * (dof + 2 * noncentrality) / (3 * (dof + noncentrality)) ** 2
    return NormalDist(1 - variance, math.sqrt(variance)).cdf(
        (value / (dof + noncentrality)) ** (1 / 3)
    )


def evidence(token: str, encoding: str) -> int:
    """Return the token's p-value as a grid step; higher is stronger evidence of randomness.

    The p-value is the probability that ordinary text of this length looks at least as uniform.
    Short tokens can only give weak evidence, and tokens that clearly fail the tests score 0.
    """
    statistic = sum(run_randomness_tests(token, encoding))
    dof = len(ENCODINGS[encoding]) + 2
    if 1 - _chi_squared_cdf(statistic, dof) < _NON_RANDOM_THRESHOLD:
        return 0
    p_value = _chi_squared_cdf(statistic, dof, TEXT_STRUCTURE * len(token))
    return int(
        -STEPS_PER_HALVING * math.log2(max(p_value, step_to_p_value(MAX_EVIDENCE)))
    )


def step_to_p_value(step: int) -> float:
    """Convert a grid step to its p-value."""
    return 2 ** (-step / STEPS_PER_HALVING)


def benjamini_hochberg_cutoff(
    counts: Mapping[int, int], false_discovery_rate: float
) -> int:
    """Return the Benjamini-Hochberg cutoff step, given the number of tests at each evidence step."""
    n_tests = sum(counts.values())
    discoveries = 0
    cutoff = MAX_EVIDENCE + 1
    for step in sorted(counts, reverse=True):
        discoveries += counts[step]
        if step_to_p_value(step) * n_tests <= false_discovery_rate * discoveries:
            cutoff = step
    return cutoff
