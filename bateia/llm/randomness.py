"""Statistical tests of the null hypothesis that a token's characters were drawn at random from its alphabet."""

import math
import string
from collections import Counter
from functools import cache
from itertools import pairwise

# Alphabets used to encode secret keys, ordered by ascending size.
ENCODINGS = {
    "hex": string.digits + "abcdef",
    "upper hex": string.digits + "ABCDEF",
    "base32": "234567" + string.ascii_uppercase,
    "base36": string.digits + string.ascii_lowercase,
    "upper base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_letters,
    "base64": string.digits + string.ascii_letters + "+/",
    "base64url": string.digits + string.ascii_letters + "-_",
}
# The symbols +/-_ are too rare to form their own character class, so they are grouped with digits.
_CHAR_TO_CLASS = str.maketrans(
    string.digits + string.ascii_letters + "+/-_",
    "d" * 10 + "l" * 26 + "u" * 26 + "d" * 4,
)


def infer_encoding(token: str) -> str | None:
    """Return the encoding with the smallest alphabet that contains every character of `token`.

    Returns None for plain numbers, single-case words and tokens that match no encoding.
    """
    if len(set("".join(filter(str.isalnum, token)).translate(_CHAR_TO_CLASS))) < 2:
        return None
    return next(
        (name for name, alphabet in ENCODINGS.items() if set(token).issubset(alphabet)),
        None,
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Combine the p-values of the randomness tests using Fisher's method.

    The result is near 0 for words, names, paths and placeholders.
    """
    alphabet = ENCODINGS[encoding]
    classes = token.translate(_CHAR_TO_CLASS)
    p_values = [
        uniformity_p_value(token, alphabet),
        class_balance_p_value(classes, alphabet.translate(_CHAR_TO_CLASS)),
        runs(classes),
        serial_correlation_p_value([alphabet.index(character) for character in token]),
    ]
    return chi_squared_tail(
        -2 * sum(math.log(max(p, 1e-300)) for p in p_values), 2 * len(p_values)
    )


def uniformity_p_value(token: str, alphabet: str) -> float:
    """Return the p-value of a chi-squared test that all characters of the alphabet are equally likely.

    Tokens tend to be shorter than their alphabet, which skews the statistic. To correct for this, it is compared
    against a chi-squared distribution matched to its exact first three moments.
    """
    n, alphabet_size = len(token), len(alphabet)
    variance = 2 * (alphabet_size - 1) * (n - 1) / n
    third_moment = 2 * variance * (alphabet_size + 2 * n - 6) / n
    dof = max(1, round(8 * variance**3 / third_moment**2))
    z_score = (
        _chi_squared_statistic(token, alphabet) - (alphabet_size - 1)
    ) / math.sqrt(variance)
    return chi_squared_tail(dof + z_score * math.sqrt(2 * dof), dof)


def class_balance_p_value(classes: str, alphabet_classes: str) -> float:
    """Return the p-value of a chi-squared test that digit, lowercase and uppercase proportions match the alphabet's."""
    return chi_squared_tail(
        _chi_squared_statistic(classes, alphabet_classes),
        len(_symbol_proportions(alphabet_classes)) - 1,
    )


def runs(classes: str) -> float:
    """Return the two-sided p-value of the multi-category runs test (Barton and David, 1957).

    The test detects character classes that cluster or alternate more than expected by chance.
    """
    n = len(classes)
    counts = Counter(classes).values()
    sum_squares = sum(count**2 for count in counts)
    sum_cubes = sum(count**3 for count in counts)
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n**2 * (n - 1))
    n_runs = 1 + sum(a != b for a, b in pairwise(classes))
    return (
        _two_sided_p_value((n_runs - (n + 1 - sum_squares / n)) / math.sqrt(variance))
        if variance > 0
        else 1.0
    )


def serial_correlation_p_value(values: list[int]) -> float:
    """Return the p-value of a lag-1 autocorrelation test, which detects patterns such as sequential placeholders."""
    n, mean = len(values), sum(values) / len(values)
    sum_squares = sum((value - mean) ** 2 for value in values)
    if not sum_squares:
        return 0.0
    correlation = (
        sum((a - mean) * (b - mean) for a, b in pairwise(values)) / sum_squares
    )
    return _two_sided_p_value((correlation + 1 / n) * math.sqrt(n))


def chi_squared_tail(statistic: float, dof: int) -> float:
    if statistic <= 0:
        return 1.0
    half_stat, odd_offset = statistic / 2, dof % 2 / 2
    powers = (term + odd_offset for term in range(dof // 2))
    tail = sum(
        math.exp(power * math.log(half_stat) - half_stat - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, tail + (math.erfc(math.sqrt(half_stat)) if odd_offset else 0))


def _chi_squared_statistic(symbols: str, alphabet: str) -> float:
    n = len(symbols)
    proportions = _symbol_proportions(alphabet)
    return (
        sum(
            count**2 / (n * proportions[symbol])
            for symbol, count in Counter(symbols).items()
        )
        - n
    )


def _two_sided_p_value(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


@cache
def _symbol_proportions(alphabet: str) -> dict[str, float]:
    return {
        symbol: count / len(alphabet) for symbol, count in Counter(alphabet).items()
    }
