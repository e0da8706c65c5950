"""Statistical tests of whether a string is uniformly random over an encoding's alphabet."""

import math
import string
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

LOWER = string.ascii_lowercase
UPPER = string.ascii_uppercase
DIGITS = string.digits
# Alphabets used to encode keys, smallest first, each with its characters in value order.
ALPHABETS = (
    DIGITS + LOWER[:6],
    DIGITS + UPPER[:6],
    UPPER + DIGITS[2:8],
    DIGITS + LOWER,
    DIGITS + UPPER,
    DIGITS + UPPER + LOWER,
    UPPER + LOWER + DIGITS + "+/",
    UPPER + LOWER + DIGITS + "-_",
)
# These make up about two thirds of European-language text but only a third of the alphabet.
COMMON_LETTERS = "aehinorst"
MIN_ENTROPY_BITS = 72


def infer_alphabet(token: str) -> str | None:
    """Return the smallest alphabet that contains all of the token's characters.

    Return None if no alphabet matches or the token is too short to be a key in that alphabet.
    Tokens with only digits or only single-case letters are treated as plain text and return None.
    """
    chars = set(token)
    if (
        sum(not chars.isdisjoint(char_class) for char_class in (LOWER, UPPER, DIGITS))
        < 2
    ):
        return None
    alphabet = next(
        (alphabet for alphabet in ALPHABETS if chars.issubset(alphabet)), None
    )
    return (
        alphabet
        if alphabet and len(token) * math.log2(len(alphabet)) >= MIN_ENTROPY_BITS
        else None
    )


def chi_squared_survival(statistic: float, dof: int) -> float:
    """Return the upper-tail probability, using the finite series for integer degrees of freedom."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(1.0, sum(terms) + dof % 2 * math.erfc(math.sqrt(half)))


def _two_sided_normal_p_value(z_score: float) -> float:
    return math.erfc(abs(z_score) / math.sqrt(2))


def _character_class(character: str) -> tuple[bool, ...]:
    return character.islower(), character.isupper(), character.lower() in COMMON_LETTERS


def uniformity_test(observed: Sequence, population: Sequence) -> float:
    """Return Pearson's chi-squared p-value for `observed` against frequencies in `population`."""
    counts = Counter(observed)
    population_counts = Counter(population)
    squares = sum(
        count * count / population_counts[value] for value, count in counts.items()
    )
    statistic = squares * len(population) / len(observed) - len(observed)
    return chi_squared_survival(statistic, len(population_counts) - 1)


def runs_test(values: Sequence[int], size: int) -> float:
    """Return the p-value of a runs test above and below the midpoint of `range(size)`."""
    n_pairs = len(values) - 1
    transitions = sum(
        (2 * prev < size) != (2 * curr < size) for prev, curr in pairwise(values)
    )
    return _two_sided_normal_p_value(
        max(abs(2 * transitions - n_pairs) - 1, 0) / math.sqrt(n_pairs)
    )


def serial_correlation_test(values: Sequence[int], size: int) -> float:
    """Return the p-value of a lag-1 autocorrelation test on values in `range(size)`."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    products = sum((prev - mean) * (curr - mean) for prev, curr in pairwise(values))
    return _two_sided_normal_p_value(products / variance / math.sqrt(len(values) - 1))


def p_value(token: str, alphabet: str) -> float:
    """Return the combined p-value of all tests under the null hypothesis that the token is random.

    Uniformity is tested on characters, on character classes (less sparse for short tokens), and on
    consecutive differences (which detect sequential patterns). The tests are dependent, so their
    p-values are combined with Simes' method.
    """
    values = [alphabet.index(character) for character in token]
    size = len(alphabet)
    p_values = sorted(
        [
            uniformity_test(token, alphabet),
            uniformity_test(
                [*map(_character_class, token)], [*map(_character_class, alphabet)]
            ),
            uniformity_test(
                [(curr - prev) % size for prev, curr in pairwise(values)], range(size)
            ),
            runs_test(values, size),
            serial_correlation_test(values, size),
        ]
    )
    return min(p * len(p_values) / rank for rank, p in enumerate(p_values, 1))
