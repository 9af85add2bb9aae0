"""Column expressions that test whether a token was drawn at random from its encoding's alphabet.

Random keys pass these tests. Words, identifiers and paths fail because they repeat characters (chi-squared), have
long runs of one character class (runs), or follow alphabetical sequences (serial correlation). See Knuth, "The Art
of Computer Programming", volume 2, section 3.3.2.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    cbrt,
    coalesce,
    exp,
    expr,
    get,
    greatest,
    length,
    lit,
    log,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    transform,
    when,
)

from ticketlake.functions.binding import bind

# The character classes of each encoding, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "lower_base32": (ascii_lowercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits, "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits, "-_"),
}
_SINGLE_CLASS_REGEX = "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
# Polynomial approximation of the normal tail, from Abramowitz and Stegun, formula 26.2.17.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def detect_encoding(token: Column) -> Column:
    """Return the encoding with the smallest alphabet that covers ``token``.

    Returns null if no encoding matches or the token uses a single character class, such as a plain word or number.
    """
    encoding = when(token.rlike(f"^(?:{_SINGLE_CLASS_REGEX})$"), lit(None))
    for name, classes in ENCODINGS.items():
        encoding = encoding.when(
            token.rlike(f"^[{re.escape(''.join(classes))}]+$"), name
        )
    return encoding


def p_value(token: Column, encoding: Column) -> Column:
    """Combine the p-values of all tests using Fisher's method.

    The result is the probability that a random token of the same length and encoding looks at least as regular.
    """
    tests = (uniformity_test, runs_test, serial_test)
    neg_log_sum = -sum(
        log(greatest(test(token, encoding), lit(1e-100))) for test in tests
    )
    return bind(neg_log_sum, lambda x: exp(-x) * (1 + x + x * x / 2))


def uniformity_test(token: Column, encoding: Column) -> Column:
    """Return the upper-tail p-value of Pearson's chi-squared test on character frequencies.

    Tokens are often shorter than their alphabet, which makes the statistic far more skewed than its asymptotic
    distribution. Its exact first three moments are therefore matched using the Wilson-Hilferty cube-root transform.
    """
    n = length(token).cast("double")
    k = length(_alphabet(encoding))
    distinct_chars = array_distinct(split(token, ""))
    sum_squares = _array_sum(
        transform(distinct_chars, lambda char: (n - length(replace(token, char))) ** 2)
    )
    z_score = (k / n * sum_squares - n - (k - 1)) / sqrt(2 * (k - 1) * (n - 1) / n)
    skewness = (k + 2 * (n - 3)) / sqrt(n * (n - 1) * (k - 1) / 2)
    return _normal_upper_tail(
        bind(skewness, lambda g: 6 / g * (cbrt(1 + g * z_score / 2) - 1) + g / 6)
    )


def runs_test(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the number of runs of digits, uppercase letters, lowercase letters and symbols."""
    n = length(token)
    p_pair = _single_class_probability(encoding, 2)
    p_triple = _single_class_probability(encoding, 3)
    variance = (n - 1) * p_pair * (1 - p_pair) + 2.0 * (n - 2) * (p_triple - p_pair**2)
    deviation = (
        regexp_count(token, lit(_SINGLE_CLASS_REGEX)) - 1 - (n - 1) * (1 - p_pair)
    )
    return 2 * _normal_upper_tail(F.abs(deviation) / sqrt(variance))


def serial_test(token: Column, encoding: Column) -> Column:
    """Return the two-sided p-value for the serial correlation between adjacent character values."""
    alphabet = _alphabet(encoding)
    k = length(alphabet)
    centred = transform(split(token, ""), lambda c: position(c, alphabet) - (k + 1) / 2)
    products = bind(
        centred,
        lambda x: transform(
            x, lambda value, i: value * coalesce(get(x, i - 1), lit(0.0))
        ),
    )
    return 2 * _normal_upper_tail(
        F.abs(_array_sum(products)) / ((k * k - 1) / 12) / sqrt(length(token) - 1)
    )


def _alphabet(encoding: Column) -> Column:
    entries = ", ".join(
        f"'{name}', '{''.join(classes)}'" for name, classes in ENCODINGS.items()
    )
    return expr(f"map({entries})")[encoding]


def _single_class_probability(encoding: Column, n_chars: int) -> Column:
    """Return the probability that ``n_chars`` random characters all belong to the same class."""
    entries = ", ".join(
        f"'{name}', {sum(len(chars) ** n_chars for chars in classes) / len(''.join(classes)) ** n_chars}D"
        for name, classes in ENCODINGS.items()
    )
    return expr(f"map({entries})")[encoding]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normal_upper_tail(z_score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds ``z_score``."""

    def approximate_tail(z: Column) -> Column:
        t = 1 / (1 + _TAIL_SCALE * F.abs(z))
        polynomial = reduce(
            lambda acc, coefficient: t * (acc + coefficient),
            reversed(_TAIL_COEFFICIENTS),
            0.0,
        )
        tail_probability = exp(-z * z / 2) / math.sqrt(2 * math.pi) * polynomial
        return F.abs((z < 0).cast("double") - tail_probability)

    return bind(z_score, approximate_tail)
