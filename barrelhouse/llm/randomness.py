"""Statistical randomness tests for tokens, implemented with Spark built-in functions.

The null hypothesis is that characters are independent and uniform over the encoding's alphabet:

- Chi-squared tests compare the frequencies of digits, uppercase letters and other characters, and
  of the characters within those classes, with the alphabet. Words and padding fail them.
- The runs test counts how often adjacent characters cross the midpoint of the alphabet. Camel-case
  identifiers cross too rarely.
- The serial-correlation test compares each character with the next. Counting sequences fail it.

Fisher's method combines them into one p-value.
"""

import math
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    coalesce,
    exp,
    instr,
    least,
    lit,
    log,
    log1p,
    regexp_count,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from barrelhouse.llm.columns import let

# Alphabets of the text encodings commonly used for keys, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": "234567" + ascii_uppercase,
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": digits + ascii_uppercase + ascii_lowercase + "+/",
    "base64url": digits + ascii_uppercase + ascii_lowercase + "_-",
}


def detect_encoding(token: Column) -> Column:
    """Return the index of the first alphabet in ``ENCODINGS`` that matches the token, or null.

    Single-case strings are far more often words than keys, so the small alphabets require a digit.
    """
    patterns = (
        ("^" if len(alphabet) > 36 else "^(?=.*[0-9])") + f"[{alphabet}]+$"
        for alphabet in ENCODINGS.values()
    )
    return coalesce(
        *(when(token.rlike(pattern), i) for i, pattern in enumerate(patterns))
    )


def log_p_value(token: Column, encoding: Column) -> Column:
    """Return the combined log p-value of all tests for a token of at least two characters.

    Both arguments are evaluated many times, so pass plain columns or bind them with ``let``.
    """
    alphabet = lit(list(ENCODINGS.values()))[encoding]
    size = lit([len(chars) for chars in ENCODINGS.values()])[encoding]

    def run_tests(values: Column) -> Column:
        uniformity = let(
            _class_chi_squared(token, encoding),
            partial(_uniformity_log_p, values, size),
        )
        independence = _runs_log_p(values, size) + _serial_correlation_log_p(
            values, size
        )
        return _fisher_combined_log_p(uniformity + independence, tests=4)

    return let(
        transform(split(token, ""), lambda char: instr(alphabet, char) - 1), run_tests
    )


def _class_chi_squared(token: Column, encoding: Column) -> Column:
    """Return the digit/uppercase/other chi-squared ``statistic`` and the number of ``classes``."""
    length = F.length(token).cast("double")
    observed = [
        regexp_count(token, lit(pattern)) for pattern in ("[0-9]", "[A-Z]", "[^0-9A-Z]")
    ]
    predicates = (
        str.isdigit,
        str.isupper,
        lambda char: not char.isdigit() and not char.isupper(),
    )
    class_probs = [
        [sum(map(pred, chars)) / len(chars) for chars in ENCODINGS.values()]
        for pred in predicates
    ]
    terms = (
        coalesce(try_divide(F.pow(count, 2), length * lit(probs)[encoding]), lit(0.0))
        for count, probs in zip(observed, class_probs)
    )
    num_classes = lit([sum(p > 0 for p in probs) for probs in zip(*class_probs)])[
        encoding
    ]
    return struct(
        (sum(terms) - length).alias("statistic"), num_classes.alias("classes")
    )


def _uniformity_log_p(values: Column, size: Column, of_classes: Column) -> Column:
    """Sum the log p-values of the independent between-class and within-class chi-squared tests."""

    def sum_squared_counts(sorted_values: Column) -> Column:
        # The k-th occurrence of a value adds 2k - 1, and the first c odd numbers sum to c squared.
        def accumulate(acc: Column, value: Column) -> Column:
            increment = when(acc[0] == value, acc[1] + 2).otherwise(1.0)
            return array(value.cast("double"), increment, acc[2] + increment)

        return aggregate(sorted_values, lit([-1.0, 0.0, 0.0]), accumulate)[2]

    total_chi2 = sum_squared_counts(sort_array(values)) * size / F.size(
        values
    ) - F.size(values)
    between_chi2 = of_classes["statistic"]
    num_classes = of_classes["classes"]
    return _chi_squared_log_sf(between_chi2, num_classes - 1) + _chi_squared_log_sf(
        total_chi2 - between_chi2, size - num_classes
    )


def _runs_log_p(values: Column, size: Column) -> Column:
    num_pairs = F.size(values) - 1
    crossings = _sum_adjacent_pairs(
        values, lambda a, b: (a < size / 2) != (b < size / 2)
    )
    return _normal_two_sided_log_p((2 * crossings - num_pairs) / sqrt(num_pairs))


def _serial_correlation_log_p(values: Column, size: Column) -> Column:
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    products = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return _normal_two_sided_log_p(products / variance / sqrt(F.size(values) - 1))


def _sum_adjacent_pairs(values: Column, pair_fn) -> Column:
    num_pairs = F.size(values) - 1
    terms = zip_with(
        F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), pair_fn
    )
    return aggregate(terms, lit(0.0), lambda acc, x: acc + x.cast("double"))


def _normal_two_sided_log_p(z_score: Column) -> Column:
    """Approximate ln P(|Z| > |z_score|) to within 2%, using Börjesson and Sundberg (1979)."""

    def log_two_tailed(z: Column) -> Column:
        divisor = 0.661 * z + 0.339 * sqrt(z * z + 5.51)
        return math.log(2 / math.pi) / 2 - z * z / 2 - log(divisor)

    return least(let(F.abs(z_score), log_two_tailed), lit(0.0))


def _chi_squared_log_sf(statistic: Column, dof: Column) -> Column:
    """Approximate ln P(X > statistic) with the Wilson-Hilferty (1931) cube-root transformation."""

    def log_upper_tail(z: Column) -> Column:
        log_tail = _normal_two_sided_log_p(z) - math.log(2)
        return when(z > 0, log_tail).otherwise(log1p(-exp(log_tail)))

    variance = 2 / (9 * dof)
    return let((cbrt(statistic / dof) - 1 + variance) / sqrt(variance), log_upper_tail)


def _fisher_combined_log_p(log_p_sum: Column, tests: int) -> Column:
    """Combine ``tests`` independent p-values with Fisher's method and return the log p-value."""

    def log_upper_tail(x: Column) -> Column:
        return log(sum(F.pow(x, k) / math.factorial(k) for k in range(tests))) - x

    return let(-log_p_sum, log_upper_tail)
