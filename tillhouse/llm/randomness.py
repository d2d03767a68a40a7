"""Tests of whether a token was drawn uniformly from an alphabet, as built-in expressions.

A generated key passes them all. A word, a path or a counter fails at least one: it favours some
symbols, stays too long in one half of the alphabet, or lets each symbol follow from the last.
"""

import math
import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.llm.arrays import let, total

# The alphabets that keys are written in, smallest first.
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Latin letters from the commonest in prose to the rarest, and then all other symbols.
_LETTERS_BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
_SYMBOLS_BY_FREQUENCY = (
    _LETTERS_BY_FREQUENCY + _LETTERS_BY_FREQUENCY.upper() + digits + "+/-_"
)

_EXPECTED_PER_BIN = 4


def infer_encoding(token: Column) -> Column:
    """The smallest alphabet that holds the token; null if none does.

    A token needs both letters and digits to suggest one of the alphabets below base 62. Otherwise
    every long word and number would be judged by an alphabet chosen to fit it.
    """
    mixed = token.rlike("[0-9]") & token.rlike("[A-Za-z]")
    cases = (
        F.when(
            token.rlike(f"^[{re.escape(alphabet)}]+$")
            & (mixed | (len(alphabet) >= 62)),
            name,
        )
        for name, alphabet in ENCODINGS.items()
    )
    return F.coalesce(*cases)


def run_randomness_tests(token: Column, encoding: Column) -> Column:
    """The p-values ``uniformity``, ``runs`` and ``serial`` of a token of eight symbols or more.

    Uniformity is tested on groups of symbols. Any grouping is fair to a random token, and putting
    the common letters together shows up a word most clearly.
    """

    def tested(
        test: Callable[[Column, Column], Column], order: str | None = None
    ) -> Column:
        alphabets = [
            sorted(a, key=order.index) if order else a for a in ENCODINGS.values()
        ]
        table = F.map_from_arrays(
            F.lit(list(ENCODINGS)), F.lit(list(map("".join, alphabets)))
        )

        def over(alphabet: Column) -> Column:
            values = F.transform(
                F.split(token, ""), lambda char: F.position(char, alphabet) - 1
            )
            return let(values, lambda known: test(known, F.length(alphabet)))

        return let(table[encoding], over)

    p_values = F.struct(
        tested(_uniformity_test, _SYMBOLS_BY_FREQUENCY).alias("uniformity"),
        tested(_runs_test).alias("runs"),
        tested(_serial_correlation_test).alias("serial"),
    )
    return F.when(encoding.isNotNull(), p_values)


def combine_p_values(p_values: Column) -> Column:
    """One p-value for the whole :func:`battery`, by Simes's rule."""
    ordered = let(
        p_values, lambda p: F.sort_array(F.array(p.uniformity, p.runs, p.serial))
    )
    return F.array_min(F.transform(ordered, lambda p, place: p * 3 / (place + 1)))


def _uniformity_test(values: Column, size: Column) -> Column:
    """Pearson's chi-squared test, on as many ranges of the alphabet as the token can fill."""
    n = F.size(values)
    n_bins = F.least(F.floor(n / _EXPECTED_PER_BIN), size)

    def excess(number: Column) -> Column:
        def of_range(edges: Column) -> Column:
            observed = F.size(
                F.filter(values, lambda v: (v >= edges[0]) & (v < edges[1]))
            )
            expected = n * (edges[1] - edges[0]) / size
            return (observed - expected) ** 2 / expected

        return let(
            F.array(*(F.floor((number - i) * size / n_bins) for i in (1, 0))), of_range
        )

    statistic = total(F.transform(F.sequence(F.lit(1), n_bins), excess))
    # Wilson and Hilferty: the cube root of a chi-squared variable is close to normal.
    variance = 2 / (9 * (n_bins - 1))
    return _normal_survival(
        (F.cbrt(statistic / (n_bins - 1)) - 1 + variance) / F.sqrt(variance)
    )


def _runs_test(values: Column, size: Column) -> Column:
    """Runs in the lower and upper half of the alphabet: each step ends one with chance one half."""
    steps = F.size(values) - 1
    changes = _sum_adjacent_pairs(
        values, lambda a, b: ((2 * a < size) != (2 * b < size)).cast("int")
    )
    distance = F.greatest(F.abs(changes - steps / 2) - 0.5, F.lit(0.0))
    return 2 * _normal_survival(distance / F.sqrt(steps / 4))


def _serial_correlation_test(values: Column, size: Column) -> Column:
    """The correlation of each symbol with the next, by the alphabet's own mean and variance."""
    mean = (size - 1) / 2
    variance = (size * size - 1) / 12
    products = _sum_adjacent_pairs(values, lambda a, b: (a - mean) * (b - mean))
    return 2 * _normal_survival(F.abs(products) / variance / F.sqrt(F.size(values) - 1))


def _sum_adjacent_pairs(
    values: Column, term: Callable[[Column, Column], Column]
) -> Column:
    steps = F.size(values) - 1
    return total(F.zip_with(F.slice(values, 1, steps), F.slice(values, 2, steps), term))


def _normal_survival(score: Column) -> Column:
    """The chance that a standard normal variable exceeds ``score``.

    This is Börjesson and Sundberg's approximation, which is within 0.3% however far out.
    """

    def tail(z: Column) -> Column:
        density = F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        beyond = density / (0.661 * F.abs(z) + 0.339 * F.sqrt(z * z + 5.51))
        return F.when(z >= 0, beyond).otherwise(1 - beyond)

    return let(score, tail)
