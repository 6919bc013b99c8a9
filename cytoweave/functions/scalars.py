"""Column expressions for numeric and string scalars."""

import math

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    lit,
    min_by,
    pmod,
    shiftrightunsigned,
    struct,
    try_validate_utf8,
    when,
    xxhash64,
)

# Results smaller than this are floating-point noise and are reported as 0.
NOISE_THRESHOLD = 1e-9

# Scores are compared at this many decimal places so that summation order cannot affect ranking.
SCORE_DECIMALS = 6

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite; null stays null. Spark orders NaN above infinity."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def is_positive(value: Column | str) -> Column:
    """Check that a value is finite and positive, in a form that supports Parquet predicate pushdown."""
    return (to_column(value) > 0) & (to_column(value) < math.inf)


def is_non_negative(value: Column | str) -> Column:
    """Check that a value is finite and non-negative, in a form that supports Parquet predicate pushdown."""
    return (to_column(value) >= 0) & (to_column(value) < math.inf)


def is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)


def or_zero(value: Column | str) -> Column:
    return coalesce(to_column(value), lit(0))


def denoise(value: Column | str) -> Column:
    return when(F.abs(value) < NOISE_THRESHOLD, 0.0).otherwise(to_column(value))


def round_score(score: Column | str) -> Column:
    return F.round(score, SCORE_DECIMALS)


def round_to_significant_bits(
    value: Column | str | np.ndarray, bits: int = 24
) -> Column | np.ndarray:
    """Round a double to `bits` significant bits regardless of magnitude, using Veltkamp splitting.

    Sums of the rounded values are exact unless their magnitudes differ greatly. Rounding the sum again
    removes any remaining dependence on summation order.
    """
    scaled = to_column(value) * float(2 ** (53 - bits) + 1)
    return scaled - (scaled - to_column(value))


def top_label(label: Column | str, score: Column | str) -> Column:
    """Return an aggregate that selects the highest-scoring label, breaking ties by smallest label."""
    return min_by(
        label,
        struct((-to_column(score)).alias("score"), to_column(label).alias("label")),
    )


def seeded_fraction(seed: Column | int, *keys: Column | str) -> Column:
    """Hash the seed and keys to a deterministic value in [0, 1), independent of row order."""
    return shiftrightunsigned(xxhash64(lit(seed).cast("bigint"), *keys), 11) / float(
        2**53
    )


def hash_bucket(n_buckets: Column | int, *keys: Column | str) -> Column:
    return pmod(xxhash64(*keys), lit(n_buckets)).cast("int")


def strip_white_space(text: Column | str) -> Column:
    return btrim(text, lit(WHITE_SPACE))


def decode_utf8(data: Column | str) -> Column:
    """Decode a binary or string column as UTF-8, returning null for invalid input."""
    return try_validate_utf8(to_column(data).cast("string"))
