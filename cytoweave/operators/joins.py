"""Join helpers for cases where Spark's size estimates are unreliable.

Edges and packed rows compress so well that Spark may mistake the large side for the small one. It also
estimates a per-group aggregate to be as large as its input, so it shuffles all rows by group, which
sends a skewed group to one task. These helpers broadcast based on measured size and, above the limit,
salt the hot keys identified by row counts. None of this requires adaptive query execution.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    NumericType,
    StringType,
    StructType,
)

from cytoweave.functions.scalars import hash_bucket, or_zero
from cytoweave.sources.scratch import materialize_with_metrics

# Maximum size of a broadcast table, in bytes.
BROADCAST_BYTES = 64 * 2**20

# A key with more rows than this is hot and is split into at most MAX_SALTS salt buckets of this target size.
SALTED_ROWS = 500
MAX_SALTS = 2**16

# Only keys above this fraction of the rows are salted, which caps the number of hot keys at its reciprocal.
MIN_HOT_KEY_FRACTION = 1e-5

_FIELD_BYTES = 8


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate the in-memory size of each row of `df`, in bytes."""
    return sum(
        (_estimate_value_bytes(df[field.name], field.dataType) for field in df.schema),
        lit(_FIELD_BYTES),
    )


def _estimate_value_bytes(value: Column, kind: DataType) -> Column:
    base_bytes = lit(_FIELD_BYTES).cast("bigint")
    if isinstance(kind, StringType | BinaryType):
        return base_bytes + or_zero(octet_length(value))
    if isinstance(kind, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            base_bytes,
        )
    if isinstance(kind, ArrayType):
        return or_zero(
            aggregate(
                value,
                base_bytes,
                lambda acc, x: acc + _estimate_value_bytes(x, kind.elementType),
            )
        )
    return base_bytes


def fits_broadcast(df: DataFrame, n_rows: int) -> bool:
    """Return whether `n_rows` rows are sure to fit the broadcast limit, which requires fixed-width columns."""
    is_fixed_width = all(
        isinstance(field.dataType, NumericType | BooleanType) for field in df.schema
    )
    return (
        is_fixed_width
        and n_rows * _FIELD_BYTES * (len(df.columns) + 1) <= BROADCAST_BYTES
    )


def with_join_hint(lookup: DataFrame, n_rows: int) -> DataFrame:
    """Add a join hint to a lookup table: broadcast if its row count allows, otherwise sort-merge."""
    return broadcast(lookup) if fits_broadcast(lookup, n_rows) else lookup.hint("merge")


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize `df` and return it with its estimated in-memory size in bytes."""
    materialized, metrics = materialize_with_metrics(
        df, n_bytes=F.sum(estimate_row_bytes(df))
    )
    return materialized, metrics["n_bytes"] or 0


def materialize_lookup(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize `df` and return it along with whether it is small enough to broadcast."""
    materialized, n_bytes = materialize_with_size(df)
    return materialized, n_bytes <= BROADCAST_BYTES


def prepare_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup table and add a broadcast or sort-merge hint based on its measured size."""
    materialized, can_broadcast = materialize_lookup(lookup)
    return broadcast(materialized) if can_broadcast else materialized.hint("merge")


class SkewJoiner:
    """Join rows to lookup tables on a potentially skewed `key`.

    `row_key` distinguishes rows that share a join key. Hot keys are counted once, when a join first needs
    them, from `rows` or, if given, from `source`, an upstream table that is cheaper to scan.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: str | Sequence[str],
        row_key: str,
        source: DataFrame | None = None,
    ):
        self.rows = rows
        self._source = rows if source is None else source
        self._key = [key] if isinstance(key, str) else list(key)
        self._row_key = row_key

    def look_up(self, lookup: DataFrame, n_rows: int, how: str = "inner") -> DataFrame:
        """Join a narrow lookup table of at most `n_rows` rows, broadcasting it if it fits and salting otherwise."""
        if fits_broadcast(lookup, n_rows):
            return self.rows.join(broadcast(lookup), self._key, how)
        return self.join(lookup, how)

    def join(self, one: DataFrame, how: str = "inner") -> DataFrame:
        """Join with `one`, salting hot keys and replicating their matches. Supports inner and all left join types."""
        return join_with_hot_keys(
            self.rows, one, self._key, self._row_key, self._hot, how
        )

    @cached_property
    def _hot(self) -> DataFrame | None:
        counts = (
            self._source.groupBy(*self._key)
            .agg(count("*").alias("_size"))
            .where(col("_size") > SALTED_ROWS)
        )
        counts, metrics = materialize_with_metrics(counts, n_rows=F.sum("_size"))
        if not metrics["n_rows"]:
            return None
        return counts.where(col("_size") > metrics["n_rows"] * MIN_HOT_KEY_FRACTION)


def join_with_hot_keys(
    many: DataFrame,
    one: DataFrame,
    key: list[str],
    row_key: str,
    hot_keys: DataFrame | None,
    how: str = "inner",
) -> DataFrame:
    """Run a many-to-one shuffle join that salts `hot_keys`, given as rows of (*key, row count in `many`)."""
    if hot_keys is None:
        return many.join(one.hint("merge"), key, how)
    required_salts = least(ceil(col("_size") / SALTED_ROWS), lit(MAX_SALTS)).cast("int")
    hot_keys = broadcast(
        hot_keys.toDF(*key, "_size").select(*key, required_salts.alias("_n_salts"))
    )
    n_salts = coalesce("_n_salts", lit(1))
    salted = many.join(hot_keys, key, "left").withColumn(
        "_salt", hash_bucket(n_salts, row_key)
    )
    salt_values = explode(sequence(lit(0), n_salts - 1))
    replicated = one.join(hot_keys, key, "left").withColumn("_salt", salt_values)
    joined = salted.drop("_n_salts").join(
        replicated.drop("_n_salts").hint("merge"), [*key, "_salt"], how
    )
    return joined.drop("_salt")


def salted_join(
    many: DataFrame,
    one: DataFrame,
    key: str | Sequence[str],
    row_key: str,
    how: str = "inner",
) -> DataFrame:
    """Run a single `SkewJoiner.join`. `many` is read twice, so it should be materialized."""
    return SkewJoiner(many, key, row_key).join(one, how)


def look_up(
    many: DataFrame,
    one: DataFrame,
    key: str | Sequence[str],
    row_key: str,
    how: str = "inner",
) -> DataFrame:
    """Join a lookup table of unknown size, broadcasting it if its measured size fits and salting hot keys otherwise."""
    one, can_broadcast = materialize_lookup(one)
    return (
        many.join(broadcast(one), key, how)
        if can_broadcast
        else salted_join(many, one, key, row_key, how)
    )


def with_group_aggregates(
    rows: DataFrame,
    key: list[str],
    row_key: str,
    aggs: Sequence[Column],
    n_rows: int,
    repeats: int = 1,
) -> DataFrame:
    """Join the per-`key` aggregates `aggs` back onto `rows`, which has at most `n_rows` rows and is read twice.

    Unless the input is small, the same aggregation also counts the groups and detects hot keys. The aggregates
    are broadcast if `repeats` copies of them would fit within the broadcast limit.
    """
    size = col("_size")
    groups = rows.groupBy(*key).agg(*aggs, count("*").alias("_size"))
    n_groups = n_rows
    hot_keys = None
    if not fits_broadcast(groups.drop("_size"), repeats * n_groups):
        n_hot_rows = F.sum(when(size > SALTED_ROWS, size))
        groups, metrics = materialize_with_metrics(
            groups, n_groups=count("*"), n_hot=n_hot_rows
        )
        n_groups = metrics["n_groups"]
        if metrics["n_hot"]:
            hot_keys = groups.where(
                size > max(SALTED_ROWS, metrics["n_hot"] * MIN_HOT_KEY_FRACTION)
            ).select(*key, size)
    groups = groups.drop("_size")
    if fits_broadcast(groups, repeats * n_groups):
        return rows.join(broadcast(groups), key)
    return join_with_hot_keys(rows, groups, key, row_key, hot_keys)
