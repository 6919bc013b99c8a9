"""Array column expressions, mostly for sparse vectors stored as parallel index and value arrays."""

import json
from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    exists,
    from_json,
    get,
    lit,
    map_from_arrays,
    map_values,
    map_zip_with,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from cytoweave.functions.scalars import to_column, is_false_or_null, is_finite


def literal_array(values: Sequence | np.ndarray, element_type: str) -> Column:
    """Build an array literal as a single plan node; `F.lit` would create one node per element."""
    json_text = json.dumps(
        values.tolist() if isinstance(values, np.ndarray) else list(values)
    )
    return from_json(lit(json_text), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row even if `body` has repeated or nested references to it."""
    return transform(array(value), lambda x: body(x))[0]


def count_at_most(sorted_values: Sequence[int] | np.ndarray, value: Column) -> Column:
    """Count the elements of ascending `sorted_values` that are at most `value`, using binary search."""
    lookup = literal_array(sorted_values, "bigint")
    steps = literal_array(
        [2**bit for bit in reversed(range(len(sorted_values).bit_length()))], "int"
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            get(lookup, acc + step - 1) <= value, acc + step
        ).otherwise(acc),
    )


def or_empty(values: Column | str) -> Column:
    return coalesce(values, array())


def array_sum(
    values: Column | str, finish: Callable[[Column], Column] | None = None
) -> Column:
    """Sum an array and apply `finish` to the result if given, evaluating the sum only once."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x, finish)


def all_finite(values: Column | str) -> Column:
    return ~exists(values, lambda value: is_false_or_null(is_finite(value)))


def squared_distance(left: Column | str, right: Column | str) -> Column:
    return array_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b)))


def zip_named(**arrays: Column | str) -> Column:
    """Zip arrays by position into structs, using the keyword names as field names."""
    return arrays_zip(
        *[to_column(values).alias(name) for name, values in arrays.items()]
    )


def outer_zip(
    left: tuple[Column | str, Column | str], right: tuple[Column | str, Column | str]
) -> Column:
    """Outer join two (indices, values) vectors into sorted (index, left, right) structs; missing values are null."""
    joined = map_zip_with(
        map_from_arrays(*map(or_empty, left)),
        map_from_arrays(*map(or_empty, right)),
        lambda index, a, b: struct(
            index.alias("index"), a.alias("left"), b.alias("right")
        ),
    )
    return sort_array(map_values(joined))
