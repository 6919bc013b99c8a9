"""Argument checks that fail before any Spark work starts."""

import math
from collections.abc import Collection
from numbers import Integral, Real


def require_choice(name: str, value: object, choices: Collection[str]) -> None:
    if value not in choices:
        raise ValueError(f"{name} must be one of {', '.join(choices)}; got {value!r}")


def require_integer(name: str, value: object, min_value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, Integral) or value < min_value:
        raise ValueError(
            f"{name} must be a whole number of at least {min_value}; got {value!r}"
        )


def require_number(
    name: str, value: object, min_value: float, max_value: float = math.inf
) -> None:
    is_number = (
        isinstance(value, Real) and not isinstance(value, bool) and math.isfinite(value)
    )
    if not is_number or not min_value <= value <= max_value:
        raise ValueError(
            f"{name} must be a finite number from {min_value} to {max_value}; got {value!r}"
        )
