"""Validation rules for PCA results, applied to a table with one metadata row per result.

All rules are row-level expressions, so validation needs no shuffle and also works on streams. Comparisons
with null, NaN or missing values never violate a rule; separate rules check for missing values.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    create_map,
    inline,
    lit,
    size,
    try_element_at,
    when,
)

# The result format: its version, run attributes, and datasets with their number of dimensions.
FORMAT_VERSION = "1"
ATTRIBUTES = (
    "format_version",
    "tool",
    "tool_version",
    "solver",
    "n_components",
    "random_state",
)
NUMERIC_DATASETS = {"embedding": 2, "loadings": 2, "variance": 1, "variance_ratio": 1}
ID_DATASETS = {"cell_ids": 1, "gene_ids": 1}
NUMERIC_TYPE = "float64"
MAX_RATIO_SUM = 1.000001

SolversByTool = Mapping[str, Sequence[str]]

# Default allowlist of tools and their solvers; callers can override it.
KNOWN_TOOLS = {"tool_a": ("arpack", "randomized"), "tool_b": ("irlba",)}

VALID, INVALID, UNREADABLE = 0, 1, 2

# Summary columns reported for valid results.
SUMMARY_EXPRESSIONS = {
    "n_cells": "get(embedding.shape, 0)",
    "n_genes": "get(loadings.shape, 0)",
    "n_components": "get(embedding.shape, 1)",
    "tool": "attrs.tool",
    "tool_version": "attrs.tool_version",
    "solver": "attrs.solver",
}


class _ValidationRule(NamedTuple):
    """A row-level check on a result's metadata.

    `broken` is the SQL predicate for a violation and `found` is the SQL expression for the actual value,
    which fills the `%s` placeholder in `message`.
    """

    name: str
    subject: str
    broken: str
    message: str
    found: str = "''"


def with_errors(results: DataFrame, tools: SolversByTool = KNOWN_TOOLS) -> DataFrame:
    """Add an `errors` array with one (rule, subject, message) struct per rule violation."""
    solvers_by_tool = create_map(
        *[
            lit(item)
            for tool, solvers in tools.items()
            for item in (tool, list(solvers))
        ]
    )
    io_rule = _ValidationRule(
        "io",
        "file",
        "file_state IS DISTINCT FROM 'ok'",
        "cannot be read: %s",
        "file_state",
    )
    content_errors = _build_errors_column(
        [*_attribute_rules(), *_dataset_rules(), *_shape_rules(), *_value_rules()]
    )
    errors = when(F.expr(io_rule.broken), _build_errors_column([io_rule])).otherwise(
        content_errors
    )
    results_with_solvers = results.withColumn(
        "tool_solvers", try_element_at(solvers_by_tool, "attrs.tool")
    )
    return results_with_solvers.withColumn("errors", errors).drop("tool_solvers")


def explode_errors(validated_df: DataFrame) -> DataFrame:
    return validated_df.select("run_id", "file_path", inline("errors"))


def summarize_validation(validated_df: DataFrame) -> DataFrame:
    """Return one row per result with its verdict and status code, plus a summary if it is valid."""
    n_errors = size("errors")
    status = (
        when(n_errors == 0, VALID)
        .when(col("file_state") == "ok", INVALID)
        .otherwise(UNREADABLE)
    )
    return validated_df.select(
        "run_id",
        when(n_errors == 0, "OK").otherwise("INVALID").alias("verdict"),
        status.alias("status_code"),
        n_errors.alias("n_errors"),
        *[
            when(n_errors == 0, F.expr(expr)).alias(name)
            for name, expr in SUMMARY_EXPRESSIONS.items()
        ],
    )


def _build_errors_column(rules: Sequence[_ValidationRule]) -> Column:
    def build_error_sql(rule: _ValidationRule) -> str:
        message = f"format_string('{rule.subject} {rule.message}', {rule.found})"
        fields = (
            f"'rule', '{rule.name}', 'subject', '{rule.subject}', 'message', {message}"
        )
        return f"CASE WHEN {rule.broken} THEN named_struct({fields}) END"

    return array_compact(array(*[F.expr(build_error_sql(rule)) for rule in rules]))


def _attribute_rules() -> list[_ValidationRule]:
    value_checks = {
        "format_version": (
            f"attrs.format_version != '{FORMAT_VERSION}'",
            f'is "%s", not "{FORMAT_VERSION}"',
        ),
        "tool": (
            "attrs.tool IS NOT NULL AND tool_solvers IS NULL",
            '"%s" is not a known tool',
        ),
        "solver": (
            "NOT array_contains(tool_solvers, attrs.solver)",
            '"%s" is not offered by this tool',
        ),
    }
    return [
        *(
            _ValidationRule(
                "missing_attribute",
                name,
                f"attrs.{name} IS NULL",
                "is a required attribute",
            )
            for name in ATTRIBUTES
        ),
        *(
            _ValidationRule("bad_attribute", name, *check, f"attrs.{name}")
            for name, check in value_checks.items()
        ),
    ]


def _dataset_rules() -> list[_ValidationRule]:
    rules = []
    for name, ndim in (NUMERIC_DATASETS | ID_DATASETS).items():
        actual = f"array_size({name}.shape)"
        rules.append(
            _ValidationRule(
                "missing_dataset", name, f"{name} IS NULL", "is a required dataset"
            )
        )
        rules.append(
            _ValidationRule(
                "ndim",
                name,
                f"{actual} != {ndim}",
                f"has %s dimensions, not {ndim}",
                actual,
            )
        )
    for name in NUMERIC_DATASETS:
        actual = f"{name}.dtype"
        rules.append(
            _ValidationRule(
                "dtype",
                name,
                f"{actual} != '{NUMERIC_TYPE}'",
                f"has type %s, not {NUMERIC_TYPE}",
                actual,
            )
        )
    return rules


def _shape_rules() -> list[_ValidationRule]:
    has_all_datasets = " AND ".join(
        f"{name} IS NOT NULL" for name in NUMERIC_DATASETS | ID_DATASETS
    )
    expected_components = ("get(embedding.shape, 1)", "the number of embedding columns")
    size_checks = {
        "loadings": ("get(loadings.shape, 1)", *expected_components),
        "variance": ("get(variance.shape, 0)", *expected_components),
        "variance_ratio": ("get(variance_ratio.shape, 0)", *expected_components),
        "n_components": ("attrs.n_components", *expected_components),
        "cell_ids": (
            "get(cell_ids.shape, 0)",
            "get(embedding.shape, 0)",
            "the number of embedding rows",
        ),
        "gene_ids": (
            "get(gene_ids.shape, 0)",
            "get(loadings.shape, 0)",
            "the number of loadings rows",
        ),
    }
    return [
        _ValidationRule(
            "shape",
            name,
            f"{has_all_datasets} AND {actual} != {expected}",
            f"has size %s, which is not {description}",
            actual,
        )
        for name, (actual, expected, description) in size_checks.items()
    ]


def _value_rules() -> list[_ValidationRule]:
    ratio_sum = "aggregate(variance_ratio.vals, 0D, (total, ratio) -> total + ratio)"
    ratio_out_of_range = (
        "exists(variance_ratio.vals, ratio -> nanvl(ratio, 0D) NOT BETWEEN 0 AND 1)"
    )
    return [
        _ValidationRule(
            "range",
            "variance_ratio",
            ratio_out_of_range,
            "has values outside of [0, 1]",
        ),
        _ValidationRule(
            "range",
            "variance",
            "exists(variance.vals, value -> value < 0)",
            "has negative values",
        ),
        _ValidationRule(
            "sum",
            "variance_ratio",
            f"nanvl({ratio_sum}, 0D) > {MAX_RATIO_SUM}D",
            "sums to %s, above 1",
            ratio_sum,
        ),
    ]
