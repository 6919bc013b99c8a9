"""Embeddings as tab-separated text: an id and then one number per dimension on each line."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    raise_error,
    row_number,
    size,
    split,
    substring_index,
    when,
)

from cytoweave.arguments import require_choice, require_integer
from cytoweave.functions.arrays import all_finite
from cytoweave.functions.scalars import is_false_or_null
from cytoweave.sources.outputs import Draft
from cytoweave.sources.text import read_lines

ID_LABEL = "cell_id"
FORMATS = ("tsv", "parquet")

# Possessive quantifiers keep matching linear on very long lines.
_DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


@dataclass(frozen=True, eq=False)
class EmbeddingText:
    """Rows (line_no, line) of one or more embedding files with `dimensions` numbers per line.

    Quotes are treated as literal characters. Headers may appear on any line, as in concatenated files.
    """

    lines: DataFrame
    dimensions: int

    @classmethod
    def read(
        cls, spark: SparkSession, path: str | list[str], dimensions: int
    ) -> "EmbeddingText":
        """Read text files. `dimensions` is not inferred, since malformed lines could outnumber valid ones."""
        require_integer("dimensions", dimensions, 1)
        return cls(read_lines(spark, path), dimensions)

    def points(self) -> DataFrame:
        """Return (cell_pos, cell_id, vec) for the first valid line per id, with the line number as cell_pos."""
        occurrence = row_number().over(
            Window.partitionBy("cell_id").orderBy("cell_pos")
        )
        valid_points = self.lines.where(self._defect().isNull()).select(
            col("line_no").alias("cell_pos"),
            _line_id().alias("cell_id"),
            self._numbers().alias("vec"),
        )
        return (
            valid_points.withColumn("occurrence", occurrence)
            .where("occurrence = 1")
            .drop("occurrence")
        )

    def malformed(self) -> DataFrame:
        """Return the malformed lines, each with its `reason`."""
        return self.lines.withColumn("reason", self._defect()).where(
            "reason IS NOT NULL"
        )

    def set_aside(self, points: DataFrame) -> DataFrame:
        """Return the malformed and duplicate lines excluded from `points`, each with its `reason`."""
        rejected_lines = self.lines.join(
            points.selectExpr("cell_pos AS line_no"), "line_no", "left_anti"
        )
        return rejected_lines.withColumn(
            "reason", coalesce(self._defect(), lit("repeated_id"))
        )

    def _numbers(self) -> Column:
        return F.slice(split("line", "\t"), 2, self.dimensions).try_cast(
            "array<double>"
        )

    def _defect(self) -> Column:
        line = col("line")
        is_decimal = line.rlike(rf"\A[^\t]*+(?:\t{_DECIMAL_PATTERN})++\r?\z")
        # Parsing numbers is expensive, and only values matching these patterns can overflow a double.
        may_overflow = line.rlike(r"[eE]\+?[0-9]{3}|\t[+-]?[0-9]{200}")
        return (
            when(line.isNull() | line.isin("", "\r"), "blank")
            .when(_line_id() == ID_LABEL, "header")
            .when(size(split(line, "\t")) != self.dimensions + 1, "wrong_width")
            .when(_line_id() == "", "empty_id")
            .when(
                ~is_decimal | (may_overflow & ~all_finite(self._numbers())),
                "bad_number",
            )
        )


def _line_id() -> Column:
    return substring_index("line", "\t", 1)


def default_labels(dimensions: int, prefix: str = "dim_") -> list[str]:
    return [f"{prefix}{i}" for i in range(1, dimensions + 1)]


def vector_error_reason(dimensions: int) -> Column:
    """Return the reason a row's `vec` cannot be written, or null if it is valid."""
    return (
        when(col("vec").isNull(), "missing_vector")
        .when(size("vec") != dimensions, "wrong_width")
        .when(is_false_or_null(all_finite("vec")), "bad_number")
    )


def write_vectors(
    draft: Draft,
    table: str,
    vectors: DataFrame,
    dimensions: int,
    *,
    labels: Sequence[str] | None = None,
    id_column: str = ID_LABEL,
    order: str = "cell_pos",
    file_format: str = "tsv",
) -> None:
    """Write rows with a `vec` to a draft as a wide table: the id, then dim_1, dim_2, ... or `labels`."""
    require_choice("file_format", file_format, FORMATS)
    labels = labels or default_labels(dimensions)
    if len(labels) != dimensions:
        raise ValueError(
            f"{dimensions} dimensions need as many labels, not {len(labels)}"
        )
    dimension_error = raise_error(lit(f"every vector must have {dimensions} values"))
    checked_id = when(size("vec") == dimensions, col(id_column)).otherwise(
        dimension_error
    )
    value_columns = [expr(f"CAST(vec[{i}] AS double)") for i in range(dimensions)]
    wide_df = (
        vectors.orderBy(order)
        .select(checked_id, *value_columns)
        .toDF(id_column, *labels)
    )
    if file_format == "tsv":
        draft.write_tsv(table, wide_df)
    else:
        draft.write(table, wide_df)
