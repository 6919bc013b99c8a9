"""The list of cell ids that passed an upstream quality filter."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from cytoweave.functions.scalars import strip_white_space
from cytoweave.operators.joins import look_up
from cytoweave.operators.ordering import add_row_index
from cytoweave.sources.tables import read_table
from cytoweave.sources.text import read_lines


def read_kept_lines(
    spark: SparkSession, folder: str, text_file: str | None = None
) -> DataFrame:
    """Read (line_no, line) from a plain or gzipped text file if given, else from the folder's kept_lines table."""
    return (
        read_lines(spark, text_file)
        if text_file
        else read_table(spark, folder, "kept_lines")
    )


def _parse_cell_ids(lines: DataFrame) -> DataFrame:
    return lines.select("line_no", strip_white_space("line").alias("cell_id")).where(
        "cell_id != ''"
    )


def select_kept_cells(lines: DataFrame, cells: DataFrame) -> DataFrame:
    """Return each cell listed in `lines` once, with the `first_line` on which its id appears."""
    first_lines = (
        _parse_cell_ids(lines)
        .groupBy("cell_id")
        .agg(F.min("line_no").alias("first_line"))
    )
    return cells.join(first_lines, "cell_id")


def reindex_in_list_order(kept_cells: DataFrame) -> DataFrame:
    """Reassign cell_pos as a zero-based index of the kept cells in list order."""
    return add_row_index(
        kept_cells.drop("cell_pos"), ["first_line", "cell_idx"], "cell_pos"
    )


def classify_lines(lines: DataFrame, kept_cells: DataFrame) -> DataFrame:
    """Return every non-blank line with its cell's columns and a `status`: 'kept', 'repeat' or 'unknown'."""
    status = (
        when(col("cell_idx").isNull(), "unknown")
        .when(col("line_no") == col("first_line"), "kept")
        .otherwise("repeat")
    )
    joined = look_up(_parse_cell_ids(lines), kept_cells, "cell_id", "line_no", "left")
    return joined.withColumn("status", status).drop("first_line")
