"""I/O helpers for plain, gzipped and tab-separated text files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id
from pyspark.sql.types import StructType

from cytoweave.operators.joins import prepare_lookup
from cytoweave.sources.scratch import materialize

# Fields are quoted only when needed to round-trip; leading and trailing whitespace is preserved.
TSV_OPTIONS = {
    "sep": "\t",
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as (line_no, line) rows, numbered from 1 across all files in name order.

    Files are read in parallel input splits. Lines are numbered within each split, so computing
    the global offsets needs only one summary row per split.
    """
    split_key = ["file_path", "file_block_start"]
    lines_df = materialize(
        spark.read.text(path, lineSep="\n").select(
            *[col("_metadata")[name].alias(name) for name in split_key],
            monotonically_increasing_id().alias("place"),
            col("value").alias("line"),
        )
    )
    splits_df = lines_df.groupBy(*split_key).agg(
        count("*").alias("n_lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("n_lines").over(Window.orderBy(*split_key))
    offsets_df = prepare_lookup(
        splits_df.select(*split_key, (last_line_no - col("last_place")).alias("shift"))
    )
    return lines_df.join(offsets_df, split_key).select(
        (col("place") + col("shift")).alias("line_no"), "line"
    )


def write_tsv(df: DataFrame, path: str) -> None:
    """Write TSV part files, each with a header. File name order matches row order."""
    df.write.options(**TSV_OPTIONS, escapeQuotes=False, extension="tsv").csv(path)


def read_tsv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read `write_tsv` output with an explicit schema. Empty string fields are read as empty strings, not nulls."""
    return (
        spark.read.schema(schema)
        .options(**TSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
        .fillna("")
    )
