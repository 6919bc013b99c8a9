"""Text exports for downstream tools, written to a stable path.

An export is a folder of part files `part-00000`, `part-00001`, ... that form one file when concatenated
in name order. Tasks write the parts in parallel, and each is then moved into place with a single rename.
Re-exporting overwrites every existing part, so no stale data remains and no files need deleting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    when,
)
from pyspark.sql.types import StructType

from cytoweave.operators.ordering import add_row_index
from cytoweave.sources import files
from cytoweave.sources.scratch import materialize
from cytoweave.sources.text import TSV_OPTIONS


def export_lines(
    rows: DataFrame, path: str, order: str, line: Column, header: str | None = None
) -> None:
    """Write each row's `line` as text in ascending `order`, gzipped if `path` ends in .gz."""
    spark = rows.sparkSession
    compression = "gzip" if path.endswith(".gz") else "none"
    n_existing_parts = _count_parts(spark, path)
    partition_args = (
        [max(1, n_existing_parts - (header is not None))] if n_existing_parts else []
    )
    lines = (
        rows.repartitionByRange(*partition_args, order)
        .sortWithinPartitions(order)
        .select(line)
    )
    if header is not None:
        lines = spark.range(1, numPartitions=1).select(lit(header)).union(lines)

    with files.temporary_folder(spark, path.rpartition("/")[0] or ".") as staging:
        lines.write.mode("append").text(staging, compression=compression)
        staged_parts = sorted(
            files.list_names(spark, staging),
            key=lambda name: (int(name.split("-")[1]), name),
        )
        files.make_folder(spark, path)
        for i in range(max(len(staged_parts), n_existing_parts)):
            if i == len(staged_parts):
                # Spark writes no file for an empty range partition.
                staged_parts.append(_part_name(path, i))
                files.create_text(spark, staging, staged_parts[i], "")
            files.replace_file(
                spark,
                files.join(staging, staged_parts[i]),
                files.join(path, _part_name(path, i)),
            )


def export_table(
    rows: DataFrame, path: str, order: str, columns: Sequence[str]
) -> None:
    """Write TSV with one header and full-precision numbers, quoting strings with tabs, line breaks or quotes."""

    def format_field(name: str) -> Column:
        text = rows[name].cast("string")
        quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
        needs_quotes = (
            text.rlike('[\t\n\r"]')
            if dict(rows.dtypes)[name] == "string"
            else lit(False)
        )
        return when(needs_quotes, quoted).otherwise(coalesce(text, lit("")))

    export_lines(
        rows,
        path,
        order,
        concat_ws("\t", *map(format_field, columns)),
        header="\t".join(columns),
    )


def read_exported(
    spark: SparkSession, path: str, ddl: str, numbered: bool = False
) -> DataFrame:
    """Read `export_table` output, validating its header against `ddl`. `numbered` adds a zero-based `row_no`."""
    schema = StructType.fromDDL(ddl)
    n_parts = _count_parts(spark, path)
    if not n_parts:
        raise FileNotFoundError(f"no export at {path}")
    header_path, *data_paths = [
        files.join(path, _part_name(path, i)) for i in range(n_parts)
    ]
    if files.read_text(spark, header_path) != "\t".join(schema.names) + "\n":
        raise ValueError(f"{path} does not have the columns {', '.join(schema.names)}")
    if not data_paths:
        return spark.createDataFrame(
            [], schema.add("row_no", "long") if numbered else schema
        )
    options = TSV_OPTIONS | {"header": False, "multiLine": True, "mode": "FAILFAST"}
    df = spark.read.schema(schema).options(**options).csv(data_paths)
    if numbered:
        keyed_df = df.withColumns(
            {
                "_part": col("_metadata.file_name"),
                "_line": monotonically_increasing_id(),
            }
        )
        df = add_row_index(materialize(keyed_df), ["_part", "_line"], "row_no").drop(
            "_part", "_line"
        )
    return df.fillna("")


def _part_name(path: str, index: int) -> str:
    return f"part-{index:05d}" + (".gz" if path.endswith(".gz") else "")


def _count_parts(spark: SparkSession, path: str) -> int:
    """Count the part files at `path`. Raise if it holds anything else, to avoid overwriting unrelated data."""
    names = files.list_names(spark, path)
    if names != [_part_name(path, i) for i in range(len(names))]:
        raise FileExistsError(f"{path} is not a folder of exported parts")
    return len(names)
