"""Data quality checks that classify and count unusable raw entries.

An entry's status is the first of these that applies: 'other_layer', 'unknown_cell', 'unknown_gene',
'bad_value', 'zero', 'usable'. All but 'unknown_cell' can be determined from the entry itself. That check
needs the cell axis, which grows with the data, so entries are aggregated or filtered before they
are joined with it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    count_distinct,
    expr,
    greatest,
    lit,
    pmod,
    shiftright,
    when,
)

from cytoweave.functions.scalars import is_false_or_null, is_non_negative
from cytoweave.operators.joins import prepare_lookup
from cytoweave.sources.raw_counts import COUNTS_LAYER, RawCounts

# Number of 64-bit words in each bitmask used to track the genes seen in a cell.
_MASK_WORDS = 8


def find_unusable_entries(raw: RawCounts) -> DataFrame:
    """Return the counts-layer entries that do not contribute to the matrix, each with its `reason`."""
    raw = raw.where(col("layer") == COUNTS_LAYER)
    unknown_cells = (
        raw.entries.select("cell_idx")
        .distinct()
        .join(raw.cells, "cell_idx", "left_anti")
    )
    unknown_cells = prepare_lookup(unknown_cells.withColumn("is_stranger", lit(True)))
    flagged = _with_entry_status(raw).join(unknown_cells, "cell_idx", "left")
    unusable = flagged.where("is_stranger OR cell_idx IS NULL OR status != 'usable'")
    return _with_cell_status(unusable, raw.cells).select(
        *raw.entries.columns, col("status").alias("reason")
    )


def audit_entries(raw: RawCounts, group: str) -> DataFrame:
    """Count rows (`n_rows`), distinct cells (`n_cells`) and cell-gene duplicates (`n_repeats`) per group and status.

    Almost every entry is a distinct pair, so counting pairs directly would shuffle the whole table.
    Bitmasks need only one row per 512 consecutive genes. Null genes share a row with an empty mask.
    """
    word_index = shiftright("gene_idx", 6)
    bit = expr("shiftleft(1L, int(gene_idx & 63))")
    word_offset = pmod(word_index, lit(_MASK_WORDS))
    words = {
        f"word_{i}": when(word_offset == i, bit).otherwise(0)
        for i in range(_MASK_WORDS)
    }
    group_keys = [group, "status", "cell_idx", "stretch"]

    def merge_masks(masks: DataFrame) -> DataFrame:
        merged_words = [bit_or(word).alias(word) for word in words]
        return masks.groupBy(*group_keys).agg(
            F.sum("n_rows").alias("n_rows"), *merged_words
        )

    entries = _with_entry_status(raw).withColumns(
        {"stretch": word_index - word_offset, "n_rows": lit(1), **words}
    )
    n_pairs = greatest(sum(bit_count(word) for word in words), lit(1))
    return (
        merge_masks(_with_cell_status(merge_masks(entries), raw.cells))
        .groupBy(group, "status")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count_distinct("cell_idx").alias("n_cells"),
            F.sum(col("n_rows") - n_pairs).alias("n_repeats"),
        )
    )


def daily_totals(raw: RawCounts) -> DataFrame:
    """Aggregate the counts layer by `counted_at` date into (day, sample_id, n_rows, n_unusable, molecules)."""
    is_usable = col("status") == "usable"
    per_cell = (
        _with_entry_status(raw.where(col("layer") == COUNTS_LAYER))
        .groupBy(
            col("counted_at").cast("date").alias("day"),
            "sample_id",
            "cell_idx",
            "status",
        )
        .agg(count("*").alias("n_rows"), F.sum("cnt").alias("cnt"))
    )
    return (
        _with_cell_status(per_cell, raw.cells)
        .groupBy("day", "sample_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(when(is_usable, 0).otherwise(col("n_rows"))).alias("n_unusable"),
            F.sum(when(is_usable, col("cnt")).otherwise(0.0)).alias("molecules"),
        )
    )


def _with_entry_status(raw: RawCounts) -> DataFrame:
    """Add a `status` to each entry, assuming its cell is known."""
    genes = raw.genes.frame(raw.entries.sparkSession).selectExpr(
        "gene_key AS gene_idx", "gene_no"
    )
    status = (
        when(is_false_or_null(col("layer") == COUNTS_LAYER), "other_layer")
        .when(col("gene_no").isNull(), "unknown_gene")
        .when(is_false_or_null(is_non_negative("cnt")), "bad_value")
        .when(col("cnt") == 0, "zero")
        .otherwise("usable")
    )
    return raw.entries.join(broadcast(genes), "gene_idx", "left").withColumn(
        "status", status
    )


def _with_cell_status(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Set `status` to 'unknown_cell' for rows with no match in `cells`, unless it is 'other_layer'."""
    joined = rows.join(
        cells.select("cell_idx", lit(True).alias("is_known")), "cell_idx", "left"
    )
    keep_status = col("is_known") | (col("status") == "other_layer")
    return joined.withColumn(
        "status", when(keep_status, col("status")).otherwise("unknown_cell")
    )
