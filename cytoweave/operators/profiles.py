"""Aggregate expression by cell group: marker genes, pseudobulk profiles and sample summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_prepend,
    bitmap_construct_agg,
    bitmap_count,
    broadcast,
    col,
    count,
    explode,
    greatest,
    lit,
    percentile_approx,
    sqrt,
    struct,
    try_divide,
    when,
)

from cytoweave.functions.arrays import array_sum
from cytoweave.matrix import CellMatrix
from cytoweave.operators.gene_stats import (
    CELL_COUNT_SENTINEL,
    merge_gene_sums,
    gene_sums,
    with_cell_counts,
    with_moments,
    with_rank,
)
from cytoweave.operators.normalize import log_value
from cytoweave.sources.scratch import materialize

# A marker's mean difference and its standard error must both exceed this threshold.
MIN_EFFECT_SIZE = 1e-6

# Accuracy for `percentile_approx`; the relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Number of bits in a bitmap built by Spark's `bitmap_construct_agg`.
_BITMAP_BITS = 32_768


def find_markers(counts: CellMatrix, label_col: str, top_n: int) -> DataFrame:
    """Find each label's `top_n` genes by Welch's t-statistic on log values against all other labelled cells.

    Returns (<label_col>, rank, gene_id, t, mean_in, mean_out, share_in). Out-of-group moments are derived
    from the overall and in-group moments, so all labels are tested in one pass over the matrix.
    """
    sums = materialize(
        gene_sums(counts.where(col(label_col).isNotNull()), [label_col], log_value())
    )
    overall = with_moments(merge_gene_sums(sums)).select(
        "gene_no", struct("n_cells", "total", "variance").alias("all")
    )
    n_all = col("all.n_cells")
    n_in = col("n_cells")
    variance_in = col("variance")
    n_out = n_all - n_in
    mean_out = try_divide(col("all.total") - col("total"), n_out)
    sum_sq_between = (col("mean") - mean_out) ** 2 * n_in * n_out / n_all
    sum_sq_out = greatest(
        col("all.variance") * (n_all - 1) - variance_in * (n_in - 1) - sum_sq_between,
        lit(0.0),
    )
    group_stats = (
        with_moments(sums, [label_col])
        .join(broadcast(overall), "gene_no")
        .withColumns(
            {
                "mean_in": col("mean"),
                "mean_out": mean_out,
                "share_in": col("n_nonzero") / n_in,
                "error": sqrt(
                    variance_in / n_in
                    + when(n_out > 1, sum_sq_out / (n_out - 1) / n_out)
                ),
            }
        )
    )
    mean_diff = col("mean_in") - col("mean_out")
    candidates = group_stats.where(
        (mean_diff > MIN_EFFECT_SIZE) & (col("error") > MIN_EFFECT_SIZE)
    )
    ranked = with_rank(
        candidates.withColumn("t", mean_diff / col("error")), "t", [label_col]
    ).where(col("rank") <= top_n)
    return counts.genes.describe(ranked).select(
        label_col, "rank", "gene_id", "t", "mean_in", "mean_out", "share_in"
    )


def aggregate_pseudobulk(counts: CellMatrix, group_cols: Sequence[str]) -> DataFrame:
    """Return (*group_cols, gene_id, n_cells, n_expressing, total, mean_value) for each group's detected genes.

    `total` sums the counts; `mean_value` averages the log values over all of the group's cells.
    """
    sums = with_cell_counts(
        gene_sums(counts, group_cols, log_total=log_value()), group_cols
    )
    return counts.genes.describe(sums).selectExpr(
        *group_cols,
        "gene_id",
        "n_cells",
        "n_nonzero AS n_expressing",
        "total",
        "log_total / n_cells AS mean_value",
    )


def summarize_depths(
    counts: CellMatrix, group_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's `n_cells`, one approximate depth quantile per entry in `quantiles`, and `n_genes`.

    Depths are tracked in a mergeable sketch and detected genes in a bitmap over the gene axis, so a
    single aggregation with fixed-size state handles groups of any size.
    """
    rows = counts.rows.withColumn("depth", array_sum("data"))
    entries = rows.select(
        group_col,
        "depth",
        explode(array_prepend("indices", CELL_COUNT_SENTINEL)).alias("gene_no"),
    )
    depth = when(col("gene_no") == CELL_COUNT_SENTINEL, col("depth"))

    def count_detected_genes(gene_offset: int) -> Column:
        bit_position = col("gene_no") - gene_offset
        return bitmap_count(
            bitmap_construct_agg(
                when(bit_position.between(0, _BITMAP_BITS - 1), bit_position)
            )
        )

    n_genes = sum(
        map(count_detected_genes, range(0, len(counts.genes), _BITMAP_BITS)), lit(0)
    )
    summary = entries.groupBy(group_col).agg(
        count(depth).alias("n_cells"),
        percentile_approx(depth, list(quantiles.values()), QUANTILE_ACCURACY).alias(
            "depths"
        ),
        n_genes.cast("bigint").alias("n_genes"),
    )
    quantile_cols = [col("depths")[i].alias(name) for i, name in enumerate(quantiles)]
    return summary.select(group_col, "n_cells", *quantile_cols, "n_genes")
