"""Per-gene sums over cells, and gene rankings.

Sums are partially aggregated within each task, so a gene seen in every cell or a huge sample causes no skew.
The aggregated output has one row per gene and group; windows over it are bounded by the gene axis.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    row_number,
    try_divide,
    var_pop,
    when,
)

from cytoweave.functions.arrays import array_sum
from cytoweave.functions.scalars import to_column, round_score, or_zero
from cytoweave.matrix import CellMatrix, GeneAxis

SUM_COLUMNS = ("n_nonzero", "total", "scatter")

# Sentinel gene index appended to every cell without a value, so one pass both sums the genes and counts the cells.
CELL_COUNT_SENTINEL = -1


def gene_sums(
    matrix: CellMatrix,
    groups: Sequence[str] = (),
    value: Column | str = "value",
    **extra_sums: Column
) -> DataFrame:
    """Return (*groups, gene_no, n_nonzero, total, scatter) for the genes observed in each group.

    `scatter` sums the squared deviations of the nonzero values from their own mean. Unlike a sum of
    squares, it is exactly 0 for a constant gene, regardless of its magnitude or cell count.

    The summed expression can reference an entry's `value` and its cell's `depth`; `extra_sums` adds further
    named sums. Here the expressions use code generation, which is several times faster than inside an array.

    The row with gene_no `CELL_COUNT_SENTINEL` holds the group's cell count.
    """
    indices = concat("indices", array(lit(CELL_COUNT_SENTINEL)))
    rows_with_sentinel = matrix.rows.withColumns(
        {"depth": array_sum("data"), "indices": indices}
    )
    sums = [
        or_zero(F.sum(expr)).alias(name)
        for name, expr in {"total": "measured", **extra_sums}.items()
    ]
    scatter = or_zero(var_pop("measured") * count("*")).alias("scatter")
    entries = (
        matrix.with_rows(rows_with_sentinel)
        .entries(*groups, "depth")
        .withColumn("measured", to_column(value))
    )
    return entries.groupBy(*groups, "gene_no").agg(
        count("*").alias("n_nonzero"), *sums, scatter
    )


def merge_gene_sums(sums: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Merge `gene_sums` results from disjoint sets of cells, adding the scatter between their means."""
    window = Window.partitionBy(*groups, "gene_no")
    mean_delta = col("total") / col("n_nonzero") - F.sum("total").over(window) / F.sum(
        "n_nonzero"
    ).over(window)
    pooled = sums.withColumn(
        "scatter", col("scatter") + col("n_nonzero") * mean_delta**2
    )
    return pooled.groupBy(*groups, "gene_no").agg(
        *[F.sum(name).alias(name) for name in SUM_COLUMNS]
    )


def with_cell_counts(sums: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Replace each group's sentinel row with an `n_cells` column on its gene rows."""
    is_sentinel = col("gene_no") == CELL_COUNT_SENTINEL
    n_cells = F.max(when(is_sentinel, col("n_nonzero"))).over(
        Window.partitionBy(*groups)
    )
    return sums.withColumn("n_cells", or_zero(n_cells)).where(~is_sentinel)


def with_moments(sums: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add `n_cells`, `mean` and sample `variance` (null if n_cells < 2), computed over all cells including zeros."""
    n_cells = col("n_cells")
    n_nonzero = col("n_nonzero")
    mean = try_divide("total", "n_cells")
    zero_correction = (
        or_zero(try_divide("total", n_nonzero)) * mean * (n_cells - n_nonzero)
    )
    variance = when(n_cells > 1, (col("scatter") + zero_correction) / (n_cells - 1))
    return with_cell_counts(sums, groups).withColumns(
        {"mean": mean, "variance": variance}
    )


def fill_missing_genes(sums: DataFrame, genes: GeneAxis) -> DataFrame:
    """Add a zero-filled row to ungrouped `gene_sums` output for each unobserved gene."""
    axis = genes.frame(sums.sparkSession)
    return axis.join(sums, "gene_no", "full").fillna(0, list(SUM_COLUMNS))


def with_rank(
    scored: DataFrame, score_col: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based `rank` by descending score, with nulls last and ties broken by gene order."""
    rank_window = Window.partitionBy(*groups).orderBy(
        round_score(score_col).desc_nulls_last(), "gene_no"
    )
    return scored.withColumn("rank", row_number().over(rank_window))


def top_genes(ranked: DataFrame, n_top_genes: int) -> list[int]:
    """Return the `gene_no` values of the `n_top_genes` highest-ranked genes, in gene order."""
    return sorted(
        ranked.where(col("rank") <= n_top_genes)
        .select("gene_no")
        .toArrow()["gene_no"]
        .to_pylist()
    )


def compute_top_k_overlap(
    first: DataFrame, second: DataFrame, sizes: Sequence[int]
) -> DataFrame:
    """Compare the top-k genes of two rankings, returning (size, n_shared, jaccard, first_share, second_share).

    Each share is the fraction of the second ranking's `total` accounted for by that top-k set.
    """
    genes = first.selectExpr("gene_no", "rank AS first_rank").join(
        second.select("gene_no", "rank", "total"), "gene_no"
    )
    in_first = col("first_rank") <= col("size")
    in_second = col("rank") <= col("size")
    shares = {
        name: try_divide(F.sum(when(in_top_k, col("total"))), F.sum("total"))
        for name, in_top_k in (("first_share", in_first), ("second_share", in_second))
    }
    return (
        genes.withColumn("size", explode(lit(list(sizes))))
        .groupBy("size")
        .agg(
            count_if(in_first & in_second).alias("n_shared"),
            (count_if(in_first & in_second) / count_if(in_first | in_second)).alias(
                "jaccard"
            ),
            *[share.alias(name) for name, share in shares.items()],
        )
    )
