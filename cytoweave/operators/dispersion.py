"""Highly variable gene selection by binned dispersion (Satija et al. 2015).

Variance grows with mean expression, so a gene's log dispersion, ln(variance / mean), is standardised
among genes with a similar mean before ranking.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    desc,
    expm1,
    greatest,
    lit,
    log,
    log1p,
    row_number,
    stddev_samp,
    try_divide,
    when,
)

from cytoweave.functions.scalars import NOISE_THRESHOLD, denoise, is_finite, or_zero
from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.operators.gene_stats import (
    gene_sums,
    fill_missing_genes,
    with_moments,
    with_rank,
)
from cytoweave.operators.normalize import scaled_value

MEAN_BINS = 20


def rank_counts(counts: CellMatrix) -> DataFrame:
    """Score and rank every gene of a count matrix on its depth-scaled values."""
    return rank_sums(gene_sums(counts, value=scaled_value()), counts.genes)


def rank_log_values(normalized: CellMatrix) -> DataFrame:
    """Score and rank every gene of a log-normalised matrix."""
    return rank_sums(expm1_gene_sums(normalized), normalized.genes)


def expm1_gene_sums(normalized: CellMatrix) -> DataFrame:
    return gene_sums(normalized, value=expm1("value"))


def rank_sums(sums: DataFrame, genes: GeneAxis) -> DataFrame:
    """Return the gene axis with n_cells, mean, variance, log_dispersion, bin, score and rank."""
    return _score_genes(fill_missing_genes(sums, genes), len(genes), groups=())


def rank_across_groups(counts: CellMatrix, group: str, n_top_genes: int) -> DataFrame:
    """Rank genes by the number of cell groups in which they rank within the top `n_top_genes`.

    Genes that vary only between groups get no votes. Returns the gene axis with `votes`, the
    `mean_rank` across the groups that selected the gene, and the overall `rank`.
    """
    group_ranks = _score_genes(
        gene_sums(counts, [group], scaled_value()), len(counts.genes), [group]
    )
    vote_counts = (
        group_ranks.where(col("score").isNotNull() & (col("rank") <= n_top_genes))
        .groupBy("gene_no")
        .agg(count("*").alias("votes"), avg("rank").alias("mean_rank"))
    )
    axis = (
        counts.genes.frame(counts.spark)
        .join(vote_counts, "gene_no", "left")
        .withColumn("votes", or_zero("votes"))
    )
    return axis.withColumn(
        "rank", row_number().over(Window.orderBy(desc("votes"), "mean_rank", "gene_no"))
    )


def _score_genes(sums: DataFrame, n_genes: int, groups: Sequence[str]) -> DataFrame:
    """Score each group's genes. Genes missing from a group have mean 0 and only widen the binning range."""
    moments = with_moments(sums, groups)
    log_dispersion = col("log_dispersion")
    group_window = Window.partitionBy(*groups)
    log_mean = log1p("mean")
    min_log_mean = when(count("*").over(group_window) < n_genes, 0.0).otherwise(
        F.min(log_mean).over(group_window)
    )
    scaled_log_mean = try_divide(
        log_mean - min_log_mean, F.max(log_mean).over(group_window) - min_log_mean
    )
    dispersion = try_divide("variance", "mean")
    binned = moments.withColumns(
        {
            "log_dispersion": when(
                (dispersion >= NOISE_THRESHOLD) & is_finite(dispersion), log(dispersion)
            ),
            "bin": greatest(ceil(scaled_log_mean * MEAN_BINS), lit(1)).cast("int"),
        }
    )

    bin_window = Window.partitionBy(*groups, "bin")
    stddev = stddev_samp(log_dispersion).over(bin_window)
    is_singleton = log_dispersion.isNotNull() & (
        count(log_dispersion).over(bin_window) == 1
    )
    z_score = try_divide(log_dispersion - avg(log_dispersion).over(bin_window), stddev)
    scored = binned.withColumn(
        "score", when(is_singleton, 1.0).when(stddev >= NOISE_THRESHOLD, z_score)
    )
    return with_rank(scored.withColumn("score", denoise("score")), "score", groups)
