"""Pairwise gene covariance over all cells, and covariance eigenvalue spectra per group of cells."""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    sequence,
    size,
    sqrt,
    try_divide,
    when,
)

from cytoweave.functions.arrow import build_output_schema
from cytoweave.functions.scalars import NOISE_THRESHOLD, denoise, hash_bucket, or_zero
from cytoweave.functions.sparse import add_cross_products, as_matrices
from cytoweave.matrix import CellMatrix
from cytoweave.operators.block_sums import merge_partial_sums
from cytoweave.operators.joins import prepare_lookup
from cytoweave.operators.moments import (
    Tiling,
    compute_partial_moments,
    unpack_moments,
    compute_stable_shift,
)
from cytoweave.operators.pca import (
    CONSTANT_VARIANCE,
    fit_pca,
    fits_dense_covariance,
    compute_gene_moments,
    max_components,
)

# Target number of cells from one group to aggregate in a single task.
SLICE_CELLS = 50_000

_SPECTRUM_SCHEMA = "pc int, n_cells bigint, variance double, total double"


def pairwise_covariance(matrix: CellMatrix) -> DataFrame:
    """Return (gene_a, gene_b, covariance, correlation, n_both) for gene keys a <= b, including zeros.

    `n_both` counts the cells where both genes are nonzero. The input is materialized once. Products are
    summed within each task, so gene pairs are only exploded into rows for the result.
    """
    matrix, tiling = matrix.with_rows(matrix.numeric_rows()).materialized(), Tiling(
        len(matrix.genes)
    )
    n_cells, means, variances = compute_gene_moments(matrix)
    shift = compute_stable_shift(means, variances)
    products = merge_partial_sums(compute_partial_moments(matrix, shift=shift)).toDF(
        "row", "products"
    )
    co_counts = merge_partial_sums(
        compute_partial_moments(matrix.with_data(array_repeat(lit(1.0), size("data"))))
    )
    tiles = matrix.spark.range(tiling.n_genes * tiling.n_tiles).selectExpr(
        "int(id) AS row"
    )
    tiles = tiles.join(products.hint("merge"), "row", "left").join(
        co_counts.hint("merge"), "row", "left"
    )
    pairs = tiles.withColumn(
        "place", explode(sequence(lit(0), lit(tiling.width - 1)))
    ).select(
        tiling.gene.alias("a"),
        (tiling.first_partner + col("place")).alias("b"),
        expr("products[place]").alias("product"),
        or_zero(expr("values[place]")).cast("bigint").alias("n_both"),
    )

    genes = matrix.genes.frame(
        matrix.spark, mean=means - shift, variance=variances
    ).drop("gene_id")
    for side in "ab":
        pairs = pairs.join(
            broadcast(
                genes.toDF(side, f"gene_{side}", f"mean_{side}", f"variance_{side}")
            ),
            side,
        )
    centred = col("product") - n_cells * col("mean_a") * col("mean_b")
    covariance = try_divide(centred, lit(max(0, n_cells - 1)))
    both_vary = least("variance_a", "variance_b") >= CONSTANT_VARIANCE
    correlation = when(
        both_vary, covariance / (sqrt("variance_a") * sqrt("variance_b"))
    )
    return pairs.where("a <= b").select(
        "gene_a",
        "gene_b",
        denoise(covariance).alias("covariance"),
        denoise(correlation).alias("correlation"),
        "n_both",
    )


def spectrum_by_group(matrix: CellMatrix, group: str, n_components: int) -> DataFrame:
    """Run a separate PCA per group of cells and return (group, pc, n_cells, variance, variance_ratio).

    If the gene covariance matrix fits in one task, all groups are decomposed in parallel. Otherwise each
    group needs its own distributed fit, which gives the same values; selecting genes first is much faster.
    """
    spectra_fn = (
        _compute_spectra_in_parallel
        if fits_dense_covariance(matrix.genes)
        else _compute_spectra_sequentially
    )
    ratio = when(col("total") >= NOISE_THRESHOLD, denoise("variance") / col("total"))
    spectra = spectra_fn(matrix, group, n_components)
    return spectra.select(
        group,
        "pc",
        "n_cells",
        denoise("variance").alias("variance"),
        ratio.alias("variance_ratio"),
    )


def _compute_spectra_in_parallel(
    matrix: CellMatrix, group: str, n_components: int
) -> DataFrame:
    """Compute all spectra at once, slicing large groups so that one task merges only their partial cross products."""
    n_genes = len(matrix.genes)

    def sum_slice(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((n_genes + 1, n_genes + 1))
        intercept = np.append(np.zeros(n_genes), 1.0)
        for batch in batches:
            for block in as_matrices(batch, n_genes):
                add_cross_products(moments, block, intercept, first=0)
        yield pa.record_batch(
            {group: pa.repeat(key[0], 1), "moments": [moments.tobytes()]}
        )

    def decompose(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        moments = sum(
            np.frombuffer(partial_sum.as_buffer())
            for batch in batches
            for partial_sum in batch["moments"]
        )
        n_cells, _, covariance = unpack_moments(
            moments.reshape(n_genes + 1, n_genes + 1)
        )
        n_pcs = min(n_components, max_components(n_cells, n_genes))
        yield pa.record_batch(
            {
                group: pa.repeat(key[0], n_pcs),
                "pc": np.arange(1, n_pcs + 1, dtype=np.int32),
                "n_cells": np.full(n_pcs, n_cells),
                "variance": np.linalg.eigvalsh(covariance)[::-1][:n_pcs],
                "total": np.full(n_pcs, np.trace(covariance)),
            }
        )

    rows = matrix.rows.select(group, "cell_pos", "indices", "data")
    slice_counts = rows.groupBy(col(group).alias("sized")).agg(
        ceil(count("*") / SLICE_CELLS).alias("n_slices")
    )
    large_groups = prepare_lookup(slice_counts.where("n_slices > 1"))
    sliced = rows.join(
        large_groups, col(group).eqNullSafe(col("sized")), "left"
    ).select(
        group,
        hash_bucket(coalesce("n_slices", lit(1)), "cell_pos").alias("slice"),
        "indices",
        "data",
    )
    partials = sliced.groupBy(group, "slice").applyInArrow(
        sum_slice, build_output_schema(rows, [group], "moments binary")
    )
    return partials.groupBy(group).applyInArrow(
        decompose, build_output_schema(rows, [group], _SPECTRUM_SCHEMA)
    )


def _compute_spectra_sequentially(
    matrix: CellMatrix, group: str, n_components: int
) -> DataFrame:
    matrix, schema = matrix.materialized(), build_output_schema(
        matrix.rows, [group], _SPECTRUM_SCHEMA
    )
    spectra = [matrix.spark.createDataFrame([], schema)]
    for group_value, n_cells in (
        matrix.rows.groupBy(group).count().where("count > 1").toLocalIterator()
    ):
        model = fit_pca(
            matrix.where(col(group).eqNullSafe(group_value)),
            min(n_components, n_cells - 1),
        )
        variances = enumerate(model.variances.tolist(), 1)
        rows = [
            (group_value, pc, n_cells, variance, model.total_variance)
            for pc, variance in variances
        ]
        spectra.append(matrix.spark.createDataFrame(rows, schema))
    return reduce(DataFrame.union, spectra)
