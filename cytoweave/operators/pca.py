"""Principal component analysis (PCA) of a cells-by-genes matrix.

Cells are always streamed: each pass sums a gene-sized matrix across partitions, and centring is applied
to that sum. The input matrix is never shuffled, and the cost of a pass is linear in its nonzero entries.
Only gene-sized arrays are decomposed on the driver.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cytoweave.arguments import require_choice
from cytoweave.functions.arrow import build_output_schema, to_vectors
from cytoweave.functions.scalars import NOISE_THRESHOLD, or_zero, seeded_fraction
from cytoweave.functions.sparse import ValueExtractor, as_matrices
from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.operators.block_sums import (
    merge_partial_sums,
    collect_matrix,
    partial_sums,
)
from cytoweave.operators.gene_stats import gene_sums, fill_missing_genes, with_moments
from cytoweave.operators.moments import (
    Tiling,
    compute_partial_moments,
    unpack_moments,
    compute_stable_shift,
)
from cytoweave.session import run_concurrently

# 'arpack' is accepted as the conventional alias for the exact solver.
SOLVERS = ("exact", "arpack", "randomized")

# Maximum gene count for decomposing the covariance as a single dense matrix (128 MB).
MAX_DENSE_GENES = 4096

# Iteration stops when every component's residual is below this fraction of its variance.
EXACT_TOLERANCE = 1e-10
RANDOMIZED_TOLERANCE = 0.04

# Genes with variance below this threshold are treated as constant.
CONSTANT_VARIANCE = 1e-12

# Rounding error leaves residuals of up to this fraction of the genes' summed mean squares.
_ROUNDING_TOLERANCE = 1e-13


class TooManyComponents(ValueError):
    """The requested number of components exceeds the maximum rank of the centred matrix."""


@dataclass(frozen=True, eq=False)
class PcaModel:
    """A fitted PCA model.

    Scores are ((values - means) * scales) @ loadings. `variances` holds their variances in descending order.
    """

    genes: GeneAxis
    means: np.ndarray
    scales: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def n_components(self) -> int:
        return len(self.variances)


def max_components(n_cells: int, n_genes: int) -> int:
    return max(0, min(n_cells - 1, n_genes))


def validate_n_components(n_components: int, n_cells: int, n_genes: int) -> None:
    limit = max_components(n_cells, n_genes)
    if n_components > limit:
        raise TooManyComponents(
            f"{n_cells} cells by {n_genes} genes allow {limit} components, not {n_components}"
        )


def fit_pca(
    matrix: CellMatrix,
    n_components: int,
    *,
    solver: str = "exact",
    seed: int = 0,
    unit_variance: bool = False,
    values: ValueExtractor | None = None,
) -> PcaModel:
    """Fit the top principal components of the centred genes, also scaling them if `unit_variance` is set.

    The exact solver computes the covariance eigenvectors for any number of genes and ignores the seed.
    It takes one pass if the covariance fits in memory, and otherwise computes one covariance product per
    pass until convergence. The randomized solver always iterates, from a seeded start with a looser tolerance.
    """
    require_choice("solver", solver, SOLVERS)
    if matrix.n_cells is not None:
        validate_n_components(n_components, matrix.n_cells, len(matrix.genes))
    if solver == "randomized":
        return _fit_matrix_free(
            matrix, n_components, unit_variance, values, seed, RANDOMIZED_TOLERANCE
        )
    if not fits_dense_covariance(matrix.genes):
        return _fit_matrix_free(
            matrix, n_components, unit_variance, values, 0, EXACT_TOLERANCE
        )
    shift = (
        compute_stable_shift(*compute_gene_moments(matrix, values)[1:])
        if unit_variance
        else 0.0
    )
    model = fit_from_moments(
        merge_partial_sums(compute_partial_moments(matrix, values, shift)),
        matrix.genes,
        n_components,
        unit_variance,
    )
    return replace(model, means=model.means + shift)


def fits_dense_covariance(genes: GeneAxis) -> bool:
    return len(genes) <= MAX_DENSE_GENES


def fit_on_sample(
    matrix: CellMatrix, n_components: int, share: float, seed: int
) -> tuple[PcaModel, CellMatrix]:
    """Fit on a seeded sample of cells, but centre on the means of all cells. Return the model and the sample."""
    sample = matrix.where(seeded_fraction(seed, "cell_pos") < share)
    model, (_, means, _) = run_concurrently(
        matrix.spark,
        lambda: fit_pca(sample, n_components),
        lambda: compute_gene_moments(matrix),
    )
    return replace(model, means=means), sample


def project(
    matrix: CellMatrix, model: PcaModel, values: ValueExtractor | None = None
) -> DataFrame:
    """Return each cell's PCA scores as (cell_pos, cell_id, vec)."""
    if matrix.genes.ids != model.genes.ids:
        raise ValueError(
            "the matrix does not have the genes that the model was fitted on"
        )
    n_genes = len(model.genes)
    passthrough_cols = ["cell_pos", "cell_id"]
    weights = model.loadings * model.scales[:, None]
    projected_mean = model.means @ weights

    def project_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.vstack(
                [
                    block @ weights - projected_mean
                    for block in as_matrices(batch, n_genes, values)
                ]
            )
            yield batch.select(passthrough_cols).append_column(
                "vec", to_vectors(scores)
            )

    rows = matrix.numeric_rows(*passthrough_cols)
    return rows.mapInArrow(
        project_batches,
        build_output_schema(rows, passthrough_cols, "vec array<double>"),
    )


def fit_from_moments(
    moments: DataFrame, genes: GeneAxis, n_components: int, unit_variance: bool = False
) -> PcaModel:
    """Fit exact components from the summed output of `compute_partial_moments`.

    Materialize `moments` first if there are many genes, as it is then scanned repeatedly.
    """
    tiling = Tiling(len(genes))
    if fits_dense_covariance(genes):
        n_cells, means, covariance = unpack_moments(tiling.collect(moments))
        validate_n_components(n_components, n_cells, len(genes))
        scales = _compute_gene_scales(np.diag(covariance), unit_variance)
        covariance *= np.outer(scales, scales)
        variances, vectors = _compute_top_eigenpairs(covariance, n_components)
        return PcaModel(
            genes,
            means,
            scales,
            _normalize_signs(vectors),
            variances,
            float(np.trace(covariance)),
        )

    *sums, n_cells = tiling.multiply(
        moments, np.append(np.zeros(len(genes)), 1.0)[:, None]
    )[:, 0]
    validate_n_components(n_components, int(n_cells), len(genes))
    means = np.array(sums) / n_cells
    gene_variances = np.maximum(
        tiling.diagonal(moments)[:-1] - n_cells * means**2, 0.0
    ) / (n_cells - 1)

    def apply_covariance(weights: np.ndarray) -> np.ndarray:
        return (
            tiling.multiply(moments, weights)[:-1]
            - n_cells * np.outer(means, means @ weights)
        ) / (n_cells - 1)

    return _fit_block_krylov(
        apply_covariance,
        genes,
        means,
        gene_variances,
        n_components,
        unit_variance,
        0,
        EXACT_TOLERANCE,
    )


def compute_gene_moments(
    matrix: CellMatrix, values: ValueExtractor | None = None
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the cell count and each gene's mean and sample variance.

    Custom `values` should be roughly zero-centred for numerical stability.
    """
    n_genes = len(matrix.genes)
    if values is None:
        gene_stats = with_moments(fill_missing_genes(gene_sums(matrix), matrix.genes))
        table = (
            gene_stats.select(
                "gene_no", "n_cells", or_zero("mean"), or_zero("variance")
            )
            .toArrow()
            .sort_by("gene_no")
        )
        _, n_cells, means, variances = map(np.asarray, table.columns)
        return int(n_cells.max(initial=0)), means, variances

    def compute_power_sums(batch: pa.RecordBatch) -> np.ndarray:
        block = values(batch, n_genes)
        return np.column_stack(
            [
                np.full(n_genes, len(block)),
                block.sum(0),
                np.einsum("ij,ij->j", block, block),
            ]
        )

    sums = collect_matrix(
        merge_partial_sums(
            partial_sums(matrix.numeric_rows(), compute_power_sums, n_genes)
        ),
        (n_genes, 3),
    )
    n_cells = int(sums[:, 0].max(initial=0))
    means = sums[:, 1] / max(1, n_cells)
    return (
        n_cells,
        means,
        np.maximum(sums[:, 2] - n_cells * means**2, 0.0) / max(1, n_cells - 1),
    )


def _fit_matrix_free(
    matrix: CellMatrix,
    n_components: int,
    unit_variance: bool,
    values: ValueExtractor | None,
    seed: int,
    tolerance: float,
) -> PcaModel:
    """Fit iteratively without forming the covariance matrix, using one pass over the cells per iteration."""
    n_genes = len(matrix.genes)
    n_cells, means, gene_variances = compute_gene_moments(matrix, values)
    validate_n_components(n_components, n_cells, n_genes)

    def apply_covariance(weights: np.ndarray) -> np.ndarray:
        projected_mean = means @ weights

        def multiply_batch(batch: pa.RecordBatch) -> np.ndarray:
            return sum(
                (block @ weights - projected_mean).T @ block
                for block in as_matrices(batch, n_genes, values)
            ).T

        summed = merge_partial_sums(
            partial_sums(matrix.numeric_rows(), multiply_batch, weights.shape[1])
        )
        return collect_matrix(summed, weights.shape) / max(1, n_cells - 1)

    return _fit_block_krylov(
        apply_covariance,
        matrix.genes,
        means,
        gene_variances,
        n_components,
        unit_variance,
        seed,
        tolerance,
    )


def _fit_block_krylov(
    apply_covariance: Callable[[np.ndarray], np.ndarray],
    genes: GeneAxis,
    means: np.ndarray,
    gene_variances: np.ndarray,
    n_components: int,
    unit_variance: bool,
    seed: int,
    tolerance: float,
) -> PcaModel:
    """Fit by restarted block Krylov iteration (Musco and Musco 2015), stopping only when residuals converge.

    Components are extracted from the span of all blocks so far, which needs fewer steps than power
    iteration and leaves the scores exactly uncorrelated.
    """
    n_genes = len(genes)
    scales = _compute_gene_scales(gene_variances, unit_variance)
    total_variance = float(gene_variances @ scales**2)
    noise_floor = _ROUNDING_TOLERANCE * ((gene_variances + means**2) @ scales**2)
    block_size = min(n_genes, 3 * n_components + 20)
    block = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((n_genes, block_size))
    ).Q
    basis = cov_basis = np.empty((n_genes, 0))
    while True:
        cov_block = scales[:, None] * apply_covariance(scales[:, None] * block)
        basis = np.hstack([basis, block])
        cov_basis = np.hstack([cov_basis, np.asarray_chkfinite(cov_block)])
        variances, rotation = _compute_top_eigenpairs(
            basis.T @ cov_basis, 4 * block_size
        )
        basis = basis @ rotation
        cov_basis = cov_basis @ rotation
        residuals = cov_basis - basis @ (basis.T @ cov_basis)
        if (np.linalg.norm(residuals, axis=0) <= tolerance * variances + noise_floor)[
            :n_components
        ].all():
            loadings = _normalize_signs(basis[:, :n_components])
            return PcaModel(
                genes, means, scales, loadings, variances[:n_components], total_variance
            )
        block = np.linalg.qr(np.hstack([basis, residuals[:, :block_size]])).Q[
            :, basis.shape[1] :
        ]


def _compute_gene_scales(gene_variances: np.ndarray, unit_variance: bool) -> np.ndarray:
    if not unit_variance:
        return np.ones_like(gene_variances)
    has_variance = gene_variances >= CONSTANT_VARIANCE
    return has_variance / np.sqrt(np.where(has_variance, gene_variances, 1.0))


def _compute_top_eigenpairs(
    symmetric_matrix: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    eigenvalues, eigenvectors = np.linalg.eigh(symmetric_matrix)
    return np.maximum(eigenvalues[::-1][:count], 0.0), eigenvectors[:, ::-1][:, :count]


def _normalize_signs(vectors: np.ndarray) -> np.ndarray:
    """Flip each vector so that its largest-magnitude entry is positive, breaking ties by lowest index."""
    magnitudes = np.abs(vectors)
    max_indices = np.argmax(
        magnitudes >= magnitudes.max(axis=0) - NOISE_THRESHOLD, axis=0
    )
    return vectors * np.sign(vectors[max_indices, np.arange(vectors.shape[1])])
