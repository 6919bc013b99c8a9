"""The storage format for passing matrices between stages.

The `cells` table has one packed row per cell, the `genes` table holds the annotated gene axis, and the
metadata fields `n_cells` and `n_genes` give the shape. All three include empty cells and genes.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, lit

from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.operators.reshape import from_dense_rows
from cytoweave.sources.outputs import Draft, Output
from cytoweave.sources.tables import require_columns

# The annotation that downstream matrix readers expect on every gene.
FEATURE_TYPE = "Gene Expression"
GENOME = ""


def gene_annotation(id_column: str) -> dict[str, Column]:
    return {
        "name": col(id_column),
        "feature_type": lit(FEATURE_TYPE),
        "genome": lit(GENOME),
    }


def write_genes(draft: Draft, genes: GeneAxis) -> None:
    draft.write(
        "genes", genes.frame(draft.spark).withColumns(gene_annotation("gene_id"))
    )
    draft.facts |= {"n_genes": len(genes), "gene_digest": genes.digest()}


def write_matrix(draft: Draft, matrix: CellMatrix) -> None:
    """Write a matrix to a draft, converting dense `vec` rows to sparse form if needed."""
    if "indices" not in matrix.rows.columns:
        matrix = from_dense_rows(matrix.rows, matrix.genes)
    write_genes(draft, matrix.genes)
    draft.facts |= draft.write("cells", matrix.rows, n_cells=count("*"))


def read_genes(output: Output) -> GeneAxis:
    return GeneAxis.load(output.read("genes"), "gene_key")


def read_matrix(output: Output) -> CellMatrix:
    cells = output.read("cells")
    require_columns(cells, ["cell_pos", "cell_id", "indices", "data"], output.path)
    return CellMatrix(cells, read_genes(output), output.facts.get("n_cells"))
