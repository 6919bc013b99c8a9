"""Read and validate an externally written sparse matrix (one row per cell) and resolve its ids."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    explode,
    lit,
    when,
)

from cytoweave.functions.arrow import to_lists
from cytoweave.functions.scalars import decode_utf8
from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.sources.tables import read_table, require_columns

# array_contains returns null if there is no match and the array has a null. Spark orders NaN above infinity.
_ERROR_REASON_SQL = """CASE
    WHEN indices IS NULL OR data IS NULL THEN 'missing_list'
    WHEN size(indices) != size(data) THEN 'unequal_lengths'
    WHEN array_contains(gene_nos, -1) IS NULL OR array_min(gene_nos) < 0 OR array_max(gene_nos) >= {n_genes}
        THEN 'unknown_gene'
    WHEN array_contains(data, -1) IS NULL OR array_min(data) < 0 OR array_max(data) >= double('Infinity')
        THEN 'bad_value'
END"""

# Most rows are already sorted and have no zeros or duplicate indices; they return null and skip the slow path.
# The rest are sorted and summed per gene. transform(array(x), ...)[0] evaluates x only once.
_CLEANED_ENTRIES_SQL = """CASE WHEN gene_nos != sort_array(array_distinct(gene_nos)) OR array_min(data) = 0 THEN
    transform(array(sort_array(zip_with(gene_nos, data, (i, v) -> named_struct('index', i, 'value', v)))), pairs ->
        transform(
            array(filter(sequence(0, size(pairs) - 1), at -> at = 0 OR pairs[at].index != pairs[at - 1].index)),
            starts -> filter(
                zip_with(starts, array_append(slice(starts, 2, size(starts)), size(pairs)), (start, stop) ->
                    named_struct(
                        'index', pairs[start].index,
                        'value', aggregate(slice(pairs, start + 1, stop - start), 0D, (sum, pair) -> sum + pair.value)
                    )
                ),
                entry -> entry.value != 0
            )
        )[0]
    )[0]
END"""


def resolve_gene_ids(genes_df: DataFrame) -> DataFrame:
    """Return (pos, id, origin) rows using feature_id, falling back to legacy_id and then a position-based id."""
    candidates = {"feature_id": col("feature_id"), "legacy_id": col("legacy_id")}
    return _coalesce_ids(
        genes_df,
        "gene_pos",
        candidates | {"position": concat(lit("gene_"), "gene_pos")},
    )


def resolve_cell_ids(cells_df: DataFrame) -> DataFrame:
    """Return (pos, id, origin) rows using the barcode if it is valid UTF-8, otherwise a position-based id."""
    return _coalesce_ids(cells_df, "cell_pos", _cell_id_candidates())


def _cell_id_candidates() -> dict[str, Column]:
    return {
        "barcode": decode_utf8("barcode"),
        "position": concat(lit("cell_"), "cell_pos"),
    }


def _coalesce_ids(
    df: DataFrame, pos_column: str, id_exprs: dict[str, Column]
) -> DataFrame:
    origin = coalesce(
        *[when(expr.isNotNull(), source) for source, expr in id_exprs.items()]
    )
    return df.select(
        col(pos_column).alias("pos"),
        coalesce(*id_exprs.values()).alias("id"),
        origin.alias("origin"),
    )


@dataclass(frozen=True, eq=False)
class StoredMatrix:
    """A sparse matrix of (cell_pos, barcode, indices, data) rows whose indices are keys of `genes`.

    A row is valid if both arrays are non-null and of equal length, every index is a known gene, and
    every value is finite and non-negative. Invalid rows are rejected entirely.
    """

    cells: DataFrame
    genes: GeneAxis

    def __post_init__(self):
        require_columns(
            self.cells, ["cell_pos", "barcode", "indices", "data"], "the stored matrix"
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "StoredMatrix":
        """Read the matrix_cells and matrix_genes tables from a folder."""
        genes = GeneAxis.load(
            resolve_gene_ids(read_table(spark, folder, "matrix_genes")), "pos", "id"
        )
        return cls(read_table(spark, folder, "matrix_cells"), genes)

    def sound(self) -> CellMatrix:
        """Return the valid rows, summing values at duplicate indices and dropping explicit zeros."""
        valid_df = (
            self._with_reasons()
            .where("reason IS NULL")
            .withColumn("tidied", F.expr(_CLEANED_ENTRIES_SQL))
        )
        cleaned = {
            "cell_id": coalesce(*_cell_id_candidates().values()),
            "indices": coalesce("tidied.index", "gene_nos"),
            "data": coalesce("tidied.value", "data"),
        }
        return CellMatrix(
            valid_df.withColumns(cleaned).drop(
                "barcode", "gene_nos", "reason", "tidied"
            ),
            self.genes,
        )

    def unsound(self) -> DataFrame:
        """Return the invalid rows unchanged, with a rejection `reason` column."""
        return self._with_reasons().where("reason IS NOT NULL").drop("gene_nos")

    def _with_reasons(self) -> DataFrame:
        reason = F.expr(_ERROR_REASON_SQL.format(n_genes=len(self.genes)))
        return self.cells.withColumn("gene_nos", self._gene_nos()).withColumn(
            "reason", reason
        )

    def _gene_nos(self) -> Column:
        """Map indices to positions on the gene axis; unknown indices map to out-of-range positions."""
        if np.array_equal(self.genes.keys, np.arange(len(self.genes))):
            return col("indices")
        gene_keys = pa.array(self.genes.keys)

        @arrow_udf("array<int>")
        def lookup_positions(indices: pa.Array) -> pa.Array:
            positions = pc.index_in(
                pc.list_flatten(indices).cast(pa.int64()), gene_keys
            ).fill_null(-1)
            return to_lists(
                np.asarray(pc.list_value_length(indices).fill_null(0)),
                np.asarray(positions),
            )

        # explode blocks pushdown of the validation filters, which would re-evaluate the UDF for each check.
        return explode(array(lookup_positions("indices")))
