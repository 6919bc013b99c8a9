"""Test helpers for comparing tables and building small inputs."""

from contextlib import contextmanager

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cytoweave.matrix import CellMatrix, GeneAxis
from cytoweave.queries.sql import prepend_definitions
from cytoweave.sources.tables import SCHEMAS, table_path


class Tables:
    """DuckDB views over a directory of input tables."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._database = duckdb.connect(config={"temp_directory": ""})
        for table in SCHEMAS:
            self._database.execute(
                f"CREATE VIEW {table} AS FROM '{table_path(self.folder, table)}'"
            )

    def run(self, sql):
        return pa.table(self._database.sql(sql))

    def columns(self, sql):
        """Run a query with the shared SQL definitions and return its columns as Python lists."""
        return [
            column.to_pylist() for column in self.run(prepend_definitions(sql)).columns
        ]

    def matrix(self, source, value_col, row_key, column_key):
        """Pivot a relation into row keys and a dense matrix. Every row/column pair must be present."""
        keys, rows = self.columns(
            f"SELECT {row_key}, list({value_col} ORDER BY {column_key}) FROM {source} GROUP BY 1 ORDER BY 1"
        )
        return keys, np.array(rows)

    def points(self):
        cell_ids, vectors = self.columns(
            "SELECT cell_id, vec FROM points ORDER BY line_no"
        )
        return cell_ids, np.array(vectors)

    def named_edges(self):
        endpoint_joins = "JOIN cells x ON a = x.cell_idx JOIN cells y ON b = y.cell_idx"
        return sorted(
            zip(
                *self.columns(
                    f"SELECT x.barcode AS a, y.barcode AS b, w FROM edges {endpoint_joins}"
                )
            )
        )


def assert_same_rows(actual: pa.Table, expected: pa.Table):
    """Assert that column names, types and rows match, ignoring row order and comparing floats to about nine digits."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    scalar_fields = [field for field in actual.schema if not field.type.num_fields]
    sort_keys = [
        (field.name, "ascending")
        for field in scalar_fields
        if not pa.types.is_floating(field.type)
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if actual_col.type.num_fields:
            assert (
                pc.list_value_length(actual_col).to_pylist()
                == pc.list_value_length(expected_col).to_pylist()
            ), name
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.drop_null(),
                expected_col.drop_null(),
                1e-8,
                1e-10,
                equal_nan=False,
                err_msg=name,
            )
        else:
            np.testing.assert_array_equal(
                actual_col.drop_null(), expected_col.drop_null(), err_msg=name
            )


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as plain tuples, sorted with nulls first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_gene_axis(n_genes):
    return GeneAxis(np.arange(n_genes), [f"g{i}" for i in range(n_genes)])


def make_cell_matrix(spark, dense, partitions=3):
    rows = [
        (
            pos,
            f"c{pos}",
            np.flatnonzero(row).tolist(),
            row[row != 0].astype(float).tolist(),
        )
        for pos, row in enumerate(dense)
    ]
    df = spark.createDataFrame(
        rows, "cell_pos bigint, cell_id string, indices array<int>, data array<double>"
    )
    return CellMatrix(
        df.repartition(partitions), make_gene_axis(dense.shape[1])
    ).materialized()


def make_points_frame(spark, vectors, first=0):
    positions = np.arange(first, first + len(vectors))
    columns = {
        "cell_pos": positions,
        "cell_id": pa.array([f"c{pos}" for pos in positions], pa.string()),
        "vec": pa.array(np.asarray(vectors, float).tolist(), pa.list_(pa.float64())),
    }
    return spark.createDataFrame(pa.table(columns))


def make_edges_frame(spark, edges, value_col="weight"):
    schema = pa.schema({"src": pa.int64(), "dst": pa.int64(), value_col: pa.float64()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, edge)) for edge in edges], schema)
    )


def make_lines_frame(spark, lines):
    columns = {
        "line_no": np.arange(1, len(lines) + 1),
        "line": pa.array(lines, pa.string()),
    }
    return spark.createDataFrame(pa.table(columns))


@contextmanager
def override_spark_conf(spark, changed):
    original_conf = {key: spark.conf.get(key) for key in changed}
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)
