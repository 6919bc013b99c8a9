"""Tests for the source readers on small inputs. All malformed rows and lines here are synthetic."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cytoweave.matrix import GeneAxis
from cytoweave.operators import packing
from cytoweave.operators.count_audit import audit_entries, find_unusable_entries
from cytoweave.sources.embedding import EmbeddingText, write_vectors
from cytoweave.sources.graphs import build_distance_lists, build_weighted_edges
from cytoweave.sources.kept_cells import (
    reindex_in_list_order,
    select_kept_cells,
    classify_lines,
)
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.stored_matrix import StoredMatrix, resolve_gene_ids
from tests.support import (
    make_gene_axis,
    make_lines_frame,
    make_points_frame,
    override_spark_conf,
    collect_sorted_tuples,
)

LARGE_INT = 2**40


def test_raw_entries_are_summed_or_rejected_with_reason(spark):
    cells_df = spark.createDataFrame(
        [(LARGE_INT, "a"), (2, "empty")], "cell_idx bigint, cell_id string"
    )
    cases = [
        ((LARGE_INT, LARGE_INT, "counts", 2.0), "usable"),
        ((LARGE_INT, LARGE_INT, "counts", 2.0), "usable"),
        ((LARGE_INT, -3, "counts", 0.5), "usable"),
        ((LARGE_INT, LARGE_INT, "Counts", 1.0), "other_layer"),
        ((9, None, None, 1.0), "other_layer"),
        ((9, None, "counts", 1.0), "unknown_cell"),
        ((9, -3, "counts", 1.0), "unknown_cell"),
        ((9, -3, "counts", 0.0), "unknown_cell"),
        *(
            ((2, gene, "counts", 1.0), "unknown_gene")
            for gene in (None, None, 0, 63, 64, 511, LARGE_INT + 1)
        ),
        *(
            ((2, -3, "counts", cnt), "bad_value")
            for cnt in (None, math.nan, math.inf, -1.0)
        ),
        ((2, -3, "counts", -0.0), "zero"),
    ]
    schema = (
        "cell_idx bigint, gene_idx bigint, layer string, cnt double, expected string"
    )
    entries_df = spark.createDataFrame(
        [(*row, status) for row, status in cases], schema
    )
    raw_counts = RawCounts(
        entries_df, cells_df, GeneAxis(np.array([-3, LARGE_INT]), ["first", "second"])
    )
    rejected = [
        (status, status)
        for _, status in cases
        if status not in ("usable", "other_layer")
    ]
    assert collect_sorted_tuples(
        find_unusable_entries(raw_counts), "expected", "reason"
    ) == sorted(rejected)
    assert collect_sorted_tuples(
        raw_counts.matrix().rows, "cell_id", "indices", "data"
    ) == [("a", [0, 1], [0.5, 4.0]), ("empty", [], [])]
    assert collect_sorted_tuples(
        audit_entries(raw_counts, "expected"),
        "status",
        "n_rows",
        "n_cells",
        "n_repeats",
    ) == [
        ("bad_value", 4, 1, 3),
        ("other_layer", 2, 2, 0),
        ("unknown_cell", 3, 1, 1),
        ("unknown_gene", 7, 1, 1),
        ("usable", 3, 1, 1),
        ("zero", 1, 1, 0),
    ]


def test_packing_with_small_buffer_yields_one_row_per_cell_under_skew(
    spark, monkeypatch
):
    monkeypatch.setattr(packing, "BUFFER_ENTRIES", 25)
    rng = np.random.default_rng(0)
    cells = np.where(rng.random(6000) < 0.4, 17, rng.integers(0, 150, 6000))
    genes = rng.integers(0, 40, 6000)
    counts = rng.integers(1, 5, 6000).astype(float)
    expected = Counter()
    for cell, gene, count in zip(cells, genes, counts):
        expected[cell, gene] += count
    entries_df = spark.createDataFrame(
        pa.table({"cell_idx": cells, "gene_idx": genes, "data": counts})
    )
    with override_spark_conf(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        packed_rows = collect_sorted_tuples(
            packing.pack_entries(
                entries_df,
                spark.range(150).toDF("cell_idx"),
                make_gene_axis(40),
                ["data"],
            )
        )
    assert [row[0] for row in packed_rows] == sorted(set(cells))
    unpacked = [
        ((cell, gene), count)
        for cell, indices, data in packed_rows
        for gene, count in zip(indices, data)
    ]
    assert unpacked == sorted(expected.items())


def test_kept_lines_are_stripped_matched_and_numbered(spark):
    cells_df = spark.createDataFrame(
        [(1, "a"), (2, "b b"), (3, "c"), (4, "")], "cell_idx bigint, cell_id string"
    )
    padded_line = "\N{IDEOGRAPHIC SPACE}\tb b\N{NO-BREAK SPACE}\r"
    lines_df = make_lines_frame(
        spark,
        [None, padded_line, " \N{EM SPACE}", "A", "a", "b b", "\N{ZERO WIDTH SPACE}c"],
    )
    statuses_df = classify_lines(
        lines_df, reindex_in_list_order(select_kept_cells(lines_df, cells_df))
    )
    assert collect_sorted_tuples(
        statuses_df, "line_no", "status", "cell_idx", "cell_pos"
    ) == [
        (2, "kept", 2, 0),
        (4, "unknown", None, None),
        (5, "kept", 1, 1),
        (6, "repeat", 2, 0),
        (7, "unknown", None, None),
    ]


@pytest.mark.parametrize(
    "keys", [(0, 1, 2), (3, 10, 500)], ids=["consecutive", "with gaps"]
)
def test_stored_rows_are_canonicalized_or_rejected(spark, keys):
    a, b, c = keys
    rows = [
        (0, "Süd".encode(), [c, a, c, b, a, c], [1.0, 0.25, 2.0, 0.0, 0.5, 4.0]),
        (1, b"\xfc", [], []),
        (LARGE_INT, None, [b, a], [1.0, 2.0]),
        (3, b"", [a, a], [0.0, 0.0]),
        (4, b"x", None, []),
        (5, b"x", [a], [1.0, 2.0]),
        *(
            (6 + offset, b"x", [a, index], [1.0, 1.0])
            for offset, index in enumerate([None, -1, 4])
        ),
        *(
            (9 + offset, b"x", [a], [value])
            for offset, value in enumerate([None, math.nan, math.inf, -1.0])
        ),
    ]
    df = spark.createDataFrame(
        rows, "cell_pos bigint, barcode binary, indices array<int>, data array<float>"
    )
    stored_matrix = StoredMatrix(df, GeneAxis(np.array(keys), ["x", "y", "z"]))
    assert collect_sorted_tuples(
        stored_matrix.sound().rows, "cell_pos", "cell_id", "indices", "data"
    ) == [
        (0, "Süd", [0, 2], [0.75, 7.0]),
        (1, "cell_1", [], []),
        (3, "", [], []),
        (LARGE_INT, f"cell_{LARGE_INT}", [0, 1], [2.0, 1.0]),
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_tuples(
            stored_matrix.unsound(), "cell_pos", "reason"
        )
    ]
    assert (
        reasons
        == ["missing_list", "unequal_lengths"]
        + ["unknown_gene"] * 3
        + ["bad_value"] * 4
    )
    with pytest.raises(ValueError, match="indices"):
        StoredMatrix(df.drop("indices"), stored_matrix.genes)


def test_gene_ids_fall_back_only_when_null(spark):
    rows = [(0, "", "old"), (1, None, "old"), (7, None, None)]
    genes_df = spark.createDataFrame(
        rows, "gene_pos bigint, feature_id string, legacy_id string"
    )
    assert collect_sorted_tuples(resolve_gene_ids(genes_df)) == [
        (0, "", "feature_id"),
        (1, "old", "legacy_id"),
        (7, "gene_7", "position"),
    ]


def test_embedding_lines_are_parsed_or_rejected_with_reason(spark):
    bad_numbers = [
        "NA",
        "NaN",
        "inf",
        "1,5",
        "",
        " 1",
        "1d",
        "0x1p3",
        "1e999",
        "9" * 400,
        ".",
        "1e",
        "1\r\r",
        "1\n",
    ]
    bad_numbers.append("\N{FULLWIDTH DIGIT ONE}")
    cases = [
        ("cell_id\t1\t2", "header"),
        ("a\t1\tNA", "bad_number"),
        ("a\t+1\t-2.5E-1\r", None),
        ("a\t3\t4", "repeated_id"),
        ('"b \t7\t1e+100', None),
        (None, "blank"),
        ("\r", "blank"),
        ("c\t1", "wrong_width"),
        ("c\t1\t2\t", "wrong_width"),
        ("c" + "\t1" * 100_000, "wrong_width"),
        ("\t1\t2", "empty_id"),
        *((f"d\t1\t{token}", "bad_number") for token in bad_numbers),
    ]
    embedding = EmbeddingText(make_lines_frame(spark, [line for line, _ in cases]), 2)
    assert collect_sorted_tuples(embedding.points()) == [
        (3, "a", [1.0, -0.25]),
        (5, '"b ', [7.0, 1e100]),
    ]
    expected = [
        (line_no, reason) for line_no, (_, reason) in enumerate(cases, 1) if reason
    ]
    assert (
        collect_sorted_tuples(
            embedding.set_aside(embedding.points()), "line_no", "reason"
        )
        == expected
    )


def test_embedding_text_round_trip_preserves_values_and_order(spark, run):
    vectors = np.random.default_rng(0).normal(size=(40, 3)) * [1e-12, 1, 1e15]
    points_df = make_points_frame(spark, vectors).repartition(5)
    draft = run.draft("embedding")
    with override_spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_vectors(draft, "text", points_df, 3, labels=["x", "y.1", "z z"])
    embedding = EmbeddingText.read(spark, draft.publish().folders("text"), 3)
    assert collect_sorted_tuples(embedding.lines)[0][1] == "cell_id\tx\ty.1\tz z"
    assert [row[1:] for row in collect_sorted_tuples(embedding.points())] == [
        row[1:] for row in collect_sorted_tuples(points_df)
    ]
    with pytest.raises(ValueError, match="file_format"):
        write_vectors(draft, "other", points_df, 3, file_format="xlsx")
    with pytest.raises(ValueError, match="labels"):
        write_vectors(draft, "other", points_df, 3, labels=["x"])
    with pytest.raises(Exception, match="must have 2 values"):
        write_vectors(draft, "other", points_df, 2)


def test_noncontiguous_gene_axis_positions_are_looked_up_once(spark, capsys):
    array_exprs = ["array(int(3 * id)) AS indices", "array(1D) AS data"]
    cells_df = spark.range(3).selectExpr(
        "id AS cell_pos", "binary(NULL) AS barcode", *array_exprs
    )
    matrix = StoredMatrix(
        cells_df, GeneAxis(np.arange(0, 40_000, 2), ["gene"] * 20_000)
    ).sound()
    assert collect_sorted_tuples(matrix.entries("cell_pos")) == [
        (0, 0, 1.0),
        (2, 3, 1.0),
    ]
    matrix.rows.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_gene_axis_size_limit_is_configurable(spark):
    genes_df = spark.newSession().range(3).selectExpr("id", "string(id) AS gene_id")
    genes_df.sparkSession.conf.set("spark.cytoweave.maxGenes", "2")
    with pytest.raises(ValueError, match="spark.cytoweave.maxGenes"):
        GeneAxis.load(genes_df, "id")


def test_stored_edges_are_filtered_and_deduplicated(spark):
    cells_df = spark.createDataFrame([(1,), (2,), (LARGE_INT,)], "cell_idx bigint")
    rows = [
        (1, 2, 0.5),
        (1, 2, 0.25),
        (2, 1, 0.75),
        (1, 1, 1.0),
        (1, 9, 1.0),
        (9, 1, 1.0),
        (LARGE_INT, 1, 0.0),
    ]
    rows += [(2, LARGE_INT, value) for value in (None, math.nan, math.inf, -1.0)]
    edges_df = spark.createDataFrame(
        rows, "cell_idx bigint, neighbor_idx bigint, dist float"
    )
    assert collect_sorted_tuples(build_distance_lists(edges_df, cells_df)) == [
        (1, 2, 0.25),
        (2, 1, 0.75),
        (LARGE_INT, 1, 0.0),
    ]
    assert collect_sorted_tuples(
        build_weighted_edges(edges_df.withColumnRenamed("dist", "weight"), cells_df)
    ) == [(1, 2, 0.75)]
