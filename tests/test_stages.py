"""Tests for the pipeline stages, their outputs, resuming and the CLI, using two synthetic cell populations."""

import gzip
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from cytoweave.cli import main
from cytoweave.operators.pca import TooManyComponents
from cytoweave.plans import stages
from cytoweave.plans.parameters import Cluster, Neighbors, Normalize, Pca, Select
from cytoweave.plans.run import read_phase_log
from cytoweave.plans.side_jobs import filter_job
from cytoweave.sources.kept_cells import read_kept_lines
from cytoweave.sources.matrix_output import read_matrix
from cytoweave.sources.outputs import Draft
from cytoweave.sources.raw_counts import RawCounts
from cytoweave.sources.stored_matrix import StoredMatrix
from tests.brute_force import Objective
from tests.support import (
    make_cell_matrix,
    make_gene_axis,
    make_points_frame,
    collect_sorted_tuples,
)

NORMALIZE = Normalize(flavor="log1pCP10k")
SELECT = Select(flavor="pearson_residuals", number_selected=12)
PCA = Pca(solver="exact", n_components=3, seed=0)
NEIGHBORS = Neighbors(n_neighbors=15, flavor="umap", seed=0)
CLUSTER = Cluster(flavor="standard", resolution=1.0, seed=0)
ALL_STAGES = (NORMALIZE, SELECT, PCA, NEIGHBORS, CLUSTER)

KEPT_CELL_IDS = [f"c{i}" for i in range(60, 0, -1)]


@pytest.fixture
def folder(tmp_path):
    """Write synthetic input tables and return their directory.

    Even and odd cells express different genes. Cell 60 and gene 30 have no counts; cell 0 is not in the kept list.
    """
    rng = np.random.default_rng(0)
    counts = rng.poisson(rng.gamma(0.5, 20, (2, 30))[np.arange(60) % 2])
    cells, genes = np.nonzero(counts)
    layers = ["counts"] * len(cells)
    tables = {
        "raw_counts": {
            "cell_idx": cells,
            "gene_idx": genes,
            "layer": layers,
            "cnt": counts[cells, genes],
        },
        "cells": {"cell_idx": range(61), "barcode": [f"c{i}" for i in range(61)]},
        "genes": {"gene_idx": range(31), "gene_id": make_gene_axis(31).ids},
        "kept_lines": {"line_no": range(62), "line": [*KEPT_CELL_IDS, "c5 ", "nobody"]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def read_tsv_rows(output):
    parts = sorted(Path(output.folders("text")[0]).glob("*.tsv"))
    return [
        line.split("\t") for part in parts for line in part.read_text().splitlines()
    ]


@pytest.mark.parametrize(
    ("parameters", "change"),
    [
        (NORMALIZE, {"flavor": "log1p"}),
        (SELECT, {"flavor": "gini"}),
        (SELECT, {"number_selected": 0}),
        (PCA, {"solver": "irlba"}),
        (PCA, {"n_components": 2.5}),
        (NEIGHBORS, {"flavor": "binary"}),
        (NEIGHBORS, {"n_neighbors": 1}),
        (NEIGHBORS, {"recall": 2}),
        (CLUSTER, {"flavor": "other"}),
        (CLUSTER, {"objective": "Surprise"}),
        (CLUSTER, {"resolution": float("nan")}),
        (CLUSTER, {"seed": "0"}),
        (CLUSTER, {"passes": 0}),
    ],
)
def test_invalid_parameters_are_rejected(parameters, change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(parameters, **change)


def test_objective_applies_only_to_configurable_flavor():
    assert replace(CLUSTER, objective="CPM").effective_objective == "RBConfiguration"
    assert (
        replace(CLUSTER, objective="CPM", flavor="configurable").effective_objective
        == "CPM"
    )


def test_select_stage_reports_invalid_rows_and_ids_missing_from_raw_counts(
    spark, run, folder
):
    rows = [
        (0, b"c1", [0, 31], [1.0, 2.0]),
        (1, b"c2", [1], [1.0]),
        (2, b"stranger", [0], [3.0]),
        (3, b"c3", [0], []),
    ]
    cells_df = spark.createDataFrame(
        rows, "cell_pos bigint, barcode binary, indices array<int>, data array<double>"
    )
    parameters = replace(SELECT, number_selected=31)
    output = stages.select_stage(
        run,
        StoredMatrix(cells_df, make_gene_axis(32)),
        parameters,
        RawCounts.read(spark, folder),
    )
    assert collect_sorted_tuples(output.read("unmatched")) == [
        ("cell", 2, "stranger"),
        ("gene", 31, "g31"),
    ]
    assert collect_sorted_tuples(output.read("set_aside"), "cell_pos", "reason") == [
        (3, "unequal_lengths")
    ]
    assert collect_sorted_tuples(read_matrix(output).entries("cell_pos")) == [
        (0, 0, 1.0),
        (1, 1, 1.0),
        (2, 0, 3.0),
    ]


def test_pca_stage_publishes_only_valid_results(spark, run):
    matrix = make_cell_matrix(spark, np.random.default_rng(0).random((8, 4)))
    with pytest.raises(TooManyComponents):
        stages.pca_stage(run, matrix, replace(PCA, n_components=5))
    assert [path.name for path in Path(run.output_dir).iterdir()] == ["trial_phases"]
    timestamps = [
        row[1] for row in collect_sorted_tuples(read_phase_log(run), "seq", "ts")
    ]
    assert len(timestamps) == 4 and timestamps == sorted(timestamps)

    scores = stages.pca_stage(run, matrix, PCA)
    corrupt_draft = Draft(spark, run.path("loadings"), extend=True)
    corrupt_draft.write(
        "variance",
        corrupt_draft.read("variance")
        .where("pc < 3")
        .withColumn("variance", lit(-1.0)),
    )
    errors = sorted(
        error[:2] for error in stages.check_pca_result(scores, corrupt_draft)
    )
    assert errors == [
        ("range", "variance"),
        ("shape", "variance"),
        ("shape", "variance_ratio"),
    ]


def test_two_well_separated_blobs_form_two_clusters(spark, run):
    blobs = np.random.default_rng(0).normal(size=(60, 5)) + 25 * (
        np.arange(60)[:, None] >= 30
    )
    graph = stages.neighbors_stage(run, make_points_frame(spark, blobs), NEIGHBORS)
    assert graph.facts["recall"] >= NEIGHBORS.recall
    cells_df, edges_df = stages.read_graph(graph)
    # At resolution 1, splitting the second blob in two raises modularity by 0.008, so the optimizer may split it.
    fine_labels = dict(
        enumerate(
            cluster
            for _, cluster in read_tsv_rows(
                stages.cluster_stage(run, cells_df, edges_df, CLUSTER)
            )[1:]
        )
    )
    objective = Objective(collect_sorted_tuples(edges_df))
    assert objective.is_connected(fine_labels)
    assert (
        objective.quality(fine_labels)
        >= objective.quality({cell: cell // 30 for cell in fine_labels}) - 1e-12
    )
    coarse_rows = read_tsv_rows(
        stages.cluster_stage(run, cells_df, edges_df, replace(CLUSTER, resolution=0.5))
    )
    assert coarse_rows == [
        ["cell_id", "cluster"],
        *([f"c{i}", str(i // 30)] for i in range(60)),
    ]


def test_each_stage_runs_standalone_from_cli(run, folder, capsys):
    def run_cli(command):
        return main(
            [*command.split(), "--output-dir", run.output_dir, "--name", run.name]
        )

    Path(folder, "kept.txt.gz").write_bytes(
        gzip.compress("\r\n".join(KEPT_CELL_IDS[1:]).encode())
    )
    assert (
        run_cli(
            f"normalize --counts {folder} --kept {folder}/kept.txt.gz --flavor log1pCP10k"
        )
        == 0
    )
    assert (
        run_cli(
            f"select --matrix {run.path('normalized')} --flavor dispersion --number-selected 99"
        )
        == 2
    )
    assert (
        run_cli(
            f"select --matrix {run.path('normalized')} --flavor pearson_residuals --number-selected 12"
        )
        == 0
    )
    assert run_cli("validate") == 2
    assert (
        run_cli(
            f"pca --matrix {run.path('normalized_selected')} --solver arpack --n-components 3 --seed 1"
        )
        == 0
    )
    assert run_cli("validate") == 0
    assert "n_cells 59, n_genes 12, n_components 3" in capsys.readouterr().out

    assert run_cli("validate --tool cytoweave=exact --tool other=arpack") == 1

    # Simulate a corrupt output with a truncated manifest.
    Path(folder, "broken_pcas", "_versions").mkdir(parents=True)
    Path(folder, "broken_pcas", "_versions", "00000001.json").write_text('{"token": ')
    assert (
        run_cli(
            f"validate --runs {folder}/absent {folder}/broken {run.output_dir}/{run.name}"
        )
        == 2
    )
    stdout = capsys.readouterr().out
    assert (
        "cannot be read: missing" in stdout
        and "cannot be read: unreadable" in stdout
        and "OK: " in stdout
    )

    scores = read_tsv_rows(run.open("pcas"))
    loadings = read_tsv_rows(run.open("loadings"))
    assert (
        scores[0] == ["cell_id", "PC1", "PC2", "PC3"]
        and [row[0] for row in scores[1:]] == KEPT_CELL_IDS[1:]
    )
    assert loadings[0] == ["gene_id", "PC1", "PC2", "PC3"] and len(loadings) == 13

    embedding_path = run.open("pcas").folders("text")[0]
    assert (
        run_cli(
            f"neighbors --embedding {embedding_path} --n-neighbors 20 --flavor gauss --seed 1"
        )
        == 2
    )
    assert (
        run_cli(
            f"neighbors --embedding {embedding_path} --dimensions 3 --n-neighbors 20 --flavor gauss --seed 1"
        )
        == 0
    )
    assert run_cli("export-graph") == 0
    assert (
        run_cli(
            f"cluster --graph {run.path('csr')} --flavor standard --resolution 0.5 --seed 1"
        )
        == 0
    )
    ids, clusters = zip(*read_tsv_rows(run.open("clusters"))[1:])
    assert list(ids) == KEPT_CELL_IDS[1:] and set(clusters[::2]).isdisjoint(
        clusters[1::2]
    )
    cells_df, edges_df = stages.read_graph(run.open("neighbors"))
    objective = Objective(collect_sorted_tuples(edges_df), 0.5)
    labels = {
        pos: cluster
        for (pos, _), cluster in zip(collect_sorted_tuples(cells_df), clusters)
    }
    assert (
        objective.quality(labels)
        >= objective.quality(objective.sequential_leiden()) - 1e-9
    )

    assert run_cli("publish") == 0
    published_tsv = "".join(
        part.read_text()
        for part in sorted(Path(run.path("clusters.tsv")).glob("part-*"))
    )
    assert [line.split("\t") for line in published_tsv.splitlines()] == read_tsv_rows(
        run.open("clusters")
    )
    capsys.readouterr()
    assert run_cli("superseded") == 0
    assert {
        Path(line).parents[1].name for line in capsys.readouterr().out.splitlines()
    } == {"trial_validation"}


def test_filter_job_writes_kept_list_and_reports_unrepresentable_ids(
    spark, run, folder
):
    raw_counts = RawCounts.read(spark, folder)
    cell_id_expr = expr(
        "CASE cell_idx WHEN 3 THEN ' c3' WHEN 4 THEN 'c\\n4' ELSE cell_id END"
    )
    cells_df = raw_counts.cells.withColumn("cell_id", cell_id_expr)
    count_expr = expr(
        "CASE cell_idx WHEN 1 THEN cnt * 1e4 WHEN 2 THEN cnt / 1e4 ELSE cnt END"
    )
    report = filter_job(
        run,
        replace(
            raw_counts,
            cells=cells_df,
            entries=raw_counts.entries.withColumn("cnt", count_expr),
        ),
        n_mads=12,
    )
    dropped = collect_sorted_tuples(
        report.read("cells").where("status != 'pass'"), "cell_id", "status"
    )
    assert dropped == [("c1", "high"), ("c2", "low"), ("c60", "empty")]
    assert collect_sorted_tuples(report.read("set_aside"), "cell_id") == [
        (" c3",),
        ("c\n4",),
    ]
    kept_ids = [
        line
        for _, line in collect_sorted_tuples(
            read_kept_lines(spark, folder, run.path("kept.txt.gz"))
        )
    ]
    assert kept_ids == ["c0", *(f"c{i}" for i in range(5, 60))]
