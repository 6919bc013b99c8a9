"""Command-line interface with subcommands for each stage, the full five-stage pipeline, and auxiliary jobs."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from cytoweave.matrix import CellMatrix
from cytoweave.operators import validation
from cytoweave.operators.leiden import OBJECTIVES
from cytoweave.operators.pca import SOLVERS
from cytoweave.operators.weights import WEIGHT_FUNCTIONS
from cytoweave.plans import handover, side_jobs, stages
from cytoweave.plans.parameters import (
    CLUSTER_FLAVORS,
    NORMALIZE_FLAVORS,
    SELECT_FLAVORS,
    Cluster,
    Neighbors,
    Normalize,
    Parameters,
    Pca,
    Select,
)
from cytoweave.plans.run import Run
from cytoweave.plans.workflow import run_from_counts
from cytoweave.session import build_session
from cytoweave.sources import files
from cytoweave.sources.count_input import open_counts
from cytoweave.sources.embedding import EmbeddingText
from cytoweave.sources.graphs import build_weighted_edges
from cytoweave.sources.kept_cells import read_kept_lines
from cytoweave.sources.matrix_market import write_matrix_market
from cytoweave.sources.matrix_output import read_matrix
from cytoweave.sources.outputs import Output, find_output, open_output
from cytoweave.sources.pca_output import describe_published, build_descriptions_df
from cytoweave.sources.raw_counts import read_cells
from cytoweave.sources.stored_matrix import StoredMatrix
from cytoweave.sources.tables import read_table

USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand. The exit code is 0 on success, 1 for an invalid result, 2 for invalid input."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        return arguments.handler(
            Run(build_session(), arguments.output_dir, arguments.name), arguments
        )
    except (ValueError, FileNotFoundError, FileExistsError, AnalysisException) as exc:
        print(f"error: {exc}", file=sys.stderr)
        return USAGE_ERROR


def _run_normalize(run: Run, arguments: argparse.Namespace) -> int:
    parameters = _build_parameters(Normalize, arguments)
    lines = read_kept_lines(run.spark, arguments.counts, arguments.kept)
    return _print_outputs(
        stages.normalize_stage(
            run, open_counts(run.spark, arguments.counts), lines, parameters
        )
    )


def _run_select(run: Run, arguments: argparse.Namespace) -> int:
    parameters = _build_parameters(Select, arguments)
    raw_counts = open_counts(run.spark, arguments.counts) if arguments.counts else None
    return _print_outputs(
        stages.select_stage(
            run, _open_matrix(run.spark, arguments.matrix), parameters, raw_counts
        )
    )


def _run_pca(run: Run, arguments: argparse.Namespace) -> int:
    parameters = _build_parameters(Pca, arguments)
    return _print_outputs(
        stages.pca_stage(run, _open_matrix(run.spark, arguments.matrix), parameters),
        run.open("loadings"),
    )


def _run_neighbors(run: Run, arguments: argparse.Namespace) -> int:
    parameters = _build_parameters(Neighbors, arguments)
    scores_output = find_output(run.spark, arguments.embedding)
    embedding = (
        scores_output.read("scores")
        if scores_output
        else _open_embedding(run.spark, arguments)
    )
    return _print_outputs(stages.neighbors_stage(run, embedding, parameters))


def _run_cluster(run: Run, arguments: argparse.Namespace) -> int:
    parameters = _build_parameters(Cluster, arguments)
    if graph := find_output(run.spark, arguments.graph):
        cells, edges = stages.read_graph(graph)
    elif handover.is_exported_graph(run.spark, arguments.graph):
        cells, edges = handover.read_exported_graph(run.spark, arguments.graph)
    else:
        cells = read_cells(run.spark, arguments.graph)
        edges = build_weighted_edges(
            read_table(run.spark, arguments.graph, "stored_weights"), cells
        )
    return _print_outputs(stages.cluster_stage(run, cells, edges, parameters))


def _run_all_stages(run: Run, arguments: argparse.Namespace) -> int:
    steps = [
        *_build_embedding_parameters(arguments),
        _build_parameters(Neighbors, arguments, flavor=arguments.weighting),
        _build_parameters(Cluster, arguments, flavor="configurable"),
    ]
    if arguments.markers is None:
        return _print_outputs(
            run_from_counts(run, arguments.counts, steps, arguments.kept)
        )
    markers = side_jobs.marker_job(
        run, arguments.counts, steps, arguments.markers, arguments.kept
    )
    return _print_outputs(run.open("clusters"), markers)


def _build_embedding_parameters(
    arguments: argparse.Namespace,
) -> tuple[Normalize, Select, Pca]:
    select = _build_parameters(Select, arguments, flavor=arguments.selection)
    return (
        Normalize(flavor=arguments.normalization),
        select,
        _build_parameters(Pca, arguments),
    )


def _run_filter(run: Run, arguments: argparse.Namespace) -> int:
    report = side_jobs.filter_job(
        run, open_counts(run.spark, arguments.counts), arguments.mads
    )
    print(run.path("kept.txt.gz"))
    return _print_outputs(report)


def _run_doublets(run: Run, arguments: argparse.Namespace) -> int:
    return _print_outputs(
        side_jobs.doublet_job(
            run,
            arguments.counts,
            _build_embedding_parameters(arguments),
            arguments.kept,
        )
    )


def _run_correct(run: Run, arguments: argparse.Namespace) -> int:
    batches = read_cells(run.spark, arguments.cells)
    return _print_outputs(
        side_jobs.correction_job(
            run, _open_embedding(run.spark, arguments), batches, arguments.seed
        )
    )


def _run_layout(run: Run, arguments: argparse.Namespace) -> int:
    return _print_outputs(
        side_jobs.layout_job(run, _open_embedding(run.spark, arguments), arguments.seed)
    )


def _run_validate(run: Run, arguments: argparse.Namespace) -> int:
    tools = (
        dict(arguments.tool)
        if arguments.tool
        else validation.KNOWN_TOOLS | stages.OWN_TOOL_SOLVERS
    )
    if arguments.results:
        report = stages.validation_stage(
            run, read_table(run.spark, arguments.results, "pca_outputs"), tools
        )
    else:
        prefixes = arguments.runs or [files.join(run.output_dir, run.name)]
        descriptions = build_descriptions_df(
            run.spark, [describe_published(run.spark, prefix) for prefix in prefixes]
        )
        report = stages.validation_stage(run, descriptions, tools)
        _print_validation_results(report, prefixes)
    _print_outputs(report)
    return report.facts["status_code"]


def _parse_tool_solvers(text: str) -> tuple[str, list[str]]:
    tool, solvers = text.split("=")
    return tool, solvers.split(",")


def _print_validation_results(report: Output, prefixes: Sequence[str]) -> None:
    errors = report.read("errors").collect()
    for prefix, result in zip(prefixes, sorted(report.read("verdicts").collect())):
        summary = ", ".join(
            f"{name} {result[name]}" for name in validation.SUMMARY_EXPRESSIONS
        )
        details = [
            error["message"] for error in errors if error["run_id"] == result["run_id"]
        ]
        print(f"{result['verdict']}: {prefix}", *(details or [summary]), sep="\n  ")


def _run_export(run: Run, arguments: argparse.Namespace) -> int:
    draft = run.draft("mtx")
    write_matrix_market(
        draft, stages.get_valid_matrix(_open_matrix(run.spark, arguments.matrix))
    )
    return _print_outputs(draft.publish())


def _run_export_graph(run: Run, arguments: argparse.Namespace) -> int:
    print(
        handover.export_graph(
            run, open_output(run.spark, arguments.graph or run.path("neighbors"))
        )
    )
    return 0


def _run_publish(run: Run, arguments: argparse.Namespace) -> int:
    print(*handover.export_results(run), sep="\n")
    return 0


def _run_superseded(run: Run, arguments: argparse.Namespace) -> int:
    names = [
        name
        for name in files.list_names(run.spark, run.output_dir)
        if name.startswith(f"{run.name}_")
    ]
    for output in filter(
        None,
        (find_output(run.spark, files.join(run.output_dir, name)) for name in names),
    ):
        for folder in output.superseded_folders():
            print(folder)
    return 0


def _open_embedding(
    spark: SparkSession, arguments: argparse.Namespace
) -> EmbeddingText:
    if output := find_output(spark, arguments.embedding):
        return EmbeddingText.read(
            spark, output.folders("text"), len(output.read("text").columns) - 1
        )
    return EmbeddingText.read(spark, arguments.embedding, arguments.dimensions)


def _build_parameters(
    params_cls: type, arguments: argparse.Namespace, **overrides: str
) -> Parameters:
    values = vars(arguments) | overrides
    return params_cls(
        **{
            f.name: values[f.name]
            for f in fields(params_cls)
            if values[f.name] is not None
        }
    )


def _open_matrix(spark: SparkSession, path: str) -> CellMatrix | StoredMatrix:
    output = find_output(spark, path)
    return read_matrix(output) if output else StoredMatrix.read(spark, path)


def _print_outputs(*outputs: Output) -> int:
    for output in outputs:
        for table in sorted(output.tables):
            print(*output.folders(table), sep="\n")
    return 0


_OPTIONS = {
    "output-dir": {"required": True, "help": "folder for the outputs"},
    "name": {"required": True, "help": "prefix of the outputs' names"},
    "counts": {
        "required": True,
        "help": "folder with raw_counts, cells and genes, or with Matrix Market files",
    },
    "kept": {
        "help": "text file of cell ids, maybe gzipped (default: the table kept_lines beside the counts)"
    },
    "matrix": {
        "required": True,
        "help": "a stage's matrix output, or a folder with matrix_cells and matrix_genes",
    },
    "embedding": {
        "required": True,
        "help": "the PCA stage's NAME_pcas, or tab-separated text",
    },
    "dimensions": {
        "type": int,
        "help": "the numbers per line, if the embedding is tab-separated text",
    },
    "graph": {
        "required": True,
        "help": "NAME_neighbors, its export, or a folder with stored_weights and cells",
    },
    "cells": {
        "required": True,
        "help": "folder with the table cells, which gives each barcode's batch",
    },
    "mads": {
        "required": True,
        "type": float,
        "help": "median absolute deviations beyond which a cell is an outlier",
    },
    "markers": {
        "type": int,
        "help": "also find this many marker genes for each cluster",
    },
    "tool": {
        "action": "append",
        "type": _parse_tool_solvers,
        "metavar": "TOOL=SOLVER,...",
        "help": "an accepted tool with its solvers; may be repeated (default: the known tools and this one)",
    },
    "runs": {
        "nargs": "+",
        "metavar": "DIR/NAME",
        "help": "runs whose PCA output to check (default: this one)",
    },
    "results": {
        "help": "instead, a folder with the table pca_outputs that describes other tools' results"
    },
    "flavor": {"required": True},
    "normalization": {"choices": NORMALIZE_FLAVORS, "default": NORMALIZE_FLAVORS[0]},
    "selection": {"required": True, "choices": SELECT_FLAVORS},
    "weighting": {"required": True, "choices": list(WEIGHT_FUNCTIONS)},
    "number-selected": {
        "required": True,
        "type": int,
        "help": "how many genes to keep",
    },
    "solver": {"required": True, "choices": SOLVERS},
    "n-components": {"required": True, "type": int},
    "unit-variance": {
        "action": "store_true",
        "help": "scale genes as well as centring them",
    },
    "n-neighbors": {
        "required": True,
        "type": int,
        "help": "size of a neighbourhood, the cell itself included",
    },
    "recall": {
        "type": float,
        "help": f"share of true neighbours to find; 1 is exact (default: {Neighbors.recall})",
    },
    "objective": {
        "choices": OBJECTIVES,
        "help": f"what clusters optimise (default: {Cluster.objective})",
    },
    "resolution": {
        "required": True,
        "type": float,
        "help": "higher gives more and smaller clusters",
    },
    "passes": {"type": int, "help": "Leiden passes (default: 2, or 4 for CPM)"},
    "seed": {"required": True, "type": int},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="cytoweave", description=sys.modules[__package__].__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, options: str, **overrides: dict
    ) -> None:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(handler=handler)
        for option in ["output-dir", "name", *options.split()]:
            subparser.add_argument(
                f"--{option}", **_OPTIONS[option] | overrides.get(option, {})
            )

    add_command(
        "normalize",
        _run_normalize,
        "scale the kept cells to a common depth and take logarithms",
        "counts kept flavor",
        flavor={"choices": NORMALIZE_FLAVORS},
    )
    add_command(
        "select",
        _run_select,
        "keep the most variable genes",
        "matrix counts flavor number-selected",
        counts={"required": False},
        flavor={"choices": SELECT_FLAVORS},
    )
    add_command(
        "pca",
        _run_pca,
        "find principal components",
        "matrix solver n-components unit-variance seed",
    )
    add_command(
        "neighbors",
        _run_neighbors,
        "link every cell to its nearest neighbours",
        "embedding dimensions n-neighbors flavor recall seed",
        flavor={"choices": list(WEIGHT_FUNCTIONS)},
    )
    add_command(
        "cluster",
        _run_cluster,
        "find communities in a neighbour graph",
        "graph flavor objective resolution passes seed",
        flavor={"choices": CLUSTER_FLAVORS},
    )
    add_command(
        "run",
        _run_all_stages,
        "run all five stages, reusing those that are already done",
        """counts kept normalization selection number-selected solver n-components unit-variance
        n-neighbors weighting recall objective resolution passes seed markers""",
    )
    add_command(
        "validate",
        _run_validate,
        "check PCA results against the format",
        "runs results tool",
    )
    add_command(
        "export",
        _run_export,
        "write a matrix as Matrix Market text for single-machine tools",
        "matrix",
    )
    add_command(
        "export-graph",
        _run_export_graph,
        "write a neighbour graph as compressed-row arrays in NAME_csr",
        "graph",
        graph={
            "required": False,
            "help": "the neighbour stage's output (default: this run's)",
        },
    )
    add_command(
        "publish",
        _run_publish,
        "write NAME_pcas.tsv, NAME_loadings.tsv and NAME_clusters.tsv of a finished run",
        "",
    )
    add_command(
        "filter",
        _run_filter,
        "make a kept list without empty cells and outliers",
        "counts mads",
    )
    add_command(
        "doublets",
        _run_doublets,
        "score how much each kept cell looks like two",
        "counts kept normalization selection number-selected solver n-components unit-variance seed",
    )
    add_command(
        "correct",
        _run_correct,
        "remove the batches' shifts from an embedding",
        "embedding dimensions cells seed",
    )
    add_command(
        "layout",
        _run_layout,
        "put the embedded cells on a two-dimensional map",
        "embedding dimensions seed",
    )
    add_command(
        "superseded",
        _run_superseded,
        "list the folders of this run that its current outputs no longer use",
        "",
    )
    return parser
