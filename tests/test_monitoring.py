"""Tests for result validation and phase event pairing. The invalid results and logs are synthetic."""

import math
from datetime import datetime, timedelta

from cytoweave.operators.phase_times import pair_phase_events, summarize_solver_timings
from cytoweave.plans.stages import validation_stage
from cytoweave.sources.tables import SCHEMAS
from tests.support import collect_sorted_tuples

ATTRS = {
    "format_version": "1",
    "tool": "tool_a",
    "tool_version": "9",
    "solver": "arpack",
    "n_components": 2,
    "random_state": 0,
}
VALID_RESULT = {
    "file_path": "result",
    "file_state": "ok",
    "attrs": ATTRS,
    "embedding": ("float64", [5, 2]),
    "loadings": ("float64", [3, 2]),
    "variance": ("float64", [2], [2.0, 1.0]),
    "variance_ratio": ("float64", [2], [0.5, 0.5000005]),
    "cell_ids": ("object", [5]),
    "gene_ids": ("object", [3]),
}

VALIDATION_CASES = [
    ({}, []),
    ({"file_state": "OK", "attrs": None}, ["io file"]),
    ({"attrs": None}, [f"missing_attribute {name}" for name in ATTRS]),
    ({"attrs": ATTRS | {"tool": "100%"}}, ["bad_attribute tool"]),
    ({"attrs": ATTRS | {"format_version": "1.0"}}, ["bad_attribute format_version"]),
    (
        {"attrs": ATTRS | {"solver": "irlba", "n_components": 3}},
        ["bad_attribute solver", "shape n_components"],
    ),
    (
        {"embedding": ("float32", [6])},
        ["dtype embedding", "ndim embedding", "shape cell_ids"],
    ),
    ({"embedding": (None, None)}, []),
    ({"loadings": ("float64", [4, 1])}, ["shape loadings", "shape gene_ids"]),
    ({"loadings": ("float64", [4, 1]), "cell_ids": None}, ["missing_dataset cell_ids"]),
    ({"variance": ("float64", [2], [math.nan, -1.0])}, ["range variance"]),
    ({"variance_ratio": ("float64", [2], [math.nan, 0.9, 0.9])}, []),
    ({"variance_ratio": ("float64", [2], [None, 1.5])}, ["range variance_ratio"]),
    ({"variance_ratio": ("float64", [2], [0.9, 0.9])}, ["sum variance_ratio"]),
    (
        {"variance_ratio": ("float64", [2], [math.inf, 0.0])},
        ["range variance_ratio", "sum variance_ratio"],
    ),
]


def make_events_frame(spark, events):
    rows = [
        (*key, datetime(2024, 1, 1) + timedelta(seconds=offset), attrs)
        for *key, offset, attrs in events
    ]
    return spark.createDataFrame(rows, SCHEMAS["phase_events"])


def test_validation_reports_every_rule_violation_with_message(spark, run):
    rows = [
        VALID_RESULT | overrides | {"run_id": run_id}
        for run_id, (overrides, _) in enumerate(VALIDATION_CASES)
    ]
    report = validation_stage(run, spark.createDataFrame(rows, SCHEMAS["pca_outputs"]))
    expected = [
        (run_id, *error.split())
        for run_id, (_, errors) in enumerate(VALIDATION_CASES)
        for error in errors
    ]
    assert collect_sorted_tuples(
        report.read("errors"), "run_id", "rule", "subject"
    ) == sorted(expected)
    assert ('tool "100%" is not a known tool',) in collect_sorted_tuples(
        report.read("errors"), "message"
    )
    assert report.facts["status_code"] == 2


def test_latest_start_event_pairs_with_next_end_event(spark):
    events_by_run = {
        1: [
            ("start", 0),
            ("end", 1),
            ("start", 5),
            ("start", 5),
            ("end", 9),
            ("end", 7.000001),
        ],
        2: [("end", 1), ("start", 2)],
        3: [("end", 1)],
        4: [("start", 1), ("end", 1)],
        5: [("Start", 1)],
    }
    events = make_events_frame(
        spark,
        [
            (run_id, "pca", *event, None)
            for run_id, run_events in events_by_run.items()
            for event in run_events
        ],
    )
    expected = [
        (1, 2, "done", 2_000_001),
        (2, 1, "open", None),
        (3, 0, "no_start", None),
        (4, 1, "done", 0),
    ]
    assert (
        collect_sorted_tuples(
            pair_phase_events(events), "run_id", "n_starts", "status", "micros"
        )
        == expected
    )


def test_timings_are_grouped_only_by_valid_json_fields(spark):
    valid_attrs = '{"solver": "7", "n_cells": 1000}'
    invalid_attrs = [
        None,
        valid_attrs[:-1],
        valid_attrs + " x",
        valid_attrs + ", 1",
        valid_attrs.replace('"', "'"),
        f"[{valid_attrs}]",
        '{"solver": null, "n_cells": 0}',
        '{"solver": 7, "n_cells": "1000"}',
        '{"solver": ["a"], "n_cells": 1000.0}',
        '{"Solver": "a", "n_cells": -5}',
    ]
    events = [
        (run_id, phase, *event)
        for run_id, attrs in enumerate([valid_attrs, *invalid_attrs])
        for phase in ("load", "pca")
        for event in [("start", 0, None), ("end", 2, None), ("end", 2, attrs)]
    ]
    timings = summarize_solver_timings(make_events_frame(spark, events))
    assert collect_sorted_tuples(timings) == [
        (None, None, len(invalid_attrs), 2, 2),
        ("7", 4, 1, 2, 2),
    ]
