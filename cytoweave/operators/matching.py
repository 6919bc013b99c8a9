"""Assign each row the lowest-cost label from a model with one vector per label.

The model is sent to the tasks, so rows are never shuffled or cross joined with the labels. Its size is
checked first: a model too large to send at once is paginated, and each page is compared against the
best match so far.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, least, lit, when

from cytoweave.functions.arrow import split_dense_batches
from cytoweave.sources.scratch import materialize

# Maximum number of model values sent to the tasks at once (64 MB).
PAGE_VALUES = 2**23

# Returns a (rows x labels) cost matrix for a batch and a model page. An infinite cost excludes a label.
CostFunction = Callable[[pa.RecordBatch, pa.Table], np.ndarray]


def find_best_match(
    rows: DataFrame, model: DataFrame, vector_size: int, cost_fn: CostFunction
) -> DataFrame:
    """Add the lowest-cost label as `match`, with its `cost` and softmax `confidence`. Ties go to the smallest label.

    `model` has one row per string `label`, with about `vector_size` values each. All three columns are null
    when no label is eligible.
    """
    initial_columns = {
        "match": lit(None).cast("string"),
        "cost": lit(np.inf),
        "log_mass": lit(-np.inf),
    }
    matched = rows.withColumns(initial_columns)
    remaining = model
    page_size = max(1, PAGE_VALUES // max(1, vector_size))
    while (
        page := remaining.orderBy("label").limit(page_size).toArrow().combine_chunks()
    ).num_rows:
        matched = matched.mapInArrow(
            _make_match_updater(page, vector_size, cost_fn), matched.schema.toNullable()
        )
        if page.num_rows < page_size:
            break
        matched = materialize(matched)
        remaining = model.where(col("label") > page["label"][-1].as_py())
    has_match = col("match").isNotNull()
    confidence = least(exp(-col("cost") - col("log_mass")), lit(1.0))
    result_columns = {
        "cost": when(has_match, col("cost")),
        "confidence": when(has_match, confidence),
    }
    return matched.withColumns(result_columns).drop("log_mass")


def _make_match_updater(
    page: pa.Table, vector_size: int, cost_fn: CostFunction
) -> Callable:
    def update_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = page["label"].combine_chunks()
        for batch in split_dense_batches(batches, max(vector_size, len(labels))):
            page_costs = cost_fn(batch, page)
            current_costs = np.asarray(batch["cost"])
            min_costs = page_costs.min(axis=1)
            updates = {
                "match": pc.if_else(
                    min_costs < current_costs,
                    labels.take(page_costs.argmin(axis=1)),
                    batch["match"],
                ),
                "cost": np.minimum(min_costs, current_costs),
                "log_mass": np.logaddexp(
                    batch["log_mass"], np.logaddexp.reduce(-page_costs, axis=1)
                ),
            }
            yield pa.record_batch(
                {name: updates.get(name, batch[name]) for name in batch.column_names}
            )

    return update_matches
