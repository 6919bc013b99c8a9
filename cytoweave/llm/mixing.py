"""Resample a corpus to match target domain weights, given soft domain assignments.

Document i has t_i tokens, posteriors p_id and a sampling rate r_i, so the expected token count of domain d
is sum_i r_i t_i p_id. The rates minimize the squared errors against the targets, each divided by its
domain's available tokens, subject to 0 <= r_i <= max_rate. They are initialized to 1 and fitted by projected
gradient descent. Each step is one aggregation over a narrow table, which evaluates several step sizes at
once and returns only their domain totals. Only DataFrame functions are used.

A domain with too little text is upsampled as far as allowed and its shortfall is reported. Documents without
tokens get rates from their posteriors like any others. Duplicate rows are each counted, but share one rate
and one random draw.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    posexplode,
)

from cytoweave.arguments import require_integer, require_number
from cytoweave.functions.scalars import or_zero, seeded_fraction
from cytoweave.llm.documents import unique_column_name, join_document_results
from cytoweave.llm.domains import MAX_EXAMPLES, predict_domains, train_domain_classifier
from cytoweave.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_RATE = 4.0

# The fit has converged when every domain is within this fraction of the budget of its target.
TOLERANCE = 1e-3

# A step size of 1 never overshoots. Larger steps help when posteriors are soft or many rates are at a bound.
_STEP_LENGTHS = (1, 2, 5, 15, 60, 250)

# Number of steps between materializations of the rates, which keep the expression tree small.
_STEPS_PER_TABLE = 6


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates for a domain mixture.

    `rates` is the output of `predict_domains` plus a `rate` column. The arrays hold token counts, in the order
    of `domains`.
    """

    domains: tuple[str, ...]
    rates: DataFrame
    supply: np.ndarray
    targets: np.ndarray
    expected: np.ndarray

    def draw(self, seed: int = 0) -> DataFrame:
        """Add `n_copies` to the rates by stochastic rounding, so that its expected value equals `rate`."""
        return self.rates.withColumn(
            "n_copies", floor(col("rate") + seeded_fraction(seed, "key")).cast("int")
        )

    def apply(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Resample `docs` by emitting each row `n_copies` times, with its columns unchanged."""
        copies_col = unique_column_name(docs, "copies")
        copy_counts = materialize(
            self.draw(seed).where("n_copies != 1").select("key", "n_copies")
        )
        joined = join_document_results(
            docs,
            copy_counts,
            lambda result: {copies_col: coalesce(result.n_copies, lit(1))},
        )
        return joined.withColumn(
            copies_col, explode(array_repeat(lit(0), col(copies_col)))
        ).drop(copies_col)


def plan_mixture(
    docs: DataFrame,
    labels: DataFrame,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    max_examples: int = MAX_EXAMPLES,
) -> Mixture:
    """Train a classifier for the domains in `weights`, then fit sampling rates for all `docs`.

    Training uses up to `max_examples` (doc_id, domain) rows of `labels`.
    """
    _validate_mixture_arguments(weights, budget, max_rate)
    classifier = train_domain_classifier(docs, labels, list(weights), max_examples)
    return fit_rates(predict_domains(docs, classifier), weights, budget, max_rate)


def fit_rates(
    predictions: DataFrame,
    weights: Mapping[str, float],
    budget: float | None = None,
    max_rate: float = MAX_RATE,
    max_steps: int = 200,
) -> Mixture:
    """Fit a sampling rate for each (n_rows, n_tokens, posterior) row to split `budget` tokens according to `weights`.

    The default `budget` gives the highest-weighted domain exactly one epoch. If the targets are jointly
    infeasible, the fit runs until the loss stops improving and logs a warning for each missed target.
    """
    _validate_mixture_arguments(weights, budget, max_rate)
    require_integer("max_steps", max_steps, 1)
    initial_rate = min(1.0, float(max_rate))
    rates = materialize(predictions).withColumn("rate", lit(initial_rate))
    (supply,) = _estimate_domain_tokens(rates, [lit(1.0)], len(weights))
    proportions = np.array(list(weights.values())) / sum(weights.values())
    budget = (
        supply[proportions.argmax()] / proportions.max() if budget is None else budget
    )
    targets = proportions * budget
    expected = initial_rate * supply
    capped_targets = np.minimum(targets, max_rate * supply)
    scale = np.maximum(supply, 1.0)

    def loss(totals: np.ndarray) -> np.ndarray:
        return ((totals - capped_targets) ** 2 / scale).sum(axis=-1)

    for step in range(1, max_steps + 1):
        if np.abs(expected - capped_targets).max() <= TOLERANCE * budget:
            break
        residuals = ((expected - capped_targets) / scale).tolist()
        gradient = sum(
            col("posterior")[index] * residual
            for index, residual in enumerate(residuals)
        )
        trial_rates = [
            least(greatest(col("rate") - step_size * gradient, lit(0.0)), lit(max_rate))
            for step_size in _STEP_LENGTHS
        ]
        totals = _estimate_domain_tokens(rates, trial_rates, len(weights))
        best_trial = loss(totals).argmin()
        if loss(totals[best_trial]) >= (1 - TOLERANCE) * loss(expected):
            break
        rates = rates.withColumn("rate", trial_rates[best_trial])
        expected = totals[best_trial]
        if step % _STEPS_PER_TABLE == 0:
            rates = materialize(rates)

    for domain, target, total in zip(weights, targets, expected):
        if abs(total - target) > TOLERANCE * budget:
            log.warning(
                "domain %s can expect %.0f tokens, not the %.0f wanted",
                domain,
                total,
                target,
            )
    return Mixture(tuple(weights), rates, supply, targets, expected)


def _validate_mixture_arguments(
    weights: Mapping[str, float], budget: float | None, max_rate: float
) -> None:
    for domain, weight in weights.items():
        require_number(f"the weight of {domain}", weight, 0)
    if not any(weights.values()):
        raise ValueError("at least one domain needs a positive weight")
    require_number("budget", 0 if budget is None else budget, 0)
    require_number("max_rate", max_rate, 0)


def _estimate_domain_tokens(
    predictions: DataFrame, rates: Sequence[Column], n_domains: int
) -> np.ndarray:
    """Return the expected token count per domain, with one row for each expression in `rates`."""
    tokens = array(*[col("n_rows") * col("n_tokens") * rate for rate in rates])
    trials = predictions.select(
        "posterior", posexplode(tokens).alias("trial", "tokens")
    )
    sums = [
        or_zero(F.sum(col("tokens") * col("posterior")[index]))
        for index in range(n_domains)
    ]
    totals = np.zeros((len(rates), n_domains))
    for trial, *domain_totals in trials.groupBy("trial").agg(*sums).collect():
        totals[trial] = domain_totals
    return totals
