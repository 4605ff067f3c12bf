"""PageRank of stops, weighted by ticketed journeys.

Start one random walk at each stop and run it until its first teleport. The expected `visits` satisfy
visits = 1 + transitions * visits, and the scores are the visits normalized to sum to 1. This
formulation needs no special handling of dangling nodes and no global sum per iteration.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from tramlake.functions.statuses import is_counted_ticket
from tramlake.operators.network.components import at_known_stops, get_distinct_stop_ids
from tramlake.plans.joins import lookup, union_all
from tramlake.plans.lineage import checkpoint_iteration, materialize
from tramlake.sources.tables import Tables

DAMPING = 0.85
TOLERANCE = 0.001
STEPS_PER_CYCLE = 6

log = logging.getLogger(__name__)


def stop_importance(tables: Tables, tolerance: float = TOLERANCE) -> DataFrame:
    """Return the outbound and inbound journey counts and the PageRank score for each stop ID.

    Each score is guaranteed to be within the relative `tolerance` of its exact value.
    """
    journeys = materialize(
        tables["ticket"]
        .filter(is_counted_ticket())
        .filter("start_stop_id != end_stop_id")
        .groupBy(
            col("start_stop_id").alias("stop_id"),
            col("end_stop_id").alias("to_stop_id"),
        )
        .agg(count("*").alias("journeys"))
        .transform(at_known_stops, tables, "stop_id", "to_stop_id")
    )
    endpoints = journeys.selectExpr(
        "stack(2, stop_id, journeys, 0L, to_stop_id, 0L, journeys)"
    )
    traffic = materialize(
        get_distinct_stop_ids(tables)
        .selectExpr("stop_id", "0L AS leaving", "0L AS arriving")
        .union(endpoints)
        .groupBy("stop_id")
        .agg(
            F.sum("leaving").alias("journeys_out"),
            F.sum("arriving").alias("journeys_in"),
        )
    )
    # Each stop gets a self-loop with a null `share` to carry its previous iterates forward.
    transitions = journeys.join(traffic, "stop_id").selectExpr(
        "stop_id", "to_stop_id", f"{DAMPING}D * journeys / journeys_out AS share"
    )
    transitions = materialize(
        union_all([transitions, traffic.selectExpr("stop_id", "stop_id AS to_stop_id")])
    )
    initial_sql = f"if(journeys_out > 0, 1 / (1 - {DAMPING}D), 1) AS visits"
    visits, total = _iterate_until_converged(
        transitions, traffic.selectExpr("stop_id", initial_sql), tolerance
    )
    return traffic.join(visits, "stop_id").select(
        *traffic.columns, (col("visits") / lit(total)).alias("score")
    )


def _iterate_until_converged(
    transitions: DataFrame, visits: DataFrame, tolerance: float
) -> tuple[DataFrame, float | None]:
    """Iterate until the visits converge within `tolerance`, and return them with their sum.

    If an iteration's residuals lie between `low` and `high`, each stop's visits lie between
    1 - high and 1 - low times their exact value. Each cycle continues from the last iterate or the
    extrapolated one, whichever has the smaller L1 residual, so it retains the convergence guarantee
    of plain power iteration.
    """
    iterates = visits
    while True:
        iterates = checkpoint_iteration(
            iterates, _run_power_iterations(transitions, visits)
        )
        candidates = [
            np.eye(STEPS_PER_CYCLE)[-1],
            _compute_extrapolation_weights(iterates),
        ]
        candidate_stats = iterates.selectExpr(
            *map(_convergence_stats_sql, candidates)
        ).first()
        weights, stats = min(
            zip(candidates, candidate_stats), key=lambda pair: pair[1].change or 0
        )
        visits = iterates.selectExpr(
            "stop_id", f"{_weighted_sum_sql(weights, 'visits')} AS visits"
        )
        log.info("a step now changes visits by %.2g to %.2g", stats.low, stats.high)
        if 1 - stats.low < (1 + tolerance) * (1 - stats.high):
            return visits, stats.total


def _run_power_iterations(transitions: DataFrame, visits: DataFrame) -> DataFrame:
    """Run one cycle and return each stop's iterates (`visits_n`) and residuals (`change_n`)."""
    steps = range(1, STEPS_PER_CYCLE + 1)
    state = visits.toDF("stop_id", "visits_0")
    for step in steps:
        history_exprs = [
            f"max(if(share IS NULL, visits_{n}, NULL)) AS visits_{n}"
            for n in range(step)
        ]
        update_expr = (
            f"1 + coalesce(sum(share * visits_{step - 1}), 0) AS visits_{step}"
        )
        state = (
            lookup(transitions, state, ["stop_id"], "inner")
            .groupBy(col("to_stop_id").alias("stop_id"))
            .agg(*map(expr, [*history_exprs, update_expr]))
        )
    return state.selectExpr(
        "*", *[f"visits_{n} - visits_{n - 1} AS change_{n}" for n in steps]
    )


def _compute_extrapolation_weights(iterates: DataFrame) -> np.ndarray:
    """Compute weights that sum to 1 and minimize the norm of the combined residual.

    This is reduced rank extrapolation. It cuts the iteration count to about a third, and only the
    Gram matrix of the residuals, a few dozen values, is collected to the driver.
    """
    steps = range(1, STEPS_PER_CYCLE + 1)
    dot_products = [
        f"coalesce(sum(change_{m} * change_{n}), 0)" for m in steps for n in steps
    ]
    [gram_entries] = iterates.selectExpr(f"array({', '.join(dot_products)})").first()
    gram = np.reshape(gram_entries, (STEPS_PER_CYCLE, STEPS_PER_CYCLE))
    norms = np.sqrt(gram.diagonal())
    if not norms.all():
        return np.eye(STEPS_PER_CYCLE)[-1]
    correlations = gram / np.outer(norms, norms) + 1e-12 * np.eye(STEPS_PER_CYCLE)
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return weights / weights.sum()


def _weighted_sum_sql(weights: np.ndarray, prefix: str) -> str:
    return " + ".join(
        f"{weight:.17e} * {prefix}_{n}" for n, weight in enumerate(weights, 1)
    )


def _convergence_stats_sql(weights: np.ndarray) -> str:
    residual_sql = _weighted_sum_sql(weights, "change")
    return f"""struct(
        least(min({residual_sql}), 0D) AS low,
        greatest(max({residual_sql}), 0D) AS high,
        sum(abs({residual_sql})) AS change,
        sum({_weighted_sum_sql(weights, "visits")}) AS total)"""
