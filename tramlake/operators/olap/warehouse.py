"""Building the whole analytics layer as one set of stored snapshots."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tramlake.operators.olap import rollups
from tramlake.operators.olap.demand import stop_demand
from tramlake.operators.olap.fact import dim_time, fact_transport
from tramlake.operators.olap.ride_shift import ride_shift_detection
from tramlake.plans.concurrent import run_concurrently
from tramlake.sources.store import Draft
from tramlake.sources.tables import Tables

INPUTS = (
    "trip",
    "route",
    "vehicle",
    "ticket",
    "delay_log",
    "capacity_log",
    "stops",
    "stop_time",
)

# The mark that says which way of counting a warehouse follows.
CORRECTED = "corrected"

# The column whose sum is reported for each snapshot, to compare one build with another.
CONTROL_COLUMNS = {
    "dim_time": "hour_of_day",
    "fact_transport": "passengers",
    "transport_cube": "total_trips",
    "schedule_mismatch": "chronic_delay_trips",
    "overcrowding_analysis": "overcrowded_trips",
    "stop_demand": "total_trips_through",
    "ride_shift_detection": "actual_passengers",
    "optimization_recommendations": "hour_of_day",
}


def write_snapshots(
    tables: Tables, draft: Draft, corrected: bool = False
) -> dict[str, bool]:
    """Write the eight snapshots, each from the stored ones it rests on; return marks to publish.

    A run that follows a stopped one on the same files keeps the snapshots which that one finished.
    """
    spark = tables.spark
    inputs = tables.fingerprint(*INPUTS)
    build_id = f"{inputs}-corrected" if corrected else inputs

    def snapshot(
        operator: Callable[..., DataFrame], *arguments
    ) -> Callable[[], DataFrame]:
        return lambda: draft.resume(
            operator.__name__, build_id, lambda: operator(*arguments)
        )

    def recommendations(fact: DataFrame) -> None:
        crowding, mismatch = run_concurrently(
            spark,
            [
                snapshot(rollups.overcrowding_analysis, fact),
                snapshot(rollups.schedule_mismatch, fact),
            ],
        )
        snapshot(rollups.optimization_recommendations, crowding, mismatch)()

    def fact_and_summaries() -> None:
        fact = snapshot(fact_transport, tables, corrected)()
        run_concurrently(
            spark,
            [snapshot(rollups.transport_cube, fact), lambda: recommendations(fact)],
        )

    run_concurrently(
        spark,
        [
            fact_and_summaries,
            snapshot(dim_time, spark),
            snapshot(stop_demand, tables, corrected),
            snapshot(ride_shift_detection, tables, corrected),
        ],
    )
    return {CORRECTED: corrected}
