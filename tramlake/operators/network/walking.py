"""Pairs of stops within walking distance of each other."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, floor, sqrt

from tramlake.functions.geo import arc_length, to_ecef
from tramlake.plans.joins import salted_join, flag_existing_keys
from tramlake.sources.tables import Tables

WALKING_DISTANCE_M = 400.0
AXES = ("x", "y", "z")
STOP_PAIR_COLUMNS = ("from_stop_id", "from_stop_vt", "to_stop_id", "to_stop_vt")


def walking_transfer_candidates(
    tables: Tables, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Return all ordered stop pairs within `radius_m`, flagging existing transfers as `listed`.

    The spatial join uses a 3D grid over ECEF coordinates, with cells twice as wide as the radius. A
    stop's neighbors span at most two cells per axis, so it is compared only with the stops in those
    eight cells, even at the poles or the antimeridian.
    """
    stops = tables["stops"].withColumns(to_ecef(col("latitude"), col("longitude")))
    cell_size = 2 * radius_m
    cell_keys = [f"cell_{axis}" for axis in AXES]
    to_stops = stops.selectExpr(
        "stop_id AS to_stop_id",
        "vehicle_type_id AS to_stop_vt",
        *[f"{axis} AS to_{axis}" for axis in AXES],
        *[
            f"floor({axis} / {cell_size}D) AS {key}"
            for axis, key in zip(AXES, cell_keys)
        ],
    )
    from_stops = stops.selectExpr(
        "stop_id AS from_stop_id", "vehicle_type_id AS from_stop_vt", *AXES
    )
    for axis, key in zip(AXES, cell_keys):
        lower_cell = floor((col(axis) - radius_m) / cell_size)
        from_stops = from_stops.withColumn(
            key, explode(array(lower_cell, lower_cell + 1))
        )

    chord = sqrt(expr(" + ".join(f"pow({axis} - to_{axis}, 2)" for axis in AXES)))
    pairs = (
        salted_join(to_stops, from_stops, cell_keys)
        .filter("from_stop_id != to_stop_id OR from_stop_vt != to_stop_vt")
        .select(*STOP_PAIR_COLUMNS, arc_length(chord).alias("distance_m"))
        .filter(col("distance_m") <= radius_m)
    )
    transfers = (
        tables.filled("transfers", "to_stop_id", "to_stop_vt")
        .toDF(*STOP_PAIR_COLUMNS)
        .distinct()
    )
    return flag_existing_keys(pairs, listed=transfers)
