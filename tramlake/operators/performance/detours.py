"""Measure how far GPS positions deviate from their trip's shape.

Comparing every position with every segment would require a Cartesian product per shape. Instead,
segments are indexed in a bounding box hierarchy: one box per 16 consecutive segments, one parent
per 16 boxes, and so on. Joins traverse the hierarchy top-down, pruning boxes farther from the
position than the nearest shape point found so far. The result is exact.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    min_by,
    sqrt,
    struct,
)

from tramlake.functions.geo import METRES_PER_DEGREE
from tramlake.operators.maps.shapes import shape_points
from tramlake.plans.lineage import materialize
from tramlake.plans.ordering import partition_groups
from tramlake.sources.tables import Tables

OFF_ROUTE_THRESHOLD_M = 150
FAN_OUT = 16
SEGMENT_COLUMNS = ("lat", "lon", "run_lat", "run_lon")
BBOX_COLUMNS = ("node", "south", "north", "west", "east", "lat", "lon")


def gps_route_deviation(
    tables: Tables, off_route_m: float = OFF_ROUTE_THRESHOLD_M
) -> DataFrame:
    """Count total and off-route positions per trip with a shape, with mean and maximum deviation.

    Duplicate rows count once. Positions at (0, 0) indicate no GPS fix and are excluded.
    """
    positions_df = (
        tables["vehicle_log"]
        .filter("latitude != 0 OR longitude != 0")
        .join(tables.filled("trip", "shape_id"), "trip_id")
        .selectExpr(
            "vehicle_log_id",
            "trip_id",
            "shape_id",
            "cast(latitude AS double) AS y",
            "cast(longitude AS double) AS x",
        )
    )
    return (
        compute_distances_to_shapes(positions_df, shape_points(tables))
        .groupBy("trip_id", "shape_id")
        .agg(
            count("*").alias("positions"),
            count_if(col("distance_m") > off_route_m).alias("off_route_positions"),
            avg("distance_m").alias("avg_distance_m"),
            F.max("distance_m").alias("max_distance_m"),
        )
    )


def compute_distances_to_shapes(
    positions_df: DataFrame, points_df: DataFrame
) -> DataFrame:
    """Return each distinct position with `distance_m`, the shortest distance to its shape.

    Positions need `shape_id`, longitude `x` and latitude `y`. Distances use a local equirectangular
    projection, scaling longitude by the cosine of the position's latitude. They stay in squared
    degrees until the final conversion to metres.
    """
    candidates_df = positions_df.selectExpr(
        "*", "cos(radians(y)) AS squeeze", "0L AS node", "double('inf') AS within"
    )
    for level_df in reversed(_build_bbox_levels(_build_segments(points_df))):
        candidates_df = _descend_bbox_level(candidates_df, level_df)
    squared_distance = expr(
        _squared_distance_sql("east + along * run_east", "north + along * run_north")
    )
    return (
        candidates_df.selectExpr("*", "inline(box.parts)")
        .selectExpr(
            *positions_df.columns,
            "(lon - x) * squeeze AS east",
            "lat - y AS north",
            "run_lon * squeeze AS run_east",
            "run_lat AS run_north",
        )
        .selectExpr(
            "*",
            """least(1D, greatest(0D, try_divide(
                -(east * run_east + north * run_north),
                run_east * run_east + run_north * run_north))) AS along""",
        )
        .groupBy(*positions_df.columns)
        .agg(F.min(squared_distance).alias("gap"))
        .select(
            *positions_df.columns, (sqrt("gap") * METRES_PER_DEGREE).alias("distance_m")
        )
    )


def _build_segments(points_df: DataFrame) -> DataFrame:
    """Add each point's index (`node`), offset to the previous point and segment bounding box."""
    shape_groups = partition_groups(
        points_df.distinct(), ["shape_id"], sized_as=points_df
    )
    return (
        shape_groups.order_by("sequence", "lat", "lon")
        .look_back(sums={"node": lit(1)}, lasts={"previous": struct("lat", "lon")})
        .rows.selectExpr(
            "*",
            "coalesce(previous.lat - lat, 0D) AS run_lat",
            "coalesce(previous.lon - lon, 0D) AS run_lon",
            "least(lat, previous.lat) AS south",
            "greatest(lat, previous.lat) AS north",
            "least(lon, previous.lon) AS west",
            "greatest(lon, previous.lon) AS east",
        )
    )


def _build_bbox_levels(segments_df: DataFrame) -> list[DataFrame]:
    """Build the bounding box hierarchy as one DataFrame per level, from the bottom to the root.

    Shapes already reduced to one box are excluded from higher levels, so those levels stay small
    when only a few shapes are long.
    """
    levels = [
        materialize(
            _build_parent_bboxes(
                _build_parent_bboxes(segments_df, *SEGMENT_COLUMNS),
                *BBOX_COLUMNS,
                "parts",
            )
        )
    ]
    while not levels[-1].filter("node > 0").isEmpty():
        levels.append(
            materialize(
                _build_parent_bboxes(levels[-1], *BBOX_COLUMNS).filter(
                    "node > 0 OR size(parts) > 1"
                )
            )
        )
    return levels


def _build_parent_bboxes(bboxes_df: DataFrame, *child_cols: str) -> DataFrame:
    """Group consecutive boxes into parents, each with a representative point and child `parts`."""
    # The 0.25 offset prevents ties, so that both coordinates come from the same point.
    centre_offset = F.abs(col("node") % FAN_OUT - (FAN_OUT / 2 - 0.25))
    return bboxes_df.groupBy("shape_id", expr(f"node div {FAN_OUT} AS node")).agg(
        *[F.min(side).alias(side) for side in ("south", "west")],
        *[F.max(side).alias(side) for side in ("north", "east")],
        *[min_by(axis, centre_offset).alias(axis) for axis in ("lat", "lon")],
        collect_list(struct(*child_cols)).alias("parts"),
    )


def _descend_bbox_level(candidates_df: DataFrame, level_df: DataFrame) -> DataFrame:
    """Expand candidates to their child boxes, pruning any farther than the nearest known point."""
    point_distance_exprs = [
        _squared_distance_sql(
            f"(get(parts, {i}).lon - x) * squeeze", f"get(parts, {i}).lat - y"
        )
        for i in range(FAN_OUT)
    ]
    bbox_distance_expr = _squared_distance_sql(
        "greatest(box.west - x, x - box.east, 0D) * squeeze",
        "greatest(box.south - y, y - box.north, 0D)",
    )
    return (
        candidates_df.join(
            level_df.select("shape_id", "node", "parts"), ["shape_id", "node"], "left"
        )
        .withColumn("within", expr(f"least(within, {', '.join(point_distance_exprs)})"))
        .withColumn("box", explode_outer("parts"))
        .filter(f"box IS NULL OR {bbox_distance_expr} <= within")
        .withColumn("node", coalesce("box.node", "node"))
        .drop("parts")
    )


def _squared_distance_sql(dx: str, dy: str) -> str:
    return f"({dx}) * ({dx}) + ({dy}) * ({dy})"
