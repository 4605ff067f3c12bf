"""Jobs that export the map layers as JSON Lines or return their components as DataFrames.

Each export is written as a table in the store at `output_dir`, replaces the previous export only
once complete, and is read back from its files as the result. If `warehouse_dir` is given, demand
and service metrics are read from its snapshots instead of being computed from the source tables.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline

from tramlake.operators.maps import release, shapes, stops
from tramlake.sources.snapshots import export_json
from tramlake.sources.store import Store
from tramlake.sources.tables import open_tables


def publish_map_from_warehouse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the stop markers, stop charts and route lines as one release and return its index.

    All three are built from the same warehouse version. If `warehouse_dir` is not given, the two
    required snapshots are first written to the `warehouse` subdirectory of the output directory.
    """
    tables = open_tables(spark, input_dir)
    store = Store(spark, output_dir)
    warehouse = Store(spark, warehouse_dir or f"{store.folder.path}/warehouse")
    if not warehouse_dir:
        release.publish_map_snapshots(tables, warehouse)
    release.publish_map(tables, warehouse, store)
    return release.build_release_index(store)


def export_stop_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    page_rows: int = stops.PAGE_SIZE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export the stop markers with their demand status, partitioned by `page`."""
    tables = open_tables(spark, input_dir)
    demand = stops.get_demand_cells(
        tables, _open_warehouse(spark, warehouse_dir), stops.MARKER_DIMENSIONS
    )
    markers = stops.stop_layer(demand, tables, page_rows)
    return export_json("stop_layer", markers, output_dir, partition_by="page")


def export_stop_demand_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export per-stop charts of demand cube cell counts, including subtotal cells."""
    documents = _load_stop_charts(spark, input_dir, warehouse_dir)
    return export_json("stop_demand_documents", documents.drop("status"), output_dir)


def export_stop_boarding_profiles(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export each stop's actual boardings by hour and month, with its most frequent status."""
    documents = _load_stop_charts(spark, input_dir, warehouse_dir, corrected=True)
    return export_json("stop_boarding_profiles", documents, output_dir)


def export_route_layer(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Export each shape as a polyline with its route, occupancy, delay and recommendation."""
    fact = Store(spark, warehouse_dir).read("fact_transport") if warehouse_dir else None
    route_lines = shapes.route_layer(open_tables(spark, input_dir), fact)
    return export_json("route_layer", route_lines, output_dir)


def sample_map_shapes(
    spark: SparkSession,
    input_dir: str,
    size: int = shapes.SAMPLE_SIZE,
    seed: int = shapes.SAMPLE_SEED,
) -> DataFrame:
    """Return a deterministic sample of complete shapes for the map overview."""
    return shapes.sample_shapes(open_tables(spark, input_dir), size, seed)


def stop_hourly_profile(
    spark: SparkSession,
    input_dir: str,
    corrected: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return 24 hourly demand cell counts (boardings if `corrected`) per stop, by day type."""
    charts = _load_stop_charts(
        spark, input_dir, warehouse_dir, corrected, ["hour_of_day", "day_type"]
    )
    return charts.select("stop_id", inline("hourly"))


def stop_monthly_profile(
    spark: SparkSession,
    input_dir: str,
    corrected: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Return demand cell counts (boardings if `corrected`) per stop and month of service."""
    charts = _load_stop_charts(spark, input_dir, warehouse_dir, corrected, ["month"])
    return charts.select("stop_id", inline("monthly"))


def stop_status_breakdown(
    spark: SparkSession,
    input_dir: str,
    corrected: bool = False,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count each stop's demand cells by status."""
    charts = _load_stop_charts(spark, input_dir, warehouse_dir, corrected)
    return charts.select("stop_id", inline("status_breakdown"))


def shape_polylines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect each shape's points into a polyline, ordered by sequence."""
    return shapes.build_polylines(shapes.shape_points(open_tables(spark, input_dir)))


def shape_route_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the route and trip count for each shape, including unused shapes."""
    tables = open_tables(spark, input_dir)
    return shapes.with_shape_usage(
        shapes.shape_points(tables).select("shape_id").distinct(), tables
    )


def _open_warehouse(spark: SparkSession, warehouse_dir: str | None) -> Store | None:
    return Store(spark, warehouse_dir) if warehouse_dir else None


def _load_stop_charts(
    spark: SparkSession,
    input_dir: str,
    warehouse_dir: str | None,
    corrected: bool = False,
    chart_dims: Sequence[str] = (),
) -> DataFrame:
    tables = open_tables(spark, input_dir)
    return stops.build_stop_charts(
        tables, corrected, chart_dims, _open_warehouse(spark, warehouse_dir)
    )
