"""Publish all map datasets as a single release built from warehouse snapshots."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline_outer, lit

from tramlake.operators.maps import shapes, stops
from tramlake.operators.olap.demand import stop_demand
from tramlake.operators.olap.fact import fact_transport
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import union_all
from tramlake.sources.store import Store
from tramlake.sources.tables import Tables


def publish_map_snapshots(tables: Tables, warehouse: Store) -> None:
    """Publish the two snapshots the map requires, for use when no full warehouse is available."""
    draft = warehouse.draft()
    snapshots = {
        "stop_demand": stop_demand(tables),
        "fact_transport": fact_transport(tables),
    }
    run_concurrently(
        tables.spark,
        [partial(draft.replace, *snapshot) for snapshot in snapshots.items()],
    )
    draft.publish()


def publish_map(tables: Tables, warehouse: Store, store: Store) -> None:
    """Publish the three datasets together. Only stop, route and trip source data is read."""
    draft = store.draft()
    write_json = partial(draft.replace, file_format="json")
    cells = stops.get_demand_cells(tables, warehouse, stops.MARKER_DIMENSIONS)
    charts = stops.build_stop_charts(tables, warehouse=warehouse).drop("status")
    route_lines = shapes.route_layer(tables, warehouse.read("fact_transport"))
    run_concurrently(
        tables.spark,
        [
            lambda: write_json("stop_layer", stops.stop_layer(cells, tables), "page"),
            lambda: write_json("stop_demand_documents", charts),
            lambda: write_json("route_layer", route_lines),
        ],
    )
    draft.publish(
        {"warehouse": warehouse.folder.path, "warehouse_version": warehouse.version}
    )


def build_release_index(store: Store) -> DataFrame:
    """Summarize the published files as an amount per dataset, item (stop or shape) and label."""
    status_counts = store.read("stop_demand_documents").select(
        "stop_id", inline_outer("status_breakdown")
    )
    summaries = {
        "export_stop_layer": store.read("stop_layer")
        .groupBy("stop_id", "status")
        .count(),
        "export_stop_demand_documents": status_counts.fillna(
            {"status": "NONE", "count": 0}
        ),
        "export_route_layer": store.read("route_layer").select(
            "shape_id", "recommendation", "trip_count"
        ),
    }
    return union_all(
        df.select(lit(dataset), "*").toDF("dataset", "item_id", "label", "amount")
        for dataset, df in summaries.items()
    )
