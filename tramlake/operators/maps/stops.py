"""Stop markers and per-stop demand charts for the map."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    map_from_entries,
    sort_array,
    when,
)

from tramlake.operators.olap.demand import CUBE, DIMENSIONS, stop_demand
from tramlake.operators.olap.warehouse import CORRECTED
from tramlake.plans.ordering import number_rows
from tramlake.sources.store import Store
from tramlake.sources.tables import Tables

PAGE_SIZE = 2000
MARKER_DIMENSIONS = ("stop_id", "month", "hour_of_day", "day_type")


def stop_layer(
    demand: DataFrame, tables: Tables, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Build paginated markers, one per stop and distinct demand status.

    Only cells with a non-null month, hour and day type are used. A stop with no demand gets a
    single marker with status OK.
    """
    statuses = (
        demand.dropna(subset=MARKER_DIMENSIONS)
        .select("stop_id", "demand_status")
        .distinct()
    )
    markers = (
        tables["stops"]
        .join(statuses, "stop_id", "left")
        .selectExpr(
            "stop_id",
            "vehicle_type_id",
            "coalesce(demand_status, 'OK') AS status",
            "stop_name",
            "cast(latitude AS double) AS lat",
            "cast(longitude AS double) AS lon",
        )
    )
    numbered = number_rows(
        markers, ["stop_id", "vehicle_type_id", "status"], "page", start=0
    )
    return numbered.withColumn("page", expr(f"cast(page div {page_size} + 1 AS int)"))


def get_demand_cells(
    tables: Tables,
    warehouse: Store | None,
    required_dims: Sequence[str],
    corrected: bool = False,
) -> DataFrame:
    """Return the demand cube cells whose grouping set includes all of `required_dims`.

    Cells are read from `warehouse` if given, and otherwise computed from the source tables.
    """
    if warehouse is None:
        return stop_demand(tables, corrected, required_dims)
    if warehouse.marks.get(CORRECTED, False) != corrected:
        raise ValueError(
            f"{warehouse.folder.path} must be built with corrected={corrected}"
        )
    return warehouse.read("stop_demand").filter(
        f"grouping_id & {CUBE.bits(*required_dims)} = 0"
    )


def build_stop_charts(
    tables: Tables,
    corrected: bool = False,
    chart_dims: Sequence[str] = (),
    warehouse: Store | None = None,
) -> DataFrame:
    """Build stop profiles that count all demand cube cells, or sum boardings if `corrected`.

    If only one chart is needed, pass its dimensions as `chart_dims` to skip the subtotals that
    roll them up.
    """
    required_dims = DIMENSIONS if corrected else ["stop_id", *chart_dims]
    cells = get_demand_cells(tables, warehouse, required_dims, corrected)
    return build_stop_profiles(
        cells, tables, col("total_boardings") if corrected else lit(1)
    )


def build_stop_profiles(
    demand: DataFrame, tables: Tables, measure: Column
) -> DataFrame:
    """Build one document per stop ID with `measure` summed by hour and month, and status counts.

    `hourly` always has 24 entries, `monthly` has only the months present, and `status_breakdown`
    counts rows. `status` is the most frequent status, with ties broken alphabetically.

    Each demand row contributes to one bin per chart. Bins are aggregated before `collect_list`, so
    each stop collects at most 63 entries: 48 hourly, 12 monthly and 3 for statuses.
    """
    bins = (
        demand.withColumn("measure", measure.cast("long"))
        .selectExpr(
            "stop_id",
            """stack(3,
                day_type, if(hour_of_day BETWEEN 0 AND 23, hour_of_day, NULL), NULL, measure,
                'month', month, NULL, measure,
                'status', 0, demand_status, 1L) AS (chart, slot, status, height)""",
        )
        .filter("stop_id IS NOT NULL AND slot IS NOT NULL")
        .groupBy("stop_id", "chart", "slot", "status")
        .agg(F.sum("height").alias("count"))
    )

    def collect_bins(chart_name: str, label_sql: str) -> Column:
        entry = when(col("chart") == chart_name, expr(f"struct({label_sql}, count)"))
        return sort_array(collect_list(entry))

    charts = (
        bins.unionByName(tables["stops"].select("stop_id"), allowMissingColumns=True)
        .groupBy("stop_id")
        .agg(
            map_from_entries(collect_bins("WORKDAY", "slot")).alias("weekday"),
            map_from_entries(collect_bins("WEEKEND", "slot")).alias("weekend"),
            collect_bins("month", "slot AS month").alias("monthly"),
            collect_bins("status", "status").alias("status_breakdown"),
        )
    )
    top_status_sql = "array_min(transform(status_breakdown, b -> struct(-b.count, b.status AS status)))"
    return charts.selectExpr(
        "stop_id",
        f"coalesce({top_status_sql}.status, 'OK') AS status",
        """transform(sequence(0, 23), h -> struct(
            h AS hour, coalesce(weekday[h], 0) AS weekday, coalesce(weekend[h], 0) AS weekend
        )) AS hourly""",
        "monthly",
        "status_breakdown",
    )
