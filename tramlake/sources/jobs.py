"""Jobs that load, export and cluster the tables in a directory."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tramlake.model.schema import LISTS, TABLES
from tramlake.plans.concurrent import run_concurrently
from tramlake.plans.joins import get_max_group_size, union_all
from tramlake.sources import database, loading
from tramlake.sources.carry_over import INPUT_STATES_KEY, get_input_states
from tramlake.sources.formats import FILE_FORMATS, TEXT_FORMATS
from tramlake.sources.layout import TABLE_LAYOUTS
from tramlake.sources.loading import LOADED
from tramlake.sources.revision import Revision
from tramlake.sources.schema_check import check_schema
from tramlake.sources.store import TableLocation, Store
from tramlake.sources.tables import Tables, locate_tables, open_tables
from tramlake.sources.text_files import RAW_RECORD_COLUMN, read_text


def load_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    file_format: str = "parquet",
    normalised: bool = False,
) -> DataFrame:
    """Write every table and nested list as a flat, typed table, and return their row counts.

    Both the input and `file_format` may be Parquet, ORC, CSV or JSON lines, so the job can convert
    text exports to Parquet or export data to systems that do not support arrays. With
    `normalised`, the input is an export of the operational database's tables instead of an extract.
    Nothing is published if a file does not match its declared schema.
    """
    if file_format not in FILE_FORMATS:
        raise ValueError(f"file_format must be one of {', '.join(FILE_FORMATS)}")
    if normalised:
        tables = database.read_database_tables(
            database.make_export_reader(spark, input_dir)
        )
    else:
        tables = Tables(
            spark, _locate_and_validate(spark, input_dir, (*TABLES, *LISTS))
        )
    draft = Store(spark, output_dir).draft()

    def load_table(name: str) -> DataFrame:
        written_df = draft.replace(
            name, tables[name].drop(*LISTS), file_format=file_format
        )
        return written_df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")

    table_names = database.SOURCE_MAPPINGS if normalised else (*TABLES, *LISTS)
    count_dfs = run_concurrently(
        spark, [partial(load_table, name) for name in table_names]
    )
    if normalised and get_max_group_size(draft.read("person"), "person_id") > 1:
        raise ValueError(
            "passengers, drivers, conductors and officers must not share an id"
        )
    draft.publish()
    return union_all(count_dfs)


def load_service_extract(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load trips and their stop times, tickets and logs, and return row counts by outcome.

    Valid rows are published unchanged under their table's name. Invalid rows go, with their
    outcome, to `<table>_quarantine`. Nothing is published if a file fails schema validation.
    """
    locations = _locate_and_validate(
        spark, input_dir, ("trip", *loading.CHILD_TABLES, *loading.PARENT_TABLES)
    )
    tables = Tables(spark, locations)
    marks = {INPUT_STATES_KEY: get_input_states(spark, locations)}
    draft = Store(spark, output_dir).draft(base=locations)

    def write_with_quarantine(name: str, validated_df: DataFrame) -> DataFrame:
        written_df = draft.sort_out(
            validated_df, LOADED, kept=name, set_aside=f"{name}_quarantine"
        )
        return written_df.select("trip_id", lit(name).alias("table_name"), "outcome")

    trips_df = write_with_quarantine("trip", loading.validate_trips(tables))
    child_dfs = run_concurrently(
        spark,
        [
            partial(
                write_with_quarantine,
                n,
                loading.validate_child_rows(tables, n, trips_df),
            )
            for n in loading.CHILD_TABLES
        ],
    )
    draft.publish(marks)
    outcomes_df = union_all([trips_df, *child_dfs])
    return outcomes_df.groupBy("table_name", "outcome").agg(
        count("*").alias("row_count")
    )


def load_text_extracts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    table: str = "delay_log",
) -> DataFrame:
    """Export a flat table as CSV and as JSON lines, load both back, and return the loaded rows.

    For each format, publishes the exported files as `<table>_<format>`, the parsed rows as
    `..._loaded` and any records that do not match the schema as `..._quarantine`.
    """
    source_df = open_tables(spark, input_dir)[table]
    draft = Store(spark, output_dir).draft()

    def export_and_reload(file_format: str) -> DataFrame:
        name = f"{table}_{file_format}"
        draft.replace(name, source_df, file_format=file_format)
        parsed_df = read_text(
            spark, list(draft.locations[name].folders), table, file_format
        )
        written_df = draft.sort_out(
            parsed_df, LOADED, f"{name}_loaded", f"{name}_quarantine"
        )
        loaded_df = written_df.filter(col("outcome") == LOADED).drop(
            RAW_RECORD_COLUMN, "outcome"
        )
        return loaded_df.select(lit(file_format).alias("file_format"), "*")

    loaded_dfs = run_concurrently(
        spark, [partial(export_and_reload, file_format) for file_format in TEXT_FORMATS]
    )
    draft.publish()
    return union_all(loaded_dfs)


def write_clustered_tables(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the large tables by their lookup keys, and return key statistics for each.

    Later writes to the output directory preserve the clustering.
    """
    revision = Revision(spark, input_dir, output_dir)

    def cluster_table(name: str) -> DataFrame:
        clustered_df = revision.draft.cluster(name, revision.tables[name])
        key_counts_df = clustered_df.groupBy(
            col(TABLE_LAYOUTS[name].order[0]).alias("key")
        ).count()
        return key_counts_df.selectExpr(
            f"'{name}' AS table_name",
            "coalesce(sum(count), 0) AS row_count",
            "count(key) AS distinct_keys",
            "min(key) AS min_key",
            "max(key) AS max_key",
        )

    summary_dfs = run_concurrently(
        spark, [partial(cluster_table, name) for name in TABLE_LAYOUTS]
    )
    revision.publish()
    return union_all(summary_dfs)


def _locate_and_validate(
    spark: SparkSession, input_dir: str, table_names: Iterable[str]
) -> dict[str, TableLocation]:
    """Validate the named tables' schemas and return all table locations in the directory."""
    locations = locate_tables(spark, input_dir)
    existing_names = [name for name in table_names if name in locations]
    run_concurrently(
        spark,
        [
            partial(check_schema, spark, name, locations[name])
            for name in existing_names
        ],
    )
    return locations
