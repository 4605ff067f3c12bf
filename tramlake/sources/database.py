"""Read the fully normalised tables of the operational database.

The database has a separate table for each code type, role and child entity. This module maps them
to an extract's tables and nested lists. Unused columns, such as password hashes, are dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when, xxhash64

from tramlake.model.schema import LISTS, column_types
from tramlake.plans.joins import union_all
from tramlake.sources.folders import Folder
from tramlake.sources.formats import READ_OPTIONS
from tramlake.sources.tables import SchemaMismatchError, Tables, detect_file_formats

STAFF_TABLES = ("driver", "conductor", "discount_officer")
TIME_OF_DAY_COLUMNS = ("start_time", "end_time", "arrival_time", "departure_time")

# Mappings for the `code_list` and `person` columns that are missing from some source tables.
CODE_COLUMN_DEFAULTS = dict.fromkeys(
    [
        "code_name",
        "price",
        "percentage",
        "valid_from",
        "valid_to",
        "start_time",
        "end_time",
    ],
    "NULL",
)
VALIDITY_COLUMN_MAPPING = {"valid_from": "valid_from", "valid_to": "valid_to"}
STAFF_COLUMN_MAPPING = {
    "date_of_birth": "NULL",
    "registration_date": "hire_date",
    "passenger_type": "NULL",
}
NULL_LICENSE_MAPPING = {"license_number": "NULL"}


def _build_code_mapping(kind: str, **columns: str) -> dict[str, str]:
    return (
        CODE_COLUMN_DEFAULTS | {"code_id": f"{kind}_id", "kind": f"'{kind}'"} | columns
    )


def _build_person_mapping(role: str, **columns: str) -> dict[str, str]:
    return {"person_id": f"{role}_id", "person_role": f"'{role.upper()}'"} | columns


# Target table or list -> source table -> SQL expressions for renamed or derived columns.
SOURCE_MAPPINGS = {
    "code_list": {
        "agency": _build_code_mapping("agency", code_name="agency_name"),
        "zone": _build_code_mapping("zone", code_name="zone_name"),
        "vehicle_type": _build_code_mapping("vehicle_type", code_name="type_name"),
        "ticket_type": _build_code_mapping(
            "ticket_type", code_name="name", price="base_price"
        ),
        "discount": _build_code_mapping(
            "discount",
            code_name="discount_name",
            percentage="discount_percentage",
            **VALIDITY_COLUMN_MAPPING,
        ),
        "fare_rule": _build_code_mapping(
            "fare_rule", price="price", **VALIDITY_COLUMN_MAPPING
        ),
        "shift": _build_code_mapping(
            "shift",
            code_name="shift_name",
            start_time="start_time",
            end_time="end_time",
        ),
    },
    "person": {
        "passenger": _build_person_mapping(
            "passenger", status="NULL", **NULL_LICENSE_MAPPING
        ),
        "driver": _build_person_mapping("driver", **STAFF_COLUMN_MAPPING),
        "conductor": _build_person_mapping(
            "conductor", **STAFF_COLUMN_MAPPING, **NULL_LICENSE_MAPPING
        ),
        "discount_officer": _build_person_mapping(
            "officer", **STAFF_COLUMN_MAPPING, **NULL_LICENSE_MAPPING
        ),
    },
    **{
        name: {name: {}}
        for name in ("stops", "route", "vehicle", "trip", "stop_time", "ticket")
    },
    **{name: {name: {}} for name in ("delay_log", "capacity_log", "vehicle_log")},
    "transfers": {
        "transfer": {"stop_id": "from_stop_id", "vehicle_type_id": "from_stop_vt"}
    },
    "shape_points": {"shape_point": {"route_id": "NULL"}},
    "fuel_logs": {"fuel_log": {}},
    "passes": {"subscription_pass": {"person_id": "passenger_id"}},
    "discounts": {"passenger_discount": {"person_id": "passenger_id"}},
    "complaints": {"complaint": {"person_id": "passenger_id"}},
    "notifications": {"notification": {"person_id": "passenger_id"}},
    "schedules": {
        f"{role}_schedule": {
            "person_id": f"{role}_id",
            "schedule_id": f"{role}_schedule_id",
        }
        for role in ("driver", "conductor")
    },
    "payments": {"payment": {}},
}


def read_database_tables(read_table: Callable[[str], DataFrame]) -> Tables:
    """Build all extract tables except the request log from the database tables.

    `read_table` may use JDBC, a catalog or files, and may return any column as a string.
    """
    return Tables.of(
        **{
            target: union_all(
                _read_mapped_table(read_table, source, target) for source in sources
            )
            for target, sources in SOURCE_MAPPINGS.items()
        }
    )


def make_export_reader(
    spark: SparkSession, input_dir: str
) -> Callable[[str], DataFrame]:
    """Return a reader for database tables exported to `input_dir` as `<table>.<format>`."""
    folder = Folder(spark, input_dir)
    formats = detect_file_formats(folder)

    def read_table(table: str) -> DataFrame:
        file_format = formats.get(table, "parquet")
        path = f"{folder.path}/{table}.{file_format}"
        return spark.read.load(path, file_format, **READ_OPTIONS[file_format])

    return read_table


def _read_mapped_table(
    read_table: Callable[[str], DataFrame], source: str, target: str
) -> DataFrame:
    df = _convert_to_extract_units(read_table(source))
    if source in STAFF_TABLES:
        df = df.join(_convert_to_extract_units(read_table("employee")), "employee_id")
    mapping = SOURCE_MAPPINGS[target][source]
    types = {
        c: sql_type for c, sql_type in column_types(target).items() if c not in LISTS
    }
    if missing_cols := [
        column for column in types if column not in (*mapping, *df.columns)
    ]:
        raise SchemaMismatchError(f"{source} lacks {', '.join(missing_cols)}")
    return df.selectExpr(
        *[f"cast({mapping.get(c, c)} AS {types[c]}) AS {c}" for c in types]
    )


def _convert_to_extract_units(df: DataFrame) -> DataFrame:
    """Lowercase column names, hash non-numeric zone IDs and convert times of day to seconds."""
    df = df.toDF(*[column.lower() for column in df.columns])
    if "zone_id" in df.columns:
        string_id = col("zone_id").cast("string")
        numeric_id = col("zone_id").try_cast("long")
        is_numeric = numeric_id.cast("string").eqNullSafe(string_id)
        df = df.withColumn(
            "zone_id", when(is_numeric, numeric_id).otherwise(xxhash64(string_id))
        )
    for column in set(TIME_OF_DAY_COLUMNS) & set(df.columns):
        hours, minutes, seconds = (
            regexp_extract(
                col(column).cast("string"), r"(\d+):(\d+):(\d+)", group
            ).cast("int")
            for group in (1, 2, 3)
        )
        df = df.withColumn(column, (hours * 60 + minutes) * 60 + seconds)
    return df
