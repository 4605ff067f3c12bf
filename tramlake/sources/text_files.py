"""Load CSV and JSON Lines files against a declared schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from tramlake.functions import checks
from tramlake.functions.labels import first_match
from tramlake.model.schema import TABLES, column_types, to_ddl
from tramlake.sources.formats import READ_OPTIONS
from tramlake.sources.loading import LOADED

RAW_RECORD_COLUMN = "raw_record"


def read_text(
    spark: SparkSession, paths: list[str], table_name: str, file_format: str
) -> DataFrame:
    """Read all records with the table's declared schema and add an `outcome` column.

    Records that fail to parse are UNREADABLE and keep their original text in `raw_record`. Records
    with a null key or required value are MISSING. All others are LOADED.
    """
    table = TABLES[table_name]
    schema_ddl = to_ddl(column_types(table_name) | {RAW_RECORD_COLUMN: "string"})
    permissive_options = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": RAW_RECORD_COLUMN,
    }
    records = spark.read.load(
        paths, file_format, schema_ddl, **READ_OPTIONS[file_format] | permissive_options
    )
    rejection_conditions = {
        "UNREADABLE": isnotnull(RAW_RECORD_COLUMN),
        "MISSING": checks.any_of(
            isnull(column) for column in (*table.key, *table.required)
        ),
    }
    return records.withColumn("outcome", first_match(rejection_conditions, LOADED))
