"""Validate every file of a table against its declared schema."""

from functools import partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StructType

from tramlake.plans.concurrent import run_concurrently
from tramlake.sources.formats import TEXT_FORMATS
from tramlake.sources.store import SOURCE_FILE_COLUMN, TableLocation
from tramlake.sources.tables import SchemaMismatchError


def check_schema(spark: SparkSession, name: str, location: TableLocation) -> None:
    """Raise SchemaMismatchError if any file lacks a declared column or has the wrong type for it.

    Reading with a declared schema alone would silently fill a missing column with nulls. Instead,
    the executors merge all file schemas to detect type mismatches, and find files with an all-null
    column. Only those can be missing a column, so they are checked individually. Text files have no
    schema to check; a wrong header or malformed value fails at read time.
    """
    if location.file_format in TEXT_FORMATS:
        return
    df = location.read(spark, with_file=True)
    if not (files := df.inputFiles()):
        return
    declared_df = df.drop(SOURCE_FILE_COLUMN)

    def validate_files(paths: list[str]) -> None:
        paths = [unquote(path) for path in paths]
        try:
            actual_types = dict(
                spark.read.load(paths, location.file_format, mergeSchema=True).dtypes
            )
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
            raise SchemaMismatchError(
                f"the files of {name} differ in the type of a column"
            ) from error
        mismatches = [
            f"{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
            for column, expected_type in declared_df.dtypes
            if actual_types.get(column) != expected_type
            and f"/{column}=" not in paths[0]
        ]
        if mismatches:
            raise SchemaMismatchError(f"{name} at {paths[0]}: {'; '.join(mismatches)}")

    validate_files(files)
    candidate_files = _find_files_with_null_column(df, declared_df.schema).collect()
    run_concurrently(
        spark, [partial(validate_files, [path]) for (path,) in candidate_files]
    )


def _find_files_with_null_column(df: DataFrame, schema: StructType) -> DataFrame:
    """Return the files in which a column, or a field of a nested list, is entirely null."""
    not_null_conditions = [f"{column.name} IS NOT NULL" for column in schema] + [
        f"coalesce(exists({column.name}, entry -> entry.{field} IS NOT NULL), false)"
        for column in schema
        if isinstance(column.dataType, ArrayType)
        for field in column.dataType.elementType.names
    ]
    is_complete = expr(
        " AND ".join(f"any({condition})" for condition in not_null_conditions)
    )
    return (
        df.groupBy(SOURCE_FILE_COLUMN)
        .agg(is_complete.alias("complete"))
        .filter("NOT complete")
        .select(SOURCE_FILE_COLUMN)
    )
