"""Access to the transit operator's tables as DataFrames, read with their declared schemas."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tramlake.model import schema
from tramlake.model.references import ENTITIES
from tramlake.model.schema import (
    LISTS,
    REQUEST_ARGUMENTS,
    TABLES,
    get_source_table,
    get_table_key,
)
from tramlake.session import apply_adaptive_defaults
from tramlake.sources.folders import Folder
from tramlake.sources.formats import FILE_FORMATS
from tramlake.sources.store import SOURCE_FILE_COLUMN, TableLocation, Store

# Spark config key listing the CSV tables whose values contain no line breaks.
SINGLE_LINE_TABLES_KEY = "spark.tramlake.singleLineTables"


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a file or has a different type."""


class Tables:
    """Lazily loaded DataFrames keyed by table name, used as the input to every operator.

    A list such as `passes` is read like any table, with one row per entry plus the parent key. It
    is exploded from the parent table until a job modifies it. After that it is a separate table,
    because re-nesting would collect an unbounded number of entries into each parent row.
    """

    def __init__(
        self,
        spark: SparkSession,
        locations: Mapping[str, TableLocation],
        frames: Mapping[str, DataFrame] | None = None,
    ):
        apply_adaptive_defaults(spark)
        self.spark = spark
        self._locations = dict(locations)
        self._frames = dict(frames or {})

    @classmethod
    def of(cls, **frames: DataFrame) -> Tables:
        """Create an instance from DataFrames of any source, such as a catalog or JDBC."""
        return cls(next(iter(frames.values())).sparkSession, {}, frames)

    def replace(self, **frames: DataFrame) -> Tables:
        """Return a copy with the given tables replaced."""
        locations = {
            name: location
            for name, location in self._locations.items()
            if name not in frames
        }
        return Tables(self.spark, locations, self._frames | frames)

    def is_nested(self, name: str) -> bool:
        """Return whether `name` is a list that is still nested in its parent table."""
        return (
            name in LISTS and name not in self._locations and name not in self._frames
        )

    def __getitem__(self, name: str) -> DataFrame:
        if self.is_nested(name):
            return self.entries(name)
        if name not in self._frames:
            self._frames[name] = self._locations[name].read(self.spark)
        df = self._frames[name]
        for child in schema.get_child_lists(name):
            if not self.is_nested(child):
                df = df.withColumn(child, lit(None).cast(schema.list_type(child)))
        return df

    def fingerprint(self, *names: str) -> str:
        """Return a short hash that changes when any of the named stored tables is rewritten."""
        return fingerprint(self.spark, [self._locations[name] for name in names])

    def with_files(self, name: str) -> DataFrame:
        """Read a stored table with `SOURCE_FILE_COLUMN` added, which is empty for nested lists."""
        if self.is_nested(name):
            return self[name].withColumn(SOURCE_FILE_COLUMN, lit(""))
        return self._locations[name].read(self.spark, with_file=True)

    def owners(self, name: str, *fields: str) -> DataFrame:
        """Read a nested list's parent table, pruning the list's entries to the given fields."""
        return self.narrowed(get_source_table(name), {name: fields} if fields else {})

    def narrowed(
        self, parent_table: str, fields_by_list: Mapping[str, Sequence[str]]
    ) -> DataFrame:
        """Read a table, pruning each given nested list to the specified fields.

        Spark reads every field of a list that is exploded or passed to a function. Narrowing the
        list's type in the read schema avoids scanning the other fields.
        """
        if not fields_by_list or parent_table not in self._locations:
            return self[parent_table]
        list_types = {
            name: schema.list_type(name, *fields)
            for name, fields in fields_by_list.items()
        }
        schema_ddl = schema.to_ddl(schema.column_types(parent_table) | list_types)
        return replace(self._locations[parent_table], columns=schema_ddl).read(
            self.spark
        )

    def entries(
        self, name: str, *fields: str, of_owner: Sequence[str] = ()
    ) -> DataFrame:
        """Return list entries with the parent's key and `of_owner` columns, plus `fields` (default all)."""
        key = get_table_key(name)
        if not self.is_nested(name):
            parents = self[get_source_table(name)].select(*key, *of_owner)
            entries = self[name].select(*key, *fields) if fields else self[name]
            return entries.join(parents, list(key))
        return (
            self.owners(name, *fields)
            .selectExpr(*key, *of_owner, f"explode({name}) AS entry")
            .filter("entry IS NOT NULL")
            .selectExpr(*key, *of_owner, *[f"entry.{field}" for field in fields or "*"])
        )

    def fields(self, name: str, *columns: str) -> DataFrame:
        """Select the key and the given columns from a table or list."""
        key = get_table_key(name)
        non_key_columns = [
            column for column in dict.fromkeys(columns) if column not in key
        ]
        if self.is_nested(name) and non_key_columns:
            return self.entries(name, *non_key_columns)
        return self[name].selectExpr(*key, *non_key_columns)

    def filled(self, name: str, *columns: str) -> DataFrame:
        """Select the key and `columns`, dropping rows or entries with a null in any of `columns`."""
        not_null_condition = " AND ".join(f"{column} IS NOT NULL" for column in columns)
        return self.fields(name, *columns).filter(not_null_condition)

    def keys(self, entity: str) -> DataFrame:
        """Return the distinct keys that a foreign key to this entity may reference."""
        entity_spec = ENTITIES[entity]
        if entity_spec.table in LISTS:
            return (
                self.filled(entity_spec.table, *entity_spec.key)
                .select(*entity_spec.key)
                .distinct()
            )
        keys = (
            self[entity_spec.table].filter(entity_spec.where).select(*entity_spec.key)
        )
        return keys.distinct() if schema.allows_duplicates(entity_spec.table) else keys

    def people(self, role: str) -> DataFrame:
        """Return the persons with a role, renaming `person_id` to match it (e.g. `driver_id`)."""
        persons = self["person"].filter(col("person_role") == role)
        return persons.withColumnRenamed("person_id", f"{role.lower()}_id")

    def codes(self, kind: str, **columns: str) -> DataFrame:
        """Return codes of one kind with their id (e.g. `zone_id`) and `alias=source` columns."""
        aliased_columns = [f"{source} AS {alias}" for alias, source in columns.items()]
        codes = self["code_list"].filter(col("kind") == kind)
        return codes.selectExpr(f"code_id AS {kind}_id", *aliased_columns)

    def requests(self, request_type: str) -> DataFrame:
        """Return the distinct logged requests of one type with their arguments."""
        requests = self["request_log"].filter(col("request_type") == request_type)
        arguments = REQUEST_ARGUMENTS[request_type].split()
        return requests.selectExpr("request_id", *arguments).distinct()


def detect_file_formats(folder: Folder) -> dict[str, str]:
    """Map table names to file formats for the folder's `<table>.<format>` entries."""
    name_parts = (entry.rpartition(".") for entry in folder.names())
    return {name: suffix for name, _, suffix in name_parts if suffix in FILE_FORMATS}


def locate_extract_tables(folder: Folder) -> dict[str, TableLocation]:
    """Locate an extract's tables, stored as files or folders named `<table>.<format>`.

    A list may be stored separately, with the parent key in every row. CSV requires this.
    """
    formats = detect_file_formats(folder)
    flat_lists = [
        name
        for name in LISTS
        if name in formats or formats.get(get_source_table(name)) == "csv"
    ]
    single_line_tables = (
        folder.spark.conf.get(SINGLE_LINE_TABLES_KEY, "").replace(",", " ").split()
    )

    def build_location(name: str, schema_ddl: str) -> TableLocation:
        file_format = formats.get(name, "parquet")
        path = f"{folder.path}/{name}.{file_format}"
        return TableLocation(
            schema_ddl,
            {path: None},
            file_format,
            multi_line=name not in single_line_tables,
        )

    def build_schema_ddl(name: str) -> str:
        return schema.to_ddl(
            {
                c: dtype
                for c, dtype in schema.column_types(name).items()
                if c not in flat_lists
            }
        )

    schemas = {
        name: build_schema_ddl(name) for name in (*TABLES, *flat_lists)
    } | schema.FEEDS
    return {
        name: build_location(name, schema_ddl) for name, schema_ddl in schemas.items()
    }


def locate_tables(spark: SparkSession, input_dir: str) -> dict[str, TableLocation]:
    """Locate a folder's tables, preferring published tables and falling back to the extract layout."""
    store = Store(spark, input_dir)
    return locate_extract_tables(store.folder) | store.locations


def open_tables(spark: SparkSession, input_dir: str) -> Tables:
    """Open the tables in an extract or in an earlier job's output folder."""
    return Tables(spark, locate_tables(spark, input_dir))


def fingerprint(spark: SparkSession, locations: Iterable[TableLocation]) -> str:
    """Return a short hash that changes when any of the given tables is rewritten."""
    stamps = [
        Folder(spark, path).stamp()
        for location in locations
        for path in location.folders
    ]
    return hashlib.sha256("\n".join(stamps).encode()).hexdigest()[:16]
