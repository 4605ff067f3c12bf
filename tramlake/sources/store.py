"""Versioned table storage with atomic multi-table publishing.

Spark writes one directory at a time, and overwriting a directory deletes it before the new data
exists. Jobs therefore write every table to a new directory, and commit by adding one small JSON
manifest that records each table's current location:

    <store>/_versions/00000007.json
    <store>/<table>/<random name>/part-*.parquet

Readers use the latest version, so they see all of a job's tables or none of them. Nothing is
ever overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tramlake.plans.joins import union_all
from tramlake.session import new_scratch_path
from tramlake.sources.folders import Folder
from tramlake.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from tramlake.sources.layout import TABLE_LAYOUTS, clustered

VERSIONS_DIR = "_versions"
SLICE_COLUMN = "slice"
SOURCE_FILE_COLUMN = "source_file"
PARTITION_DIR_PATTERN = re.compile(r"/[^/]+=[^/]*$")

# The prefix of append directories, and how many of them in one table or slice trigger compaction.
APPEND_PREFIX = "added-"
MAX_ADDITIONS = 50

SlicesByPath = Mapping[str, str | None]

log = logging.getLogger(__name__)

# Per session: the store path behind its SQL views, and a callback to run when that store publishes.
active_streams: dict[SparkSession, tuple[str, Callable[[], object]]] = {}


@dataclass(frozen=True)
class TableLocation:
    """A table's schema as DDL, and its directory or file paths with the slice label of each.

    It is `partitioned` if any path is or contains a `column=value` directory, and `clustered` if it
    is sorted by its lookup keys. Spark cannot split a CSV file that is `multi_line`.
    """

    columns: str
    folders: SlicesByPath
    file_format: str = "parquet"
    partitioned: bool = False
    clustered: bool = False
    multi_line: bool = True

    @property
    def options(self) -> dict[str, str]:
        """The Spark reader options for the table's files."""
        return READ_OPTIONS[self.file_format] | (
            {} if self.multi_line else {"multiLine": "false"}
        )

    def read(
        self,
        spark: SparkSession,
        slices: Collection[str] | None = None,
        with_file: bool = False,
    ) -> DataFrame:
        """Read the table or the given slices, adding `SOURCE_FILE_COLUMN` if `with_file` is set."""
        paths = [
            path
            for path, label in self.folders.items()
            if slices is None or label in slices
        ]
        source_file = col("_metadata.file_path") if paths else lit("")

        def read_paths(input_paths: list[str], **options: str) -> DataFrame:
            df = spark.read.load(
                input_paths, self.file_format, self.columns, **self.options, **options
            )
            return df.withColumn(SOURCE_FILE_COLUMN, source_file) if with_file else df

        if not (self.partitioned and paths):
            return read_paths(paths)
        # Spark discovers partitions under one root at a time, and puts the partition column last.
        paths_by_root: dict[str, list[str]] = {}
        for path in paths:
            paths_by_root.setdefault(PARTITION_DIR_PATTERN.sub("", path), []).append(
                path
            )
        df = union_all(
            (
                read_paths(input_paths)
                if input_paths == [root]
                else read_paths(input_paths, basePath=root)
            )
            for root, input_paths in paths_by_root.items()
        )
        return df.select(
            *StructType.fromDDL(self.columns).names, *[SOURCE_FILE_COLUMN] * with_file
        )

    def split(
        self, spark: SparkSession, files: Collection[str]
    ) -> tuple[TableLocation, TableLocation]:
        """Split into the date partitions or files matching these source files, and the rest."""
        path_prefixes = set()
        for file in files:
            segments = unquote(file).replace(":///", ":/", 1).split("/")
            path_prefixes.update(
                "/".join(segments[:depth]) for depth in range(1, len(segments) + 1)
            )
        candidate_paths, partitioned = [], self.partitioned
        for path in self.folders:
            is_partition_dir = self.partitioned and PARTITION_DIR_PATTERN.search(path)
            child_names = (
                Folder(spark, path).names()
                if path in path_prefixes and not is_partition_dir
                else []
            )
            child_paths = [
                f"{path}/{name}" for name in child_names if name[0] not in "_."
            ]
            candidate_paths += (
                child_paths if path_prefixes.intersection(child_paths) else [path]
            )
            partitioned |= any(map(PARTITION_DIR_PATTERN.search, child_paths))
        if files and not path_prefixes.intersection(candidate_paths):
            raise ValueError(f"{min(files)} is not in {', '.join(self.folders)}")
        matched_paths = {
            path: None for path in candidate_paths if path in path_prefixes
        }
        unmatched_paths = {
            path: None for path in candidate_paths if path not in path_prefixes
        }
        location = replace(self, partitioned=partitioned)
        return replace(location, folders=matched_paths), replace(
            location, folders=unmatched_paths
        )


class Store:
    """The published tables in a directory, as of when the store was opened or last published to.

    Without a path, a new store is created in the cluster's shared directory. `marks` holds job
    metadata that is committed together with the tables, such as the last batch applied.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, path or new_scratch_path(spark, "output"))
        self.version = 0
        self.locations: dict[str, TableLocation] = {}
        self.marks: dict[str, Any] = {}
        if latest_manifest_file := self.folder.last_match(
            f"{VERSIONS_DIR}/[0-9]*.json"
        ):
            manifest = self.folder.read_json(f"{VERSIONS_DIR}/{latest_manifest_file}")
            self.version = manifest["version"]
            self.marks = manifest["marks"]
            self.locations = {
                name: TableLocation(**entry)
                for name, entry in manifest["tables"].items()
            }

    def __contains__(self, name: str) -> bool:
        return name in self.locations

    def read(self, name: str, slices: Collection[str] | None = None) -> DataFrame:
        """Read a published table, optionally limited to the given slices."""
        if name not in self:
            raise KeyError(f"{self.folder.path} has no table {name!r}")
        return self.locations[name].read(self.spark, slices)

    def slices(self, name: str) -> set[str]:
        """Return the slice labels of a sliced table."""
        return set(self.locations[name].folders.values())

    def superseded(self) -> list[str]:
        """Return the table data directories that the current version does not reference.

        They are safe to delete when no job is writing here, and no reader or downstream store
        needs an older version.
        """
        written_paths = [
            f"{self.folder.path}/{name}/{entry}"
            for name in self.locations
            for entry in self.folder.names(name)
        ]
        referenced_paths = [
            path for location in self.locations.values() for path in location.folders
        ]
        return [
            path
            for path in written_paths
            if not any(ref.startswith(path) for ref in referenced_paths)
        ]

    def written_here(self) -> dict[str, TableLocation]:
        """Return the locations of tables written by this store, limited to paths inside it."""
        store_prefix = f"{self.folder.path}/"
        owned_locations = {}
        for name, location in self.locations.items():
            owned_paths = {
                path: label
                for path, label in location.folders.items()
                if path.startswith(store_prefix)
            }
            if owned_paths or not location.folders:
                owned_locations[name] = replace(location, folders=owned_paths)
        return owned_locations

    def draft(self, base: Mapping[str, TableLocation] | None = None) -> Draft:
        """Start the next version. Tables never written here reference `base` without copying."""
        owned_locations = {name: self.locations[name] for name in self.written_here()}
        return Draft(self, {**self.locations, **(base or {}), **owned_locations})


class Draft:
    """The next version of a store, not visible to readers until published.

    Different tables may be written from different threads.
    """

    def __init__(self, store: Store, locations: dict[str, TableLocation]):
        self._store = store
        self._version = store.version + 1
        self._initial = dict(locations)
        self.locations = locations

    def read(self, name: str) -> DataFrame:
        """Read a table, including all changes staged in this draft."""
        return self.locations[name].read(self._store.spark)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace the table's contents with `df`, and read back the written rows."""
        path = self._write(name, df, partition_by, file_format)
        self.locations[name] = TableLocation(
            _get_schema_ddl(df), {path: None}, file_format, bool(partition_by)
        )
        return self.read(name)

    def cluster(self, name: str, df: DataFrame) -> DataFrame:
        """Like `replace`, but cluster the table by its lookup keys on this and later writes."""
        layout = TABLE_LAYOUTS[name]
        written_df = self.replace(name, clustered(df, layout), layout.partition_column)
        self.locations[name] = replace(self.locations[name], clustered=True)
        return written_df

    def refill(self, name: str, df: DataFrame) -> DataFrame:
        """Like `replace`, but preserve clustering if the table is clustered."""
        return (self.cluster if self._is_clustered(name) else self.replace)(name, df)

    def rewrite(
        self,
        name: str,
        files: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the given Parquet files, or their date partitions, using `transform`."""
        affected, unaffected = self.locations[name].split(self._store.spark, files)
        self.refill(name, transform(affected.read(self._store.spark)))
        folders = {**unaffected.folders, **self.locations[name].folders}
        self.locations[name] = replace(unaffected, folders=folders)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to a table without rewriting it, and read back the appended rows."""
        if self._is_clustered(name):
            df = clustered(df, TABLE_LAYOUTS[name])
        added = TableLocation(
            _get_schema_ddl(df), {self._write(name, df, prefix=APPEND_PREFIX): None}
        )
        self._extend(name, added)
        return added.read(self._store.spark)

    def write_slices(
        self, name: str, df: DataFrame, label: Column, replacing: Collection[str] = ()
    ) -> None:
        """Append rows partitioned into slices by `label`, dropping old slices in `replacing`."""
        labelled_df = df.withColumn(SLICE_COLUMN, label).hint("rebalance", SLICE_COLUMN)
        path = self._write(name, labelled_df, SLICE_COLUMN, prefix=APPEND_PREFIX)
        folders = {
            f"{path}/{entry}": unquote(entry.removeprefix(f"{SLICE_COLUMN}="))
            for entry in Folder(self._store.spark, path).names()
            if entry.startswith(f"{SLICE_COLUMN}=")
        }
        self._extend(name, TableLocation(_get_schema_ddl(df), folders), replacing)

    def sort_out(
        self, df: DataFrame, valid_outcome: str, kept: str, set_aside: str
    ) -> DataFrame:
        """Split rows by `outcome` to replace two tables in one pass, and read back all the rows.

        The `kept` table receives rows matching `valid_outcome`, without the `outcome` column. The
        `set_aside` table quarantines the remaining rows, with that column.
        """
        flagged_df = df.withColumn("passed", col("outcome") == valid_outcome)
        folder = Folder(
            self._store.spark, self._write(kept, flagged_df, ["passed", "outcome"])
        )
        for name, table_df, subfolder in (
            (kept, df.drop("outcome"), f"passed=true/outcome={valid_outcome}"),
            (set_aside, df, "passed=false"),
        ):
            folders = (
                {f"{folder.path}/{subfolder}": None} if folder.exists(subfolder) else {}
            )
            self.locations[name] = TableLocation(_get_schema_ddl(table_df), folders)
        valid_df = self.read(kept).withColumn("outcome", lit(valid_outcome))
        return valid_df.unionByName(self.read(set_aside))

    def resume(
        self, name: str, input_fingerprint: str, build: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like `replace`, but reuse a table completed by an interrupted run on the same inputs."""
        checkpoint_path = f"_drafts/{self._version:08d}-{input_fingerprint}/{name}.json"
        folder = self._store.folder
        if not folder.exists(checkpoint_path):
            self.replace(name, build())
            folder.create_json(checkpoint_path, asdict(self.locations[name]))
        saved_location = TableLocation(**folder.read_json(checkpoint_path))
        if not all(
            Folder(self._store.spark, path).exists() for path in saved_location.folders
        ):
            return self.replace(name, build())
        self.locations[name] = saved_location
        return self.read(name)

    def publish(self, marks: Mapping[str, Any] | None = None) -> None:
        """Publish all staged writes atomically. Fails if another job published first."""
        store = self._store
        marks = {**store.marks, **(marks or {})}
        tables = {name: asdict(location) for name, location in self.locations.items()}
        store.folder.create_json(
            f"{VERSIONS_DIR}/{self._version:08d}.json",
            {"version": self._version, "marks": marks, "tables": tables},
        )
        changed_tables = [
            name
            for name, loc in self.locations.items()
            if self._initial.get(name) != loc
        ]
        log.info(
            "published version %d of %s with %s",
            self._version,
            store.folder.path,
            changed_tables,
        )
        store.version, store.marks, store.locations = (
            self._version,
            marks,
            dict(self.locations),
        )
        for path, refresh in list(active_streams.values()):
            if path == store.folder.path:
                refresh()

    def _is_clustered(self, name: str) -> bool:
        return name in self.locations and self.locations[name].clustered

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | list[str] | None = None,
        file_format: str = "parquet",
        prefix: str = "",
    ) -> str:
        path = f"{self._store.folder.path}/{name}/{prefix}{uuid.uuid4().hex}"
        df.write.save(
            path, file_format, partitionBy=partition_by, **WRITE_OPTIONS[file_format]
        )
        return path

    def _extend(
        self, name: str, added: TableLocation, dropped_slices: Collection[str] = ()
    ) -> None:
        current_location = self.locations.get(name, replace(added, folders={}))
        retained_paths = {
            path: label
            for path, label in current_location.folders.items()
            if label not in dropped_slices
        }
        folders = self._merge_additions(
            name, added.columns, {**retained_paths, **added.folders}
        )
        self.locations[name] = replace(
            current_location, columns=added.columns, folders=folders
        )

    def _merge_additions(
        self, name: str, columns: str, folders: SlicesByPath
    ) -> SlicesByPath:
        """Compact append directories so that frequent appends do not accumulate small files."""
        prefix = f"{self._store.folder.path}/{name}/{APPEND_PREFIX}"
        append_paths = {
            path: label for path, label in folders.items() if path.startswith(prefix)
        }
        for slice_label, count in Counter(append_paths.values()).items():
            if count >= MAX_ADDITIONS:
                df = TableLocation(columns, append_paths).read(
                    self._store.spark, [slice_label]
                )
                retained_paths = {
                    p: label
                    for p, label in folders.items()
                    if p not in append_paths or label != slice_label
                }
                folders = retained_paths | {
                    self._write(name, df.hint("rebalance")): slice_label
                }
        return folders


def _get_schema_ddl(df: DataFrame) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in df.schema
    )
