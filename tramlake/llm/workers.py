"""Helpers for running Python UDFs on whole texts in size-limited batches."""

import io
import sys
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from importlib.util import find_spec
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

import tramlake
from tramlake.session import apply_adaptive_defaults, new_scratch_path, set_defaults
from tramlake.sources.folders import Folder

# As Python objects, a text's words take about twenty times as much memory as the raw text.
BLOCK_BYTES = 1 << 20
ARROW_DEFAULTS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
ARCHIVE = "tramlake-library.zip"

# Per-worker cache of the `setup` result for the most recently run UDF.
_setup_cache: dict[uuid.UUID, tuple] = {}


def prepare_executors(spark: SparkSession) -> None:
    """Limit the Arrow batch size, and ship this library to executors if it is not installed."""
    apply_adaptive_defaults(spark)
    set_defaults(spark, ARROW_DEFAULTS)
    _distribute_library(spark)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("string"), lit("")).cast("binary")


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    setup: Callable[[], object] | None = None,
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a binary array of UTF-8 texts per argument.

    The result of `setup`, if given, is passed first and cached until the worker runs another UDF.
    """
    prepare_executors(spark)
    udf_id = uuid.uuid4()

    def process_batch(*columns: pa.Array) -> pa.Array:
        result = func(*_get_cached_setup_args(udf_id, setup), *columns)
        # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
        pa.default_memory_pool().release_unused()
        return result

    # Mark as nondeterministic so Spark does not run it once for a filter and again for the output.
    vectorised_udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return lambda *texts: vectorised_udf(*map(utf8, texts))


def make_text_udf(
    spark: SparkSession, func: Callable[..., Sequence], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from a function that takes a list of UTF-8 texts per argument."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_blocks(*columns: pa.Array) -> pa.Array:
        results = [
            pa.array(func(*block), arrow_type) for block in iter_blocks(*columns)
        ]
        return pa.concat_arrays(results)

    return make_arrow_udf(spark, process_blocks, return_type)


def iter_blocks(*columns: pa.Array) -> Iterator[list[list[bytes]]]:
    """Yield binary columns as lists, in blocks of about `BLOCK_BYTES` split on row boundaries."""
    row_sizes = sum(
        pc.binary_length(column).to_numpy().astype(np.int64) for column in columns
    )
    boundaries = np.flatnonzero(np.diff(np.cumsum(row_sizes) // BLOCK_BYTES)) + 1
    for start, end in zip([0, *boundaries], [*boundaries, len(row_sizes)]):
        yield [
            column[start:end].to_numpy(zero_copy_only=False).tolist()
            for column in columns
        ]


def code_points(text: bytes) -> np.ndarray:
    """Decode a UTF-8 text into Unicode code points, replacing invalid bytes with U+FFFD."""
    return np.frombuffer(text.decode(errors="replace").encode("utf-32-le"), np.uint32)


@cache
def character_table(map_char: Callable[[str], int], dtype: type) -> np.ndarray:
    """Build a lookup table of `map_char` for every code point, to map a text by indexing."""
    return np.fromiter(map(map_char, map(chr, range(sys.maxunicode + 1))), dtype)


def normalize_letters(text: bytes) -> np.ndarray:
    """Return a text's lower-cased code points, with non-letters replaced by spaces."""
    return character_table(_letter_or_space, np.uint32).take(code_points(text))


@cache
def _distribute_library(spark: SparkSession) -> None:
    package_dir = Path(tramlake.__file__).parent
    has_library = udf(lambda name: find_spec(name) is not None, "boolean")
    if (
        spark.range(1, numPartitions=1)
        .select(has_library(lit(package_dir.name)))
        .first()[0]
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    folder = Folder(spark, new_scratch_path(spark, "library"))
    folder.create(ARCHIVE, zip_buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(f"{folder.path}/{ARCHIVE}")


def _get_cached_setup_args(
    udf_id: uuid.UUID, setup: Callable[[], object] | None
) -> tuple:
    if udf_id not in _setup_cache:
        _setup_cache.clear()
        _setup_cache[udf_id] = (setup(),) if setup else ()
    return _setup_cache[udf_id]


def _letter_or_space(character: str) -> int:
    return ord(character.lower()[0] if character.isalpha() else " ")
