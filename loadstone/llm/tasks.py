"""Helpers for running this package's NumPy and Arrow functions inside Spark tasks."""

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from loadstone.functions.columns import ColumnOrName
from loadstone.functions.text import text_or_empty
from loadstone.llm.arrays import sizes_to_offsets
from loadstone.session import get_shared_dir
from loadstone.sources.folders import Folder

SLICE_BYTES = 2 * 2**20
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-sources.zip"
_UPLOAD_LOCK = threading.Lock()

# Workers are reused and each allocator retains its peak memory, so have Arrow share the system
# allocator with NumPy on executors.
if TaskContext.get():
    pa.set_memory_pool(pa.system_memory_pool())


def prepare_workers(spark: SparkSession) -> None:
    """Make the library importable on executors, and limit the Arrow batch size.

    Spark's default of 10,000 rows is too large for documents. An existing byte limit is preserved.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, 2 * SLICE_BYTES)
    sc = spark.sparkContext
    with _UPLOAD_LOCK:
        if _PACKAGE_DIR.is_dir() and not any(
            path.endswith(_ARCHIVE_NAME) for path in sc.listFiles
        ):
            folder = Folder(spark, get_shared_dir(spark))
            folder.touch(_ARCHIVE_NAME, _zip_package())
            sc.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")


def map_texts(
    text: ColumnOrName, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to whole texts as an Arrow UDF, a few megabytes at a time.

    ``func`` receives only valid UTF-8, with nulls replaced by empty strings. ``return_type`` is a
    DDL type string.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def map_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk).cast(arrow_type) for chunk in _iter_slices(texts)]
        )

    return map_slices(make_valid_utf8(text_or_empty(text)))


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for source in _PACKAGE_DIR.rglob("*.py"):
            archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
    return buffer.getvalue()


def _iter_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about ``SLICE_BYTES`` to limit memory use, without splitting any text."""
    slice_idx = sizes_to_offsets(pc.binary_length(texts).to_numpy())[:-1] // SLICE_BYTES
    boundaries = [0, *(np.flatnonzero(np.diff(slice_idx)) + 1), len(texts)]
    return (texts[start:end] for start, end in itertools.pairwise(boundaries))
