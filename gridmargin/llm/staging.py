"""Small shared steps: work tables in the shared folder, and bytes of Arrow text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridmargin.session import fresh_table_path

# Drops the shuffle files of a finished job, which are of no use once its table is written.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Rows sent to a Python worker at once: few enough for whole texts.
BATCH_ROWS_CONF = "spark.sql.execution.arrow.maxRecordsPerBatch"
BATCH_ROWS = "1000"
# Bytes sent at once, but for longer rows: a worker keeps several times the memory of its largest batch.
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1m"


def small_batches(spark: SparkSession) -> None:
    """Send Python workers few whole texts at once, also for results that are computed later.

    A DataFrame takes the setting of the moment it is computed, so it stays on
    for the session.  A smaller number of rows is left as it is, and so is any
    limit in bytes that the session has already.
    """
    if not 0 < int(spark.conf.get(BATCH_ROWS_CONF)) <= int(BATCH_ROWS):
        spark.conf.set(BATCH_ROWS_CONF, BATCH_ROWS)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new table in the shared work folder and read it back.

    This cuts the lineage: later steps survive a lost executor without
    repeating what led here.  The table keeps the schema of ``df``, so an
    empty one can be read too.
    """
    spark = df.sparkSession
    path = fresh_table_path(spark, name)
    settings = {SHUFFLE_CLEANUP_CONF: "true", BATCH_ROWS_CONF: BATCH_ROWS, BATCH_BYTES_CONF: BATCH_BYTES}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df.write.parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.schema(df.schema).parquet(path)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column, one after the other, and its n + 1 offsets; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    if len(offsets) == 0:
        return flat[:0], np.zeros(1, np.int64)
    return flat[offsets[0]:offsets[-1]], offsets - offsets[0]
