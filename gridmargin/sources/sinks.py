"""Maintained tables that only ever grow by whole batches.

Every batch writes its rows to a folder of its own, named by where it comes
from and its number.  Nothing that was committed is read, changed or deleted,
so a stop at any moment loses nothing, a repeated batch replaces only its own
folder, and a batch costs the same however large the table is.

Readers combine all folders with the table's rule (keep one copy, keep the
latest version, keep the lowest ratio).  The rule must give the same result
for batches in any order and applied any number of times.

The schema of every batch is stored beside the table.  Columns may come, go
and widen from batch to batch: each batch is read with its own schema and
aligned with the others by column name, and no data file is opened to plan.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Reducer = Callable[[DataFrame], DataFrame]


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a streaming query keeps over restarts, from its checkpoint folder."""
    return json.loads(spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first().value)["id"]


# Folder of the stored schemas; Spark's readers skip names that start with an underscore.
SCHEMAS = "_schemas"


# Rows of input for one file of a batch, at least.
FILE_ROWS = 500_000


def add_batch(rows: DataFrame, path: str, source: str | None = None, number: int = 0) -> None:
    """Write a batch's rows to its folder of the table at ``path``, then its schema.

    A batch without a ``source`` is a new one each time.  Rows are written
    where they are, without a shuffle: one file for each partition of ``rows``.
    A batch counts once its schema is stored.
    """
    folder = f"source={source or uuid.uuid4().hex}/batch={number}"
    rows.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")
    stored = json.dumps({"folder": folder, "schema": rows.schema.json()})
    (rows.sparkSession.range(0, 1, 1, 1).select(F.lit(stored)).write.mode("overwrite")
     .text(f"{path.rstrip('/')}/{SCHEMAS}/{folder}"))


def read_batches(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Rows of all batches, aligned by column name; none, with ``schema``, when nothing was written yet.

    A column that a batch lacks is NULL in its rows.  A number that is whole in
    one batch and a double in another is a double.
    """
    root = path.rstrip("/")
    stored = read_or_empty(spark, f"{root}/{SCHEMAS}", T.StructType().add("value", "string"), "text",
                           recursiveFileLookup="true")
    folders: dict[str, list[str]] = {}
    for row in stored.collect():  # one row per batch
        batch = json.loads(row.value)
        folders.setdefault(batch["schema"], []).append(f"{root}/{batch['folder']}")
    if not folders:
        return spark.createDataFrame([], schema)
    parts = [spark.read.schema(T.StructType.fromJson(json.loads(own))).parquet(*sorted(folders[own]))
             for own in sorted(folders)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, kind: str = "parquet",
                  **options: str) -> DataFrame:
    """The table at ``path``, without rows when nothing was written there yet."""
    try:
        return spark.read.format(kind).schema(schema).options(**options).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def compact(spark: SparkSession, path: str, new_path: str, schema: T.StructType, reduce: Reducer) -> None:
    """Write the combined rows of the table at ``path`` as one batch of a new table.

    The old table stays as it is; readers and streams move to the new one
    when this returns.
    """
    rows = read_batches(spark, path, schema)
    add_batch(reduce(rows).coalesce(1 + rows.count() // FILE_ROWS), new_path, "compacted")
