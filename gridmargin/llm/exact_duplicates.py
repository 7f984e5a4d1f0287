"""Exact de-duplication with keyed state that never expires.

Rows arrive as a stream of fingerprints: digest, stable identifier and content
locator.  The state is a table on shared disk with, for every digest ever
seen, the row that stays and the number of copies.  Each micro-batch adds a
folder with the digests it holds; readers combine all folders.  Updates are
commutative, so each task combines its own rows before they are shuffled and
a very frequent text costs no more than a rare one.

A digest that occurs again is only a hint: the contents the locators point to
are compared byte by byte, and texts that merely share a digest are told
apart.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.llm.staging import small_batches, stage
from gridmargin.session import fresh_table_path

@F.arrow_udf(T.StringType())
def text_sha256(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """SHA-256 of texts with A-Z in lower case; null counts as empty."""
    for texts in batches:
        yield pa.array([hashlib.sha256((x.as_py() or "").encode().lower()).hexdigest() for x in texts],
                       pa.string())


@F.arrow_udf(T.BinaryType())
def normalised(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """UTF-8 bytes of texts with A-Z in lower case; null counts as empty."""
    for texts in batches:
        yield pa.array([(x.as_py() or "").encode().lower() for x in texts], pa.binary())


def fingerprints(docs: DataFrame, digest_length: int = 64) -> DataFrame:
    """Rows (digest, doc_id, content_file, text_sha256) of documents."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.input_file_name().alias("content_file"), text_sha256(docs["text"]).alias("text_sha256")
    ).withColumn("digest", F.substring("text_sha256", 1, digest_length))


def add_to_state(spark: SparkSession, log: str, schema: T.StructType, state: str, checkpoint: str,
                 files_per_batch: int = 1000) -> None:
    """Add the fingerprints that arrived in the folder ``log`` to the state table.

    Every micro-batch writes a folder of its own number, so repeating one
    after a failure replaces its rows and never counts them twice.
    """
    def write(batch: DataFrame, number: int) -> None:
        _combined(batch.withColumn("keep", F.struct("doc_id", "content_file")).withColumn(
            "group_size", F.lit(1))).write.mode("overwrite").parquet(f"{state}/batch={number}")

    (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(log)
     .writeStream.trigger(availableNow=True).option("checkpointLocation", checkpoint)
     .foreachBatch(write).start().awaitTermination())


def _combined(rows: DataFrame) -> DataFrame:
    """One row per digest: the row with the largest id, and how many there are."""
    return rows.groupBy("digest").agg(F.max("keep").alias("keep"), F.sum("group_size").alias("group_size"))


def read_state(spark: SparkSession, state: str) -> DataFrame:
    """The state table: ``digest``, ``keep`` (doc_id, content_file) and ``group_size``."""
    return _combined(spark.read.schema(
        "digest string, keep struct<doc_id:bigint,content_file:string>, group_size bigint").parquet(f"{state}/*"))


def find_duplicates(docs: DataFrame, digest_length: int = 64) -> DataFrame:
    """For every row of ``docs`` the copy that stays: the one with the largest ``doc_id``.

    Texts are equal when they are after lower-casing A-Z only; null is equal
    to the empty text.  Returns ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256``, one row per input row: a repeated row is a
    copy of its own.  ``digest_length`` is the number of hexadecimal digits
    that key the state.
    """
    spark = docs.sparkSession
    small_batches(spark)
    rows = fingerprints(docs, digest_length)
    log = fresh_table_path(spark, "fingerprints")
    rows.write.parquet(log)
    seen = spark.read.schema(rows.schema).parquet(log)
    state = fresh_table_path(spark, "duplicate-state")
    add_to_state(spark, log, rows.schema, state, fresh_table_path(spark, "duplicate-checkpoint"))
    members = stage(seen.join(read_state(spark, state), "digest")
                    .select("digest", "doc_id", "text_sha256", "keep", "group_size"), "duplicate-members")
    found = members.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size", "text_sha256", "digest")

    repeated = members.where("group_size > 1").select("doc_id", "digest", "keep").distinct()
    texts = docs.select("doc_id", "text", F.substring(text_sha256(docs["text"]), 1, digest_length).alias("digest"))
    copies = stage(texts.join(repeated, ["doc_id", "digest"])
                   .select("doc_id", "digest", "keep", normalised("text").alias("content")), "duplicate-contents")
    kept = (copies.where("doc_id = keep.doc_id").groupBy("digest").agg(F.min("content").alias("kept_content")))
    differing = stage(copies.join(kept, "digest").where("content <> kept_content")
                      .select("digest").distinct(), "shared-digests")
    if not differing.isEmpty():
        exact = copies.join(differing, "digest")
        groups = exact.groupBy("digest", "content").agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        told_apart = exact.join(groups, ["digest", "content"]).select(
            "doc_id", "keep_id", "group_size", F.sha2("content", 256).alias("text_sha256"), "digest")
        found = found.join(differing, "digest", "left_anti").unionByName(told_apart)
    return found.select("doc_id", "keep_id", "group_size", _kept().alias("kept"), "text_sha256")


def _kept() -> Column:
    return F.col("doc_id").eqNullSafe(F.col("keep_id"))
