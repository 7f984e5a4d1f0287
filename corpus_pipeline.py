"""From raw documents to packed training sequences.

``run(spark, data_dir)`` reads the ``documents`` table of a data folder and
applies the stages in order.  Each stage reads the table its predecessor
wrote and returns a DataFrame; all but the last keep the columns of
``documents``.  Tables are written under the shared folder of the session.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm import exact_duplicates, language_id, near_duplicates, personal_data, sequence_packing
from gridmargin.llm.jobs import END_OF_TEXT, tokenizer_file
from gridmargin.llm.staging import small_batches, stage
from gridmargin.sources.files import read_table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any letter; give those without a language the predicted one.

    Where no document has a language there is none to learn, and all stay without.
    """
    small_batches(spark)
    model = language_id.train(docs)
    predicted = F.nullif(language_id.predict(docs, "text", model)["lang_pred"], F.lit(language_id.UNDETERMINED))
    return docs.where(language_id.has_letter(docs["text"])).withColumn("lang", F.coalesce("lang", predicted))


def _numbered(docs: DataFrame) -> DataFrame:
    """A table of ``docs`` with ``row_id``: unique, and in the order of ``doc_id``, which may repeat or be null."""
    number = F.monotonically_increasing_id()
    ordered = docs.withColumn("row_id", number).orderBy("doc_id", "row_id")
    return stage(ordered.withColumn("row_id", number), "numbered-documents")


def _kept(docs: DataFrame, find: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of ``docs`` that ``find`` keeps, one row at a time even where ids repeat or are missing.

    Only then is every row numbered, which ``find`` sees as its ``doc_id``;
    otherwise the ids tell the rows apart and no text is moved.
    """
    unclear = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    rows = docs.withColumn("row_id", F.col("doc_id")) if unclear.isEmpty() else _numbered(docs)
    found = find(rows.drop("doc_id").withColumnRenamed("row_id", "doc_id"))
    gone = found.where("not kept").select(F.col("doc_id").alias("row_id"))
    return rows.join(gone, "row_id", "left_anti").select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each text."""
    return _kept(docs, exact_duplicates.find_duplicates)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group that shares 80% of its five-word shingles."""
    return _kept(docs, near_duplicates.near_duplicates)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind; every document stays."""
    small_batches(spark)
    text = personal_data.redact(docs["text"], personal_data.personal_data(spark, docs["text"]))
    return docs.withColumn("text", text).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise and pack the documents that are left."""
    return sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), END_OF_TEXT)


STAGES = [
    ("language identification", identify_language),
    ("exact de-duplication", drop_copies),
    ("near de-duplication", drop_near_copies),
    ("personal data", redact_personal_data),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
