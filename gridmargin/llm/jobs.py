"""Jobs over the ``documents`` and ``embeddings`` tables of a data folder.

Each is a function of (spark, data folder).  Those that need a tokenizer read
its vocabulary from the folder the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridmargin.llm import (
    byte_bpe,
    exact_duplicates,
    language_id,
    license_scan,
    near_duplicates,
    personal_data,
    ranked_search,
    repeated_passages,
    sequence_packing,
    vector_search,
    word_table_bpe,
)
from gridmargin.sources.files import read_table

END_OF_TEXT = 2


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them, by id, is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"),
                       language_id.predict(docs, "text", model).alias("p")).select("doc_id", "held_out", "p.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five other embeddings with the largest inner product, for every fiftieth one."""
    vectors = vector_search.quantised(read_table(spark, data_dir, "embeddings"))
    return vector_search.top_k(vectors, "vec_id % 50 = 0", k=5)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-level BPE of every document and back: token count and digests of ids and decoded bytes."""
    ranks = byte_bpe.share_ranks(spark, tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    both = byte_bpe.encode_and_decode("text", ranks)
    return read_table(spark, data_dir, "documents").select("doc_id", both.alias("b")).select("doc_id", "b.*").select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def word_table_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE of every document through distinct words, and back: token count and digests of ids and text."""
    encoder, pieces = word_table_bpe.read_tokenizer(tokenizer_file("byte_bpe_50k.json"))
    return word_table_bpe.encode_and_decode(read_table(spark, data_dir, "documents"), encoder, pieces).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for every benchmark item."""
    return ranked_search.rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences of 1,024 tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return sequence_packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), END_OF_TEXT)


def repeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which copy of every text stays, how many there are, and the digest of the text."""
    return exact_duplicates.find_duplicates(read_table(spark, data_dir, "documents").select("doc_id", "text"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", personal_data.personal_data(spark, docs["text"]).alias("spans"))
    base = F.filter("spans", lambda s: s.pattern)
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
    return found.select(
        "doc_id",
        *((F.size(base.kind) - F.size(F.array_remove(base.kind, kind))).cast("long").alias(f"n_{kind}")
          for kind in personal_data.KINDS),
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document."""
    found = license_scan.scan(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    base, joined = F.col("places.label"), lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min("places.place").alias("first_word"), F.array_max("places.place").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("notices.label"))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(
            F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their four-word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), words=4)


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without 50-byte passages that earlier ones hold."""
    left = repeated_passages.remove_repeated(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
