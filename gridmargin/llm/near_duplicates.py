"""Near-duplicate documents by an inverted join over MinHash signatures.

A document is the set of its word shingles.  Each coordinate of its MinHash
signature, with its value, is a posting list of documents.  Two documents
whose sets are similar agree in most coordinates, so a pair that may matter
agrees in at least ``least_matches``; such a pair must meet in one of the
rarest posting lists of each (prefix), and the other, longer lists are only
looked up for pairs that met (skip).  Pairs with enough agreements are
confirmed on their full shingle sets.

Large groups of near copies are not compared pair by pair.  First, documents are
paired only with a few heads of their posting lists, and collisions are counted
per pair; afterwards only pairs that are not yet connected are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridmargin.llm.components import components
from gridmargin.llm.staging import stage, text_bytes

COORDINATES = 32
# A pair with 80% of shingles in common agrees in 25.6 coordinates on average and in fewer than
# 13 with a probability below one in a million.
LEAST_MATCHES = 13

HEADS = 6  # documents of a posting list that the others are paired with first
SENT_IDS = 1_000_000
LONG_LIST = 64  # longer posting lists are compared in blocks
BLOCK = 256  # documents in a block

_RANDOM = np.random.default_rng(20)
_BYTE_CODES = _RANDOM.integers(1, 2 ** 63, 256, dtype=np.uint64)
_BYTE_CODES[65:91] = _BYTE_CODES[97:123]  # A-Z count as a-z
_FACTORS = _RANDOM.integers(1, 2 ** 62, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)
_PART = 1 << 18  # bytes worked on at once: each takes some 50 bytes of memory


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(flat: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words in order, and each text's first word."""
    inside = ~((flat == 32) | ((flat >= 9) & (flat <= 13)))
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    cuts = offsets[(offsets > 0) & (offsets < len(flat))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    sums = np.zeros(len(flat) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[flat] * _powers(_BASE, len(flat))[:-1], out=sums[1:])
    hashes = _mix((sums[ends] - sums[starts]) * _powers(_INVERSE, len(flat))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit shingles of each text."""
    flat, offsets = text_bytes(texts)
    lo = 0
    while lo < len(texts):
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + _PART, "right")) - 1)
        part = flat[offsets[lo]:offsets[hi]]
        hashes, first = _word_hashes(part, offsets[lo:hi + 1] - offsets[lo])
        shingles = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
        for i in range(words):
            shingles = shingles * np.uint64(_BASE) + hashes[i:len(hashes) - words + 1 + i]
        shingles = _mix(shingles)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= words:
                yield np.unique(shingles[a:b - words + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for h in hashes[a:b]:
                    whole = np.uint64((int(whole) * _BASE + int(h)) % 2 ** 64)
                yield _mix(np.array([whole]))
            else:
                yield shingles[:0]
        lo = hi


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, n_shingles, set_id, signature) of documents.

    ``set_id`` is a 128-bit digest of the shingle set; ``signature`` is null
    for a document without words.
    """
    @F.arrow_udf("struct<n_shingles:bigint,set_id:binary,signature:array<int>>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, ids, signs = [], [], []
            for s in shingle_sets(texts, words):
                sizes.append(len(s))
                ids.append(np.array([s.sum(dtype=np.uint64), _mix(s ^ np.uint64(_BASE)).sum(dtype=np.uint64)])
                           .tobytes())
                least = np.array([(s * f).min() for f in _FACTORS]) >> np.uint64(33) if len(s) else None
                signs.append(None if least is None else least.astype(np.int32))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()), pa.array(signs, pa.list_(pa.int32()))],
                ["n_shingles", "set_id", "signature"])

    return docs.select("doc_id", sign(docs["text"]).alias("s")).select("doc_id", "s.*")


@F.arrow_udf(T.BooleanType())
def _similar(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Whether two packed shingle sets have a Jaccard similarity of at least a percentage."""
    for left, right, percent in batches:
        out = []
        for a, b, least in zip(left, right, percent.to_pylist()):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            shared = len(np.intersect1d(a, b, assume_unique=True))
            out.append(100 * shared >= least * (len(a) + len(b) - shared))
        yield pa.array(out, pa.bool_())


def _packed_sets(docs: DataFrame, words: int) -> DataFrame:
    """Rows (doc_id, shingles) with the whole set packed as 64-bit numbers."""
    @F.arrow_udf("binary")
    def packed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([s.tobytes() for s in shingle_sets(texts, words)], pa.binary())

    return docs.select("doc_id", packed(docs["text"]).alias("shingles"))


def _texts_of(docs: DataFrame, needed: DataFrame) -> DataFrame:
    """Those documents whose ids ``needed``, a written table, lists.

    Up to ``SENT_IDS`` ids go to every task, so that no text is moved; longer
    lists are joined like any table.
    """
    few = needed.count() <= SENT_IDS
    return docs.select("doc_id", "text").join(F.broadcast(needed) if few else needed, "doc_id")


def _agreeing(a: Column, b: Column) -> Column:
    """Number of coordinates in which two signatures agree."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)


def _postings(signed: DataFrame) -> DataFrame:
    """Documents under each coordinate-value pair (``token``) that several hold, and how many (``n``).

    Lists are counted before any document is posted, so those of a single
    document, by far the most, need not be moved.
    """
    tokens = signed.select("doc_id", F.posexplode("signature").alias("at", "value")).select(
        "doc_id", (F.col("value").cast("long") * COORDINATES + F.col("at")).alias("token"))
    shared = stage(tokens.groupBy("token").agg(F.count("*").alias("n")).where("n > 1"), "shared-values")
    return stage(tokens.join(shared, "token"), "postings")


def _rarest_lists(postings: DataFrame, least_matches: int) -> DataFrame:
    """Postings (token, doc_id) of the lists in which a pair with enough agreements must meet.

    A document that shares n tokens with others can agree with one of them in
    enough coordinates only if they meet among its n - least_matches + 1
    rarest shared tokens.
    """
    own = postings.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("n", "token"))).alias("tokens"))  # at most one per coordinate
    room = F.size("tokens") - least_matches + 1
    return own.where(room > 0).select(F.explode(F.slice("tokens", 1, room)).alias("t"), "doc_id").select(
        "t.token", "doc_id")


def _colliding(postings: DataFrame, least_matches: int) -> DataFrame:
    """Pairs (a, b) of each document with the head that it meets in most lists, if they are enough.

    A head is one document of a list, the first in one of several orders.
    """
    heads = postings.groupBy("token").agg(
        F.array(*(F.min_by("doc_id", F.xxhash64("doc_id", F.lit(i))) for i in range(HEADS))).alias("heads"))
    met = postings.join(heads, "token").select("doc_id", F.posexplode("heads").alias("order", "head")).where(
        "doc_id <> head")
    counted = met.groupBy("doc_id", "head", "order").agg(F.count("*").alias("n")).where(F.col("n") >= least_matches)
    most = counted.groupBy("doc_id").agg(F.max(F.struct("n", "head")).alias("most"))
    return most.select(F.least("doc_id", "most.head").alias("a"), F.greatest("doc_id", "most.head").alias("b")).distinct()


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80,
                    least_matches: int = LEAST_MATCHES) -> DataFrame:
    """Groups of documents linked by similar shingle sets.

    Documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``percent`` per cent.  A-Z count as
    a-z and words are separated by ASCII white space.  A text with fewer words
    is one shingle; one without words, or null, is linked with nothing.
    Returns, per row, ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether it is that one).
    """
    signed = stage(signatures(docs.select("doc_id", "text"), words), "signatures")
    # Equal sets are one document from here on.
    classes = signed.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("first_id"), F.any_value("signature").alias("signature"),
        F.any_value("n_shingles").alias("n_shingles"))
    classes = stage(classes, "signature-classes")
    single = classes.select(F.col("first_id").alias("doc_id"), "signature", "n_shingles")
    met = _postings(single)
    postings = stage(_rarest_lists(met, least_matches), "signature-postings")

    # One partner of each document first; others only where that leaves them apart.
    likely = stage(_colliding(met, least_matches), "colliding-pairs")
    links = _confirmed(docs, likely, single, words, percent, least_matches)
    joined = components(links)
    placed = stage(postings.join(joined, F.col("doc_id") == F.col("node"), "left").select(
        "token", "doc_id", F.coalesce("component", "doc_id").alias("component")), "placed-postings")
    apart = placed.groupBy("token").agg(
        F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low <> high")
    open_lists = placed.join(apart.select("token", "n"), "token")
    few = open_lists.where(F.col("n") <= LONG_LIST).drop("n")
    pairs = (few.join(few.toDF("token", "other_id", "other_component"), "token")
             .where("doc_id < other_id and component <> other_component")
             .select(F.col("doc_id").alias("a"), F.col("other_id").alias("b")).distinct())
    late = _confirmed(docs, pairs.join(likely, ["a", "b"], "left_anti"), single, words, percent, least_matches)
    late = late.unionByName(_long_list_links(docs, open_lists.where(F.col("n") > LONG_LIST), words, percent))
    groups = components(links.unionByName(late))

    reached = classes.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "first_id").alias("component_id"))
    found = signed.join(reached, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def _long_list_links(docs: DataFrame, postings: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) between components among documents that meet in long posting lists.

    Documents of lists that overlap are split into blocks, and every two
    blocks are compared as matrices in one task; only links leave it.
    """
    centres = postings.groupBy("token").agg(F.min("doc_id").alias("a"))
    clusters = components(postings.join(centres, "token").select("a", F.col("doc_id").alias("b")))
    sizes = clusters.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.toDF("doc_id", "cluster").join(sizes.toDF("cluster", "blocks"), "cluster").join(
        postings.select("doc_id", "component").distinct(), "doc_id")
    needed = stage(members.select("doc_id").distinct(), "compared-documents")
    sets = _packed_sets(_texts_of(docs, needed), words)
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    blocks = stage(
        members.join(sets.dropDuplicates(["doc_id"]), "doc_id").groupBy("cluster", "blocks", block.alias("block"))
        .agg(F.collect_list(F.struct("doc_id", "component", "shingles")).alias("m"))  # about BLOCK documents
        .select("cluster", "blocks", "block", F.col("m.doc_id").alias("ids"), F.col("m.component").alias("groups"),
                F.col("m.shingles").alias("sets")), "shingle-blocks")
    left = blocks.select("cluster", F.col("block").alias("low"), F.explode(
        F.sequence("block", F.col("blocks") - 1)).alias("high"), "ids", "groups", "sets")
    right = blocks.select("cluster", F.explode(F.sequence(F.lit(0), "block")).alias("low"), F.col("block").alias("high"),
                          *(F.col(c).alias(f"other_{c}") for c in ("ids", "groups", "sets")))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                a, b = _linked(row["sets"], row["other_sets"], percent)
                ids, other = np.array(row["ids"])[a], np.array(row["other_ids"])[b]
                new = (np.array(row["groups"])[a] != np.array(row["other_groups"])[b]) & (ids != other)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.minimum(ids, other)[new], pa.int64()),
                     pa.array(np.maximum(ids, other)[new], pa.int64())], ["a", "b"])

    return stage(left.join(right, ["cluster", "low", "high"]).mapInArrow(compare, "a bigint, b bigint"), "block-links")


def _linked(left: list[bytes], right: list[bytes], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the packed sets on either side whose Jaccard similarity is at least a percentage."""
    sides = [(np.frombuffer(b"".join(x), np.uint64), np.array([len(s) // 8 for s in x])) for x in (left, right)]
    common = np.intersect1d(sides[0][0], sides[1][0])
    shared = np.zeros((len(left), len(right)), np.float32)
    for lo in range(0, len(common), 1 << 14):
        some = common[lo:lo + (1 << 14)]
        held = []
        for shingles, sizes in sides:
            at = np.minimum(np.searchsorted(some, shingles), len(some) - 1)
            has = some[at] == shingles
            matrix = np.zeros((len(sizes), len(some)), np.float32)
            matrix[np.repeat(np.arange(len(sizes)), sizes)[has], at[has]] = 1
            held.append(matrix)
        shared += held[0] @ held[1].T
    union = sides[0][1][:, None] + sides[1][1] - shared
    return np.nonzero(100 * shared >= percent * union)


def _confirmed(docs: DataFrame, pairs: DataFrame, single: DataFrame, words: int, percent: int,
               least_matches: int) -> DataFrame:
    """Those pairs (a, b) whose signatures agree often enough and whose full sets are similar.

    Sets whose sizes alone rule the similarity out are not compared.
    """
    left, right = single.toDF("a", "sign_a", "size_a"), single.toDF("b", "sign_b", "size_b")
    sizes = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    likely = stage(pairs.join(left, "a").join(right, "b")
                   .where(sizes & (_agreeing(F.col("sign_a"), F.col("sign_b")) >= least_matches)).select("a", "b"),
                   "likely-pairs")
    needed = stage(likely.select(F.col("a").alias("doc_id")).union(likely.select("b")).distinct(), "compared-documents")
    sets = stage(_packed_sets(_texts_of(docs, needed), words)
                 .dropDuplicates(["doc_id"]), "shingle-sets")
    compared = (likely.join(sets.toDF("b", "set_b"), "b").join(sets.toDF("a", "set_a"), "a")
                .where(_similar("set_a", "set_b", F.lit(percent))))
    return stage(compared.select("a", "b"), "confirmed-pairs")
