"""Ranked search of documents with a tree over their term vectors.

Only terms that a query holds matter, so every document is reduced to a vector
of those, ordered by how many documents hold them.  Documents that start with
the same terms share a path of a tree.  Every node knows, for all documents
below it, the largest frequency of each term and the smallest length measure.
Both together bound the score of any document there, so a depth-first search
per query skips whole branches that cannot reach its best results so far.

Trees are built over some thousand documents each and searched where they are
built; only their best results are compared further.

Scores are whole numbers.  A document with n terms has the length measure
``m = 25 + 75 * n * N div L``, where N documents hold L terms in all.  A query
term that df documents hold weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``
and adds ``w * (10^9 * tf div (1000 * tf + 8 * m))`` for tf occurrences.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridmargin.llm.staging import stage, text_bytes

QUERIES_AT_ONCE = 500  # their terms are sent to every task; more queries take further passes
TREE_DOCUMENTS = 8192
LEAF = 64  # documents that are scored together
_PART = 1 << 22  # bytes worked on at once

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Digits, letters and everything beyond ASCII belong to terms.
_IN_TERM = np.array([48 <= b <= 57 or 65 <= b <= 90 or 97 <= b <= 122 or b >= 128 for b in range(256)])


def terms_of(flat: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of texts in order, with A-Z in lower case, and each text's first term and the end."""
    inside = _IN_TERM[flat]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[(offsets > 0) & (offsets < len(flat))]
    first[cuts] = inside[cuts]
    starts = np.flatnonzero(first)
    kept = np.append(0, np.cumsum(inside))  # the bytes of terms, one term after the other
    bounds = np.append(kept[starts], kept[-1]).astype(np.int64)
    words = pa.Array.from_buffers(pa.large_binary(), len(starts),
                                  [None, pa.py_buffer(bounds), pa.py_buffer(_LOWER[flat[inside]])])
    return words, np.searchsorted(starts, offsets)


def _count_terms(known: list[bytes]):
    """Rows (doc_id, n, terms, counts): how many terms a document has, and those that are ``known``."""
    values = pa.array(known, pa.large_binary())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat, offsets = text_bytes(batch.column("text"))
            lo = 0
            while lo < len(batch):
                hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + _PART, "right")) - 1)
                words, first = terms_of(flat[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo])
                found = pc.index_in(words, value_set=values)
                at = np.flatnonzero(found.is_valid().to_numpy(zero_copy_only=False))
                term = found.drop_null().to_numpy().astype(np.int64)
                doc = np.searchsorted(first, at, "right") - 1
                pair, n = np.unique(doc * len(known) + term, return_counts=True)
                doc, term = np.divmod(pair, max(1, len(known)))
                ends = pa.array(np.searchsorted(doc, np.arange(hi - lo + 1)), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(lo, hi - lo), pa.array(np.diff(first), pa.int64()),
                     pa.ListArray.from_arrays(ends, pa.array(term, pa.int32())),
                     pa.ListArray.from_arrays(ends, pa.array(n, pa.int32()))], ["doc_id", "n", "terms", "counts"])
                lo = hi

    return count


def gain(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term adds per unit of its weight; it grows with tf and falls with m."""
    return 1_000_000_000 * tf // (1000 * tf + 8 * m)


@dataclass
class Node:
    """Documents ``low`` to ``high`` in tree order; a node without children is a leaf."""

    low: int
    high: int
    number: int
    children: list[Node] = field(default_factory=list)


def _few_parts(cuts: list[int]) -> list[tuple[int, int]]:
    """Neighbouring parts put together as long as they fit into a leaf."""
    kept = cuts[:1]
    for cut, following in zip(cuts[1:], cuts[2:]):
        if following - kept[-1] > LEAF:
            kept.append(cut)
    return list(zip(kept, [*kept[1:], cuts[-1]]))


class TermTree:
    """Documents as paths of their terms, given as one row of ``terms`` and ``tf`` after the other.

    Terms are numbered by falling document frequency, and so ordered within a
    document.
    """

    def __init__(self, ids: np.ndarray, m: np.ndarray, starts: np.ndarray, terms: np.ndarray, tf: np.ndarray, size: int):
        sizes = np.diff(starts)
        self.nodes: list[Node] = []
        placed = self._grow(starts, sizes, terms)
        self.ids, self.sizes = ids[placed], sizes[placed]
        self.starts = np.append(0, np.cumsum(self.sizes))
        entry = np.arange(self.starts[-1]) + np.repeat(starts[placed] - self.starts[:-1], self.sizes)
        self.terms, tf, m = terms[entry], tf[entry].astype(np.int64), m[placed]
        self.gain = gain(tf, np.repeat(m, self.sizes))
        # Largest frequency of every term below each node, children first, then the bound with the smallest m.
        largest = np.zeros((len(self.nodes), size), np.int32)
        self.bound = np.zeros((len(self.nodes), size), np.int32)
        for node in reversed(self.nodes):
            if node.children:
                largest[node.number] = largest[[c.number for c in node.children]].max(axis=0)
            else:
                some = slice(self.starts[node.low], self.starts[node.high])
                np.maximum.at(largest[node.number], self.terms[some], tf[some])
            self.bound[node.number] = gain(largest[node.number].astype(np.int64), m[node.low:node.high].min())

    def _grow(self, starts: np.ndarray, sizes: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Build the nodes, parents first, and return the documents in tree order."""
        placed = np.arange(len(sizes))
        self.nodes.append(Node(0, len(sizes), 0))
        growing = [(self.nodes[0], 0)]
        while growing:
            node, depth = growing.pop()
            docs = placed[node.low:node.high]
            while len(docs) > LEAF:
                longer = sizes[docs] > depth
                branch = np.where(longer, terms[np.where(longer, starts[docs] + depth, 0)], -1)
                depth += 1
                if (branch != branch[0]).any():
                    by = np.argsort(branch, kind="stable")
                    placed[node.low:node.high] = docs[by]
                    cuts = np.flatnonzero(np.diff(branch[by])) + 1
                    for low, high in _few_parts([0, *cuts.tolist(), len(docs)]):
                        child = Node(node.low + low, node.low + high, len(self.nodes))
                        self.nodes.append(child)
                        node.children.append(child)
                        growing.append((child, depth))
                    break
                if branch[0] < 0:
                    break  # equal vectors
        return placed

    def best(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents above 0 for weighted terms; ties to the smaller id."""
        limits = self.bound[:, terms] @ weights
        weight = np.zeros(self.bound.shape[1], np.int64)
        weight[terms] = weights
        ids, scores, least = self.ids[:0], np.empty(0, np.int64), 1
        stack = [self.nodes[0]]
        while stack:
            node = stack.pop()
            if limits[node.number] < least:
                continue
            if node.children:
                stack += sorted(node.children, key=lambda c: limits[c.number])  # the most promising is next
                continue
            some = slice(self.starts[node.low], self.starts[node.high])
            sums = np.append(0, np.cumsum(weight[self.terms[some]] * self.gain[some]))
            score = np.diff(sums[self.starts[node.low:node.high + 1] - self.starts[node.low]])
            good = score >= least
            if good.any():
                ids = np.append(ids, self.ids[node.low:node.high][good])
                scores = np.append(scores, score[good])
                top = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[top], scores[top]
                if len(ids) == k:
                    least = max(1, int(scores[-1]))
        return ids, scores


def _search(queries: list[tuple[int, np.ndarray, np.ndarray]], rank: np.ndarray, documents: int, words: int, k: int):
    """Rows (item_id, doc_id, score) with each query's best documents of every tree."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not queries:
            return
        held: list[pa.Table] = []

        def results() -> pa.RecordBatch:
            table = pa.concat_tables(held).combine_chunks()
            n = table.column("n").to_numpy()
            m = np.array([25 + 75 * int(x) * documents // words for x in n], np.int64)
            lists = table.column("terms").combine_chunks()
            starts = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
            terms, tf = rank[lists.flatten().to_numpy()], table.column("counts").combine_chunks().flatten().to_numpy()
            by = np.lexsort((terms, np.repeat(np.arange(len(n)), np.diff(starts))))
            tree = TermTree(table.column("doc_id").to_numpy(), m, starts, terms[by], tf[by], len(rank))
            found = [(item, *tree.best(which, weights, k)) for item, which, weights in queries]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                 pa.array(np.concatenate([f[1] for f in found]), pa.int64()),
                 pa.array(np.concatenate([f[2] for f in found]), pa.int64())], ["item_id", "doc_id", "score"])

        for batch in batches:
            for lo in range(0, len(batch), TREE_DOCUMENTS):
                held.append(pa.Table.from_batches([batch.slice(lo, TREE_DOCUMENTS)]))
                if sum(t.num_rows for t in held) >= TREE_DOCUMENTS:
                    yield results()
                    held = []
        if held:
            yield results()

    return search


def _query_terms(text: str) -> Counter[bytes]:
    return Counter(terms_of(*text_bytes(pa.array([text], pa.string())))[0].to_pylist())


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Each item's ``k`` best documents as rows (item_id, rank, doc_id, score), from rank 1.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in
    lower case.  Documents without a term of the item are not listed; equal
    scores go to the smaller ``doc_id``.  Null texts have no terms.  Rows
    without an id are left out, repeated documents are ranked one by one, and
    of items that share an id the one with the smallest text counts.
    """
    spark = docs.sparkSession
    texts = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = stage(items.where("item_id is not null and text is not null").groupBy(
        F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")), "search-items")
    passes = max(1, -(-items.count() // QUERIES_AT_ONCE))
    found = None
    for number in range(passes):
        some = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect()
        best = _best_documents(texts, {r.item_id: _query_terms(r.text) for r in some}, k)
        found = best if found is None else found.unionByName(best)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def _best_documents(texts: DataFrame, queries: dict[int, Counter[bytes]], k: int) -> DataFrame:
    """The best documents of every tree for some queries."""
    known = sorted(set().union(*queries.values()))
    vectors = stage(texts.mapInArrow(_count_terms(known), "doc_id bigint, n bigint, terms array<int>, counts array<int>"),
                    "term-vectors").where("n > 0")
    total = vectors.agg(F.count("*").alias("documents"), F.sum("n").alias("words")).first()
    df = np.zeros(len(known), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # known terms only
        df[row.term] = row["count"]
    rank = np.empty(len(known), np.int64)
    rank[np.argsort(-df, kind="stable")] = np.arange(len(known))
    place = {term: i for i, term in enumerate(known)}
    weighted = []
    for item, terms in queries.items():
        at = np.array([place[t] for t in terms], np.int64)
        weight = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * int(d) + 1))) for d in df[at]]
        weighted.append((item, rank[at], np.array(weight, np.int64) * np.array(list(terms.values()), np.int64)))
    return vectors.mapInArrow(_search(weighted, rank, total.documents, total.words, k),
                              "item_id bigint, doc_id bigint, score bigint")
