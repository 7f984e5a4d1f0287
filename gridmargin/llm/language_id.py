"""Language identification by prediction by partial matching over bytes.

For each language a context tree holds how often every byte followed every
context of up to three bytes.  A byte's code length under a language is that
of a PPM coder with frozen counts: the longest known context codes it, or
codes an escape and hands over to the next shorter context.  The language
whose model codes the whole text in the fewest bits wins.

Frozen counts make each code length a function of four bytes, so the trees
are flattened into one table of states and scoring is a few array lookups per
byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmargin.llm.staging import text_bytes

ORDER = 3
UNDETERMINED = "und"
_PART = 1 << 18  # bytes scored at once, but for longer texts
_STATES = 256  # states worked out at once in training
_UNIT = 2048  # code lengths are kept as whole multiples of 1/2048 bit


def _previous(flat: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """For every byte the 3rd, 2nd and 1st byte before it, 0 before the start of its text."""
    out = []
    starts = offsets[:-1]
    for back in range(ORDER, 0, -1):
        before = np.zeros(len(flat), np.uint8)
        before[back:] = flat[:-back] if len(flat) > back else flat[:0]
        for i in range(back):
            at = starts + i
            before[at[at < len(flat)]] = 0
        out.append(before)
    return out


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.asarray(batch.column("lang").to_pylist(), dtype=object)
        for lang in sorted(set(langs)):
            flat, offsets = text_bytes(batch.column("text").filter(pa.array(langs == lang)))
            gram = np.zeros(len(flat), np.uint32)
            for part in (*_previous(flat, offsets), flat):
                gram = (gram << np.uint32(8)) | part
            code, n = np.unique(gram, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(code), pa.string()), pa.array(code, pa.int64()),
                 pa.array(n, pa.int64())], ["lang", "gram", "n"])


class ContextTrees:
    """Frozen PPM statistics of all languages.

    ``follow[state, byte]`` is the state of the longest known context after
    another byte; ``bits[language, state * 256 + byte]`` its code length.
    """

    def __init__(self, languages: list[str], lang: np.ndarray, gram: np.ndarray, n: np.ndarray,
                 least: int):
        self.languages = languages
        if not languages:
            return
        size = len(languages)
        contexts: list[np.ndarray] = []  # known ones of each length, ascending; states are numbered in this order
        bits: list[np.ndarray] = []
        shorter = np.full((1, 256, size), 1 / 256, np.float32)
        for length in range(ORDER + 1):
            code = gram & ((1 << 8 * (length + 1)) - 1)
            known, seen = np.unique(code >> 8, return_inverse=True)
            enough = np.bincount(seen, n, len(known)) >= (least if length else 0)
            known = known[enough]
            suffix = np.searchsorted(contexts[-1], known & ((1 << 8 * (length - 1)) - 1)) if length else known
            order = np.argsort(seen, kind="stable")
            order = order[enough[seen[order]]]
            row = (np.cumsum(enough) - 1)[seen[order]]
            probability = []
            for lo in range(0, len(known), _STATES):
                some = slice(*np.searchsorted(row, (lo, lo + _STATES)))
                counts = np.zeros((min(_STATES, len(known) - lo), 256, size), np.float32)
                np.add.at(counts, (row[some] - lo, code[order[some]] & 255, lang[order[some]]), n[order[some]])
                here = self._probability(counts, shorter[suffix[lo:lo + _STATES]])
                cost = np.rint(-np.log2(here).reshape(-1, size) * _UNIT)
                bits.append(np.minimum(cost, 65535).astype(np.uint16).T)
                if length < ORDER:
                    probability.append(here)
            contexts.append(known)
            shorter = np.concatenate(probability) if probability else shorter[:0]
        self.bits = np.concatenate(bits, axis=1)
        self.follow = self._longest(contexts)

    @staticmethod
    def _probability(counts: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Of every byte after some contexts, from its counts there and its probability after their suffixes."""
        together = counts.sum(1, keepdims=True)
        kinds = (counts > 0).sum(1, keepdims=True, dtype=np.float32)
        with np.errstate(invalid="ignore", divide="ignore"):
            here = np.where(counts > 0, counts, kinds * shorter) / (together + kinds)
        return np.where(together > 0, here, shorter)

    @staticmethod
    def _longest(contexts: list[np.ndarray]) -> np.ndarray:
        """For every state and next byte, the state of the longest known context that ends there."""
        first = np.cumsum([0, *map(len, contexts)])
        follow = np.zeros((first[-1], 256), np.uint16 if first[-1] <= 65536 else np.int32)
        for length, known in enumerate(contexts):
            for lo in range(0, len(known), _STATES):
                longer = (known[lo:lo + _STATES, None] << 8) | np.arange(256)
                into = follow[first[length] + lo:][:len(longer)]
                for k in range(1, min(length + 1, ORDER) + 1):
                    if len(contexts[k]):
                        code = longer & ((1 << 8 * k) - 1)
                        at = np.minimum(np.searchsorted(contexts[k], code), len(contexts[k]) - 1)
                        np.copyto(into, first[k] + at, where=contexts[k][at] == code, casting="unsafe")
        return follow

    def score(self, flat: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text."""
        total = np.zeros((len(offsets) - 1, len(self.languages)))
        lo = 0
        while lo < len(total):
            hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + _PART, "right")) - 1)
            some, own = flat[offsets[lo]:offsets[hi]], offsets[lo:hi + 1] - offsets[lo]
            state = np.zeros(len(some), self.follow.dtype)
            for byte in _previous(some, own):
                state = self.follow[state, byte]
            at = state.astype(np.int32) * 256 + some
            texts = np.flatnonzero(np.diff(own))  # those with bytes
            if len(texts):
                for k, bits in enumerate(self.bits):
                    total[lo + texts, k] = np.add.reduceat(bits[at], own[texts], dtype=np.int64) / _UNIT
            lo = hi
        return total


def train(labelled: DataFrame, rows_per_language: int = 1000, least: int = 8) -> ContextTrees:
    """Fit the context trees on rows with columns ``doc_id``, ``text`` and ``lang``.

    About ``rows_per_language`` rows of each language, picked by a hash of
    their id, are counted in Spark; only the counts of distinct four-byte
    strings reach the driver.  Rows without a language or text teach nothing.
    A context seen fewer than ``least`` times is left to its shorter suffix.
    """
    labelled = labelled.select("doc_id", "text", "lang").where("lang is not null and text is not null")
    sizes = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = F.pmod(F.xxhash64(F.col("doc_id").cast("string"), F.lit(7)), F.lit(1_000_000)) / 1_000_000
    picked = F.lit(False)
    for lang, n in sizes.items():
        picked = picked | ((F.col("lang") == lang) & (share < rows_per_language / n))
    grams = (labelled.where(picked).select("lang", "text")
             .mapInArrow(_count_grams, "lang string, gram bigint, n bigint")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow())
    languages = sorted(set(grams.column("lang").to_pylist()))
    index = {x: i for i, x in enumerate(languages)}
    lang = np.array([index[x] for x in grams.column("lang").to_pylist()], np.int64)
    return ContextTrees(languages, lang, grams.column("gram").to_numpy().astype(np.int64),
                        grams.column("n").to_numpy().astype(np.float64), least)


def has_letter(text: Column) -> Column:
    """Whether a text has any letter; null has none."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def predict(docs: DataFrame, text: str | Column, model: ContextTrees) -> Column:
    """Column of (lang_pred, score) for whole texts of ``docs``.

    The score is the language's posterior probability when all are equally
    likely beforehand.  A text that is null or without any letter is
    undetermined with score 0; so is every text when no language was learned.
    """
    text = docs[text] if isinstance(text, str) else text
    kind = "struct<lang_pred:string,score:double>"
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return nothing
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the number of contexts

    @F.arrow_udf(kind)
    def best(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared.value
        names = np.array(trees.languages, dtype=object)
        for texts in batches:
            bits = trees.score(*text_bytes(texts))
            least = bits.min(axis=1, keepdims=True)
            score = 1 / np.exp2(np.maximum(least - bits, -1000)).sum(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(names[bits.argmin(axis=1)], pa.string()), pa.array(score)],
                ["lang_pred", "score"])

    return F.when(has_letter(text), best(text)).otherwise(nothing)
