"""Telling rows that share a key from rows that have it to themselves.

Most rows of a delivery are the only ones with their key.  Only hashes of the
keys are moved to find the others; whole rows stay where they were read.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Size of the filter in bits, and how many 64-bit words of it make one row.  The filter takes
# some 25 MB at most, however many keys are shared.
FILTER_BITS = 1 << 27
_WORDS = 16


def split_shared(rows: DataFrame, key: Sequence[str], shared: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those alone with their key, and those whose key may be shared.

    ``shared`` is an aggregate condition over the rows of a key; by default
    that there are several.  Every row of a key that meets it is in the second
    part.  A few others may be there too, always with all rows of their key,
    so the second part still has to be grouped by the exact key.
    """
    block = F.expr(f"pmod(_hash, {FILTER_BITS}) div {64 * _WORDS}").alias("_block")
    word = F.expr(f"cast(pmod(_hash, {64 * _WORDS}) div 64 as int)")
    bit = F.expr("cast(pmod(_hash, 64) as int)")
    hashed = F.xxhash64(*key).alias("_hash")
    met = (rows.groupBy(hashed).agg((F.count("*") > 1 if shared is None else shared).alias("_met")).where("_met"))
    held = met.select(block, word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("bigint"), bit).alias("_bit"))
    words = held.groupBy("_block").agg(F.array(*(
        F.coalesce(F.bit_or(F.when(F.col("_word") == i, F.col("_bit"))), F.lit(0).cast("bigint"))
        for i in range(_WORDS))).alias("_words"))
    marked = rows.select("*", hashed).select("*", block).join(F.broadcast(words), "_block", "left")
    found = F.coalesce(F.getbit(F.get("_words", word), bit) == 1, F.lit(False))
    return marked.where(~found).select(*rows.columns), marked.where(found).select(*rows.columns)


def reduce_shared(rows: DataFrame, key: Sequence[str], rule: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply ``rule``, which leaves a row alone with its key as it is, to the rows that share a key."""
    alone, several = split_shared(rows, key)
    return alone.unionByName(rule(several))
