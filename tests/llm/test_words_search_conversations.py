"""BPE through distinct words, ranked search and conversation repair against the library and brute force.

All texts and conversations are made up for the tests.
"""

from __future__ import annotations

import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from gridmargin.llm import conversation_repair as R
from gridmargin.llm import ranked_search, word_table_bpe

JSON = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, block int, word string, ids string"


def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in enumerate(texts)], DOCS)


def odd_texts():
    rng = random.Random(4)
    signs = ["a", "Z", "é", "ß", "中", "ー", "🙂", "'", "s", "'ll", " ", " ", "\n", "\t", "7", "½", "!", "_", "́", "﻿", "\x00"]
    return [None, "", " ", "<|endoftext|>", "end<|endoftext|><|endoftext|> of", "<|endoftext", "a" * 3000, "ab" * 700 + " ",
            *("".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(300))]


@pytest.mark.parametrize("block", [1 << 23, 50])
def test_word_table_equals_the_library(spark, monkeypatch, block):
    monkeypatch.setattr(word_table_bpe, "BLOCK", block)
    encoder, pieces = word_table_bpe.read_tokenizer(JSON)
    known, texts = Tokenizer.from_file(JSON), odd_texts()
    docs = documents(spark, texts)
    found = word_table_bpe.decode(word_table_bpe.encode(docs, encoder), pieces).collect()
    assert sorted(found) == sorted(word_table_bpe.encode_and_decode(docs, encoder, pieces).collect())
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids
        assert bytes(r.decoded) == text.encode()


def test_word_table_on_empty_tables_repeated_and_missing_ids(spark):
    encoder, pieces = word_table_bpe.read_tokenizer(JSON)
    odd = spark.createDataFrame([(None, "one", 1, "", ""), (3, None, 1, "", ""), (3, "two", 1, "", "")], DOCS)
    for rows in (odd, odd.where("false")):
        found = word_table_bpe.decode(word_table_bpe.encode(rows, encoder), pieces).collect()
        assert sorted(bytes(r.decoded) for r in found) == ([b"", b"one", b"two"] if found else [])
        assert len(found) == rows.count()
    unknown = spark.createDataFrame([(1, bytearray(np.array([1 << 20], "<u4").tobytes()))], "doc_id long, ids binary")
    with pytest.raises(Exception, match="unknown token ids"):
        word_table_bpe.decode(unknown, pieces).collect()


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def best_by_brute_force(docs, items, k):
    terms = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    held = [(i, terms(t)) for i, t in docs if i is not None and terms(t)]
    n, words = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n // words
            scores.append((-sum(q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                                * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m)) for t, q in terms(text).items() if t in c), i))
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("leaf, tree, at_once", [(64, 8192, 500), (2, 40, 3)])
def test_ranked_search_equals_brute_force(spark, monkeypatch, leaf, tree, at_once):
    for name, value in (("LEAF", leaf), ("TREE_DOCUMENTS", tree), ("QUERIES_AT_ONCE", at_once)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(9)
    words = ["Wind", "wind", "Ørsted", "ørsted", "grid", "price", "x1", "日本", "the", "the", "the", "of"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 30)))) for i in range(150)]
    docs += [(i, docs[0][1]) for i in range(150, 190)] + [(190, None), (191, "..."), (None, "wind"), (5, "wind wind")]
    items = [(i, " ".join(rng.choices(words, k=5))) for i in range(7)] + [(7, "unknown"), (8, "?"), (9, "wind,wind;GRID")]
    table = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, n int")
    queries = spark.createDataFrame([*items, (10, None), (None, "wind")], "item_id long, text string")
    found = ranked_search.rank_documents(table, queries, k=10)
    assert sorted(tuple(r) for r in found.collect()) == best_by_brute_force(docs, items, 10)
    assert ranked_search.rank_documents(table.where("false"), queries).count() == 0
    assert ranked_search.rank_documents(table, queries.where("false")).count() == 0


def repaired_roles(turns: str, audit: str) -> str:
    """Role initials after some edits, checked against the rules for each edit."""
    out, left = "", list(turns)
    for edit in audit:
        expected = "a" if out[-1:] == "u" else "u"
        turn = left.pop(0) if edit != "I" else ""
        assert edit in "DI" or turn != "x"
        out += {"D": "", "I": expected, "R": expected, "K": turn.lower()}[edit]
    assert not left
    return out


def cheapest_by_brute_force(turns: str) -> tuple[int, str]:
    """The cheapest of all edits with up to three insertions."""
    best = None
    for kinds in itertools.product("DKR", repeat=len(turns)):
        for inserted in range(4):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), inserted):
                audit = "".join("I" * places.count(i) + (kinds[i] if i < len(turns) else "") for i in range(len(turns) + 1))
                try:
                    roles = repaired_roles(turns, audit)
                except AssertionError:
                    continue
                if re.fullmatch("(s?(ua)+)?", roles):
                    kept = [t for t, k in zip(turns, kinds) if k != "D"]
                    cost = 3 * kinds.count("D") + 2 * (kinds.count("R") + inserted) + sum(t.isupper() for t in kept)
                    best = min(best or (cost, audit), (cost, audit))
    return best


def test_cheapest_edits_equal_brute_force():
    for n in range(4):
        for turns in map("".join, itertools.product("suaxoUA", repeat=n)):
            assert R.cheapest(turns, R.START, R.SOUND) == cheapest_by_brute_force(turns), turns


def conversation(rng, n):
    return [("user", "assistant", "system", "tool")[rng.choice((0, 0, 1, 1, 2, 3))] for _ in range(n)]


def test_blocks_change_nothing_in_long_conversations(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(c, i, role, rng.choice(("Yes.", "No", "", "Well!", f"Turn {i}.", f"Turn {i}")), 0)
            for c in range(12) for i, role in enumerate(conversation(rng, rng.randrange(1, 40)))]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place int")

    def result():
        reports, repaired = R.repair_conversations(turns)
        return (sorted(tuple(r) for r in reports.collect()),
                sorted(((r.conv_id, i), r.role, r.text) for i, r in enumerate(repaired.orderBy("conv_id").collect())))

    monkeypatch.setattr(R, "BLOCK", 1000)
    whole = result()[0]
    for r in whole:
        letters = [(x[2], x[3]) for x in rows if x[0] == r[0]]
        assert r[7].count("I") + len(letters) == len(r[7])
    monkeypatch.setattr(R, "BLOCK", 3)
    assert result()[0] == whole


def test_repaired_conversation_by_hand(spark):
    rows = [(1, None, "system", "Be brief."), (1, 0, "user", "Hi?"), (1, 0, "user", "Hi?"), (1, 4, "user", "and"),
            (2, 5, None, None), (3, 1, "user", "Done."), (3, 1, "assistant", "Yes."), (None, 1, "user", "lost")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    reports, repaired = R.repair_conversations(turns)
    assert {r.conv_id: tuple(r)[1:] for r in reports.collect()} == {
        1: (3, 0, 1, 1, 2, 6, "KKDR"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 4, "IKKI")}
    got = {}
    for r in repaired.collect():
        got.setdefault(r.conv_id, []).append((r.role, r.text))
    assert got[1] == [("system", "Be brief."), ("user", "Hi?"), ("assistant", "and")] and 2 not in got
    assert R.repair_conversations(turns.where("false"))[1].count() == 0
