"""Text jobs from a table to their results, against plain Python on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

import pytest

import corpus_pipeline
from gridmargin.llm import jobs, license_scan

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
PROSE = "the wind park sold its power to the next zone while the price on the other side of the line was higher"

# All names, numbers and addresses are made up.
TEXTS = [
    f"{PROSE} number one",
    f"{PROSE} number one",
    f"{PROSE} number one again",
    "Écrire à a.b@c.example.org, ou x@y.example; +1 (202) 555-0143, +123, 192.0.2.7 et 999.1.1.1.",
    "card 4000 0000 0000 0002, 4000-0000-0000-0003 and 1.2.3.4.5",
    "The MIT License, cc-by and CC BY; the Apache\nLicense. submit license plates, GNU general public license",
    "mit  license mit license", None, "", "é" * 30, "12 34",
]


def folder(spark, texts):
    path = tempfile.mkdtemp(prefix="gridmargin-texts-")
    rows = [(i, t, "en" if i % 2 else None, "made up", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(path, "documents.parquet"))
    return path


@pytest.fixture(scope="module")
def data(spark):
    return folder(spark, TEXTS)


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10))
    return total % 10 == 0


PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 14 <= len(d := re.sub(r"\D", "", s)) <= 19 and luhn(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 10 <= len(re.sub(r"\D", "", s)) <= 15),
}


def test_personal_data_matches_plain_patterns(spark, data):
    found = {r.doc_id: r for r in jobs.personal_data_spans(spark, data).collect()}
    assert sorted(found) == list(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        spans = sorted((m.start(), order, kind, m.end())
                       for order, (kind, (pattern, holds)) in enumerate(PATTERNS.items())
                       for m in re.finditer(pattern, text or "") if holds(m[0]))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert found[i].base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(found[i].spans.split(","))
        for kind in PATTERNS:
            assert found[i][f"n_{kind}"] == sum(x.startswith(kind) for x in listed)


def test_license_phrases_match_plain_search(spark, data):
    found = {r.doc_id: r for r in jobs.license_notices(spark, data).collect()}
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in enumerate(TEXTS):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        places = [(at, label) for phrase, label in license_scan.PHRASES.items() for at in range(len(words))
                  if words[at:at + len(phrase.split())] == phrase.split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(","))


def test_pipeline_keeps_one_of_each_text_and_packs_it(spark, data):
    rows = corpus_pipeline.run(spark, data).collect()
    kept = {r.doc_id for r in rows}
    # Of the three copies one stays; texts that are missing, empty or without letters go.
    assert len(kept & {0, 1, 2}) == 1 and kept - {0, 1, 2} == {3, 4, 5, 6, 9}
    ends: dict[int, int] = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= 1024


def test_pipeline_on_an_empty_table(spark):
    assert corpus_pipeline.run(spark, folder(spark, [])).count() == 0
