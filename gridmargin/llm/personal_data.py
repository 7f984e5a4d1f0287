"""Personal data in text: patterns, and a conditional random field for what they miss.

Fixed patterns find e-mail addresses, IP addresses, payment cards and
international phone numbers.  A linear-chain conditional random field over
word shapes, trained on a small labelled table, adds spellings the patterns do
not cover, such as local phone numbers.  Words without digit, ``@`` or ``+``
are never personal data here, so the chain falls apart into short runs, which
are decoded together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
LABELS = ("", *KINDS)

# Each run of name characters, and the address it begins, if any.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@+]")
_WORD = re.compile(r"\S+")
_LEADING, _TRAILING = "\"'<[{,;:", "\"'>]},;:.!?"

# Labelled training lines, all made up: personal data stands between brackets with its kind.
# An unbroken long number is a card only with a right checksum, and then the pattern finds it.
LABELLED_LINES = """
write to [email jane.roe@example.org] today
contact [email j_doe77@mail.example.com] or call [phone +1 (202) 555-0143]
reach me at [email info@shop.example]
her address is [email kim@localhost] for now
ask [email root@intranet] about it
the phone is [phone 555-0199] at home
call [phone (202) 555-0117] after five
tel [phone 202-555-0164] or [phone 202.555.0188]
fax [phone 0049 30 5550 123] in the office
ring [phone +44 20 7946 0958] first
mobile [phone +33 1 99 00 12 34] only
server [ip 192.0.2.17] is down
from [ip 198.51.100.23] to [ip 203.0.113.9]
host [ip 192.0.2.44:8080] replied
ping [ip 198.51.100.7/24] twice
card [card 4000 1234 5678 9010] was charged
order 4000123456789012 was sent
number 9021345678123456 in the ledger
see ticket 2025000011112222, now closed
serial 88213004512345678 is on the back
number [card 4000-1234-5678-9010] expired
in 2024 there were 17 of them
in 2023, 14 of 20 lines met it
since 1998, 2004, 12 and 7 more
version 2.0 and version 3.1.4 are out
licensed under version 4.0.
chapter 3. begins on page 112
costs 19.99 or 1,250 in total
from 10:30 to 11:45 on 2024-05-17
item 7 of 12 weighs 250g
token = "98e4c802c54c4021aa36798284236820092bfe6c" was revoked
password=c6d64b9a661f85b709 must change
key 7f00aa91bc and id 88213
the +1 button and a 50+ crowd
see #1234 and v2 of h2o
about 1,000,000 people or 35%
order 202-17 and room 5-12
follow @someone on 3 sites
"""


def shape(word: str) -> str:
    """The word's form: runs of letters as a, runs of digits as their length, other signs as they are."""
    word = re.sub(r"[^\W\d_]+", "a", word)
    return re.sub(r"\d+", lambda m: str(min(len(m[0]), 20)) + "d", word)[:60]


def _features(words: list[str]) -> list[list[str]]:
    """Names of the features of each word in a run: its shape, its signs and its neighbours' shapes."""
    shapes = [shape(w.lstrip(_LEADING).rstrip(_TRAILING)) for w in words]
    around = ["^", *shapes, "$"]
    return [[f"s={s}", f"<{around[i]}|{s}", f">{s}|{around[i + 2]}", f"p={re.sub('[0-9]+d', 'd', s)}",
             f"n={min(sum(c.isdigit() for c in w), 20)}", "bias"]
            for i, (s, w) in enumerate(zip(shapes, words))]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class ShapeField:
    """Weights of the random field: per feature and label, and per pair of neighbouring labels."""

    def __init__(self, runs: list[tuple[list[str], list[int]]], rounds: int = 300, decay: float = 0.02):
        self.index: dict[str, int] = {}
        coded = [([[self.index.setdefault(f, len(self.index)) for f in fs] for fs in _features(words)],
                  labels) for words, labels in runs]
        self.weights = np.zeros((len(self.index), len(LABELS)))
        self.steps = np.zeros((len(LABELS), len(LABELS)))
        for _ in range(rounds):
            weights, steps = -decay * self.weights, -decay * self.steps
            for features, labels in coded:
                self._gradient(features, labels, weights, steps)
            self.weights += 0.2 * weights
            self.steps += 0.2 * steps

    def _gradient(self, features, labels, weights, steps) -> None:
        """Add what the run's log-likelihood gains per weight: labels seen less labels expected."""
        here = np.array([self.weights[f].sum(axis=0) for f in features])
        ahead, back = here.copy(), np.zeros_like(here)
        for i in range(1, len(here)):
            ahead[i] += _log_sum(ahead[i - 1][:, None] + self.steps, 0)
        for i in range(len(here) - 2, -1, -1):
            back[i] = _log_sum(self.steps + (here[i + 1] + back[i + 1])[None], 1)
        total = _log_sum(ahead[-1], 0)
        expected = np.exp(ahead + back - total)
        for i, (f, label) in enumerate(zip(features, labels)):
            weights[f] -= expected[i]
            weights[f, label] += 1
            if i:
                steps -= np.exp(ahead[i - 1][:, None] + self.steps + (here[i] + back[i])[None] - total)
                steps[labels[i - 1], label] += 1

    def decode(self, runs: list[list[str]]) -> list[list[int]]:
        """Most likely labels of each run (Viterbi), all runs of one length together."""
        out: list[list[int]] = [[]] * len(runs)
        by_length: dict[int, list[int]] = {}
        for i, words in enumerate(runs):
            by_length.setdefault(len(words), []).append(i)
        for length, where in by_length.items():
            scores = np.zeros((len(where), length, len(LABELS)))
            for row, i in enumerate(where):
                for at, names in enumerate(_features(runs[i])):
                    known = [self.index[f] for f in names if f in self.index]
                    scores[row, at] = self.weights[known].sum(axis=0)
            best, came = scores[:, 0], []
            for at in range(1, length):
                ways = best[:, :, None] + self.steps
                came.append(ways.argmax(axis=1))
                best = ways.max(axis=1) + scores[:, at]
            path = [best.argmax(axis=1)]
            for step in reversed(came):
                path.append(step[np.arange(len(where)), path[-1]])
            for i, labels in zip(where, np.stack(path[::-1], axis=1).tolist()):
                out[i] = labels
        return out


def _runs(text: str) -> Iterator[list[re.Match]]:
    """Runs of neighbouring words with a digit, @ or +."""
    run: list[re.Match] = []
    for word in _WORD.finditer(text):
        if _SIGNS.search(word[0]):
            run.append(word)
        elif run:
            yield run
            run = []
    if run:
        yield run


def train(lines: str = LABELLED_LINES) -> ShapeField:
    """Fit the field on lines in which ``[kind words]`` marks personal data."""
    runs = []
    for line in filter(None, lines.splitlines()):
        words, labels = [], []
        for mark in re.finditer(r"\[(\w+) ([^]]+)\]|(\S+)", line):
            some = (mark[2] or mark[3]).split()
            words += some
            labels += [LABELS.index(mark[1]) if mark[1] else 0] * len(some)
        run: tuple[list[str], list[int]] = ([], [])
        for word, label in [*zip(words, labels), ("", 0)]:
            if _SIGNS.search(word):
                run[0].append(word)
                run[1].append(label)
            elif run[0]:
                runs.append(run)
                run = ([], [])
    return ShapeField(runs)


def _luhn(digits: str) -> bool:
    twice = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(twice)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of what the patterns find, in order."""
    spans = []
    if "@" in text:
        spans += [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
              if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub(r"[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    if "+" in text:
        spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                  if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(spans)


def find_spans(texts: list[str], field: ShapeField) -> list[list[dict]]:
    """Spans of each text: kind, start, end (code points, end exclusive), and whether a pattern found it."""
    found, runs, owners = [], [], []
    for i, text in enumerate(texts):
        has = _SIGNS.search(text)
        found.append([(*span, True) for span in pattern_spans(text)] if has else [])
        for run in _runs(text) if has else ():
            runs.append(run)
            owners.append(i)
    for i, run, labels in zip(owners, runs, field.decode([[w[0] for w in run] for run in runs])):
        at = 0
        while at < len(run):
            last = at
            while labels[at] and last + 1 < len(run) and labels[last + 1] == labels[at]:
                last += 1
            if labels[at]:
                start, end = run[at].start(), run[last].end()
                whole = texts[i][start:end]
                start += len(whole) - len(whole.lstrip(_LEADING))
                end -= len(whole) - len(whole.rstrip(_TRAILING))
                if start < end and not any(a < end and start < b for a, _, b, pattern in found[i] if pattern):
                    found[i].append((start, labels[at] - 1, end, False))
            at = last + 1
    return [[{"kind": KINDS[k], "start": a, "end": b, "pattern": p} for a, k, b, p in sorted(spans)]
            for spans in found]


def personal_data(spark: SparkSession, text: str | Column) -> Column:
    """Array of (kind, start, end, pattern) for whole texts; null and clean texts have none.

    Spans are ordered by start, then kind.  ``pattern`` is false for what the
    random field added; such a span never overlaps one of a pattern.
    """
    field = spark.sparkContext.broadcast(train())  # as small as the labelled table
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("pattern", pa.bool_())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int,pattern:boolean>>")
    def spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(find_spans(texts.fill_null("").to_pylist(), field.value), kind)

    return spans(text)


def redact(text: Column, spans: Column) -> Column:
    """Text with every span replaced by its kind in brackets; overlapping spans become one."""
    @F.arrow_udf("string")
    def replaced(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            out = []
            for whole, some in zip(texts.to_pylist(), found.to_pylist()):
                parts, at = [], 0
                for span in some or ():
                    if whole is not None and span["start"] >= at:
                        parts += [whole[at:span["start"]], f"[{span['kind']}]"]
                    at = max(at, span["end"])
                out.append(whole if whole is None else "".join([*parts, whole[at:]]))
            yield pa.array(out, pa.string())

    return replaced(text, spans)
