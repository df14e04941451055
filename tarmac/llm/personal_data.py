"""Find e-mail addresses, IP addresses, payment cards and phone numbers in texts.

Patterns find what is written in full.  A skip-chain conditional random field
adds what they miss because it is written differently: candidates in a text
(digit groups and strings with an ``@``) form a chain, and those that repeat or resemble one that a pattern found are
linked to it over any distance, so that an entity found once labels all its other mentions (loopy belief propagation).
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
#: The field is fitted on at most this many documents, chosen by a hash of their id.
TRAINING_DOCUMENTS = 2000
#: Beliefs settle after some 20 rounds; this only ends the rare ones that swing for ever.
_MOST_ROUNDS = 1000

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only start where a run of digits does, which keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY = re.compile(r"[0-9@]")
_MENTION = re.compile(r"[^\s@]+@[^\s@]+|\(?[0-9][0-9 ().-]{5,30}[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    start: int
    kind: int  # index in KINDS
    end: int


def _luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2]) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns find, in order; per kind leftmost and without overlap, failing matches dropped."""
    if not _ANY.search(text):
        return []
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at) if local else None
        if domain:
            found.append(Span(at - local, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append(Span(m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append(Span(m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            found.append(Span(m.start(), 3, m.end()))
    return sorted(found)


def mentions(text: str, base: list[Span]) -> list[Span]:
    """Candidates that no pattern matched; their kind is yet open (-1)."""
    out, k = [], 0
    for m in _MENTION.finditer(text):
        while k < len(base) and base[k].end <= m.start():
            k += 1
        if k == len(base) or base[k].start >= m.end():
            out.append(Span(m.start(), -1, m.end()))
    return out


def describe(text: str) -> list[float]:
    """Features of a candidate that do not tell whether a pattern matched it."""
    digits = len(_NOT_DIGIT.sub("", text))
    return [1.0, "@" in text, digits < 7, 7 <= digits < 12, 12 <= digits < 20, digits >= 20, text.count(".") == 3, "-" in text, " " in text]


def likeness(text: str) -> str:
    """Candidates with the same value are mentions of one thing: the user name of an address, or the last digits."""
    if "@" in text:
        return text.lower().split("@")[0].lstrip("<(\"'")
    return _NOT_DIGIT.sub("", text)[-9:]


class EntityField:
    """The field's weights: of features per label (none, then ``KINDS``), between neighbours and along skip links."""

    def __init__(self) -> None:
        self.features = np.zeros((9, 5))
        self.features[0, 0] = 2.0  # without training a candidate is no entity unless a link says so
        self.next_ = np.zeros((5, 5))
        self.skip = 3.0

    def fit(self, documents: list[tuple[list[list[float]], list[int], list[str]]]) -> EntityField:
        """Fit to candidates (features, labels, likeness) that the patterns labelled."""
        documents = [d for d in documents if d[0]]
        if not documents:
            return self
        x = np.array([f for d in documents for f in d[0]], float)
        y = np.eye(5)[[label for d in documents for label in d[1]]]
        for _ in range(300):
            p = np.exp(x @ self.features)
            p /= p.sum(1, keepdims=True)
            self.features += 2.0 * (x.T @ (y - p) / len(x) - 1e-3 * self.features)
        pairs, agree, differ = np.ones((5, 5)), 1, 1
        for _, labels, alike in documents:
            last: dict[str, int] = {}
            for i, (label, key) in enumerate(zip(labels, alike, strict=True)):
                if i:
                    pairs[labels[i - 1], label] += 1
                if key in last:
                    agree, differ = agree + (last[key] == label), differ + (last[key] != label)
                last[key] = label
        expected = pairs.sum(1, keepdims=True) * pairs.sum(0) / pairs.sum()
        self.next_ = np.clip(np.log(pairs / expected), -1, 1)
        # Mentions written in other ways are rare in what patterns label, so the link stays strong enough to carry a label.
        self.skip = float(np.clip(np.log(agree / differ), 3, 8))
        return self

    def infer(self, x: np.ndarray, known: list[int], alike: list[str]) -> np.ndarray:
        """Beliefs in the labels of every candidate; ``known`` labels are fixed, -1 is open.

        An open candidate is linked to the last known one like it, or else the first after it, so repeats do not
        outvote what is known.  Where none is known, each is linked to the one before.
        """
        own = x @ self.features
        own -= np.logaddexp.reduce(own, 1, keepdims=True)
        for i, label in enumerate(known):
            if label >= 0:
                own[i] = np.where(np.arange(5) == label, 0, -1e9)  # no number of links outweighs it
        edges = [(i, i + 1, self.next_) for i in range(len(known) - 1)]
        last: dict[str, int] = {}
        for i in range(len(known) - 1, -1, -1):
            if known[i] >= 0:
                last[alike[i]] = i
        found = set(last)
        for i, key in enumerate(alike):
            if known[i] < 0 and key in last:
                edges.append((last[key], i, self.skip * np.eye(5)))
            if known[i] >= 0 or key not in found:
                last[key] = i
        if not edges:
            return np.exp(own)
        a, b = np.array([e[0] for e in edges]), np.array([e[1] for e in edges])
        tie = np.stack([e[2] for e in edges])
        to, from_ = np.concatenate([b, a]), np.concatenate([a, b])
        tie = np.concatenate([tie, tie.transpose(0, 2, 1)])
        back = np.roll(np.arange(len(to)), len(a))
        sent = np.zeros((len(to), 5))
        for _ in range(_MOST_ROUNDS):
            belief = own.copy()
            np.add.at(belief, to, sent)
            new = np.logaddexp.reduce((belief[from_] - sent[back])[:, :, None] + tie, 1)
            change = 0.5 * (new - np.logaddexp.reduce(new, 1, keepdims=True) - sent)
            sent += change
            if np.abs(change).max() < 1e-4:
                break
        belief = own.copy()
        np.add.at(belief, to, sent)
        return np.exp(belief - np.logaddexp.reduce(belief, 1, keepdims=True))


def _candidates(text: str) -> tuple[list[Span], list[Span]]:
    """The pattern spans, and all candidates in order."""
    base = pattern_spans(text)
    return base, sorted(base + mentions(text, base)) if _ANY.search(text) else []


def added_spans(text: str, field: EntityField) -> tuple[list[Span], list[Span]]:
    """The pattern spans and those that the field adds."""
    base, every = _candidates(text)
    if not base or len(every) == len(base):  # nothing to carry a label, or nothing to label
        return base, []
    words = [text[s.start : s.end] for s in every]
    alike = [likeness(w) for w in words]
    # Only a link tells a mention from a number that merely has as many digits, such as one that fails the card checksum.
    known = {key for s, key in zip(every, alike, strict=True) if s.kind >= 0}
    linked = [s.kind < 0 and key in known for s, key in zip(every, alike, strict=True)]
    if not any(linked):
        return base, []
    belief = field.infer(np.array([describe(w) for w in words], float), [s.kind + 1 if s.kind >= 0 else -1 for s in every], alike)
    labels = belief.argmax(1)
    return base, [Span(s.start, int(k) - 1, s.end) for s, k, new in zip(every, labels, linked, strict=True) if new and k > 0]


def train(docs: DataFrame) -> EntityField:
    """Fit the field on at most ``TRAINING_DOCUMENTS`` documents with digits or an ``@``."""
    rows = docs.where(F.col("text").rlike("[0-9@]")).select("doc_id", F.xxhash64("text").alias("hash"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "hash").limit(TRAINING_DOCUMENTS)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text in batch["text"].to_pylist():
                words = [(text[s.start : s.end], s.kind + 1) for s in _candidates(text)[1]]
                out.append(([describe(w) for w, _ in words], [k for _, k in words], [likeness(w) for w, _ in words]))
            columns = list(zip(*out, strict=True)) if out else [(), (), ()]
            kinds = (pa.list_(pa.list_(pa.float64())), pa.list_(pa.int32()), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["features", "labels", "alike"])

    same = docs["doc_id"].eqNullSafe(chosen["doc_id"]) & (F.xxhash64(docs["text"]) == chosen["hash"])
    sample = docs.join(F.broadcast(chosen), same, "left_semi").select("text")
    found = sample.mapInArrow(learn, "features array<array<double>>, labels array<int>, alike array<string>").collect()
    return EntityField().fit(sorted((r.features, r.labels, r.alike) for r in found))


def written(spans: list[Span]) -> str:
    """``kind:start:end`` of every span, by start, then kind, comma-joined; in characters, the end exclusive."""
    return ",".join(f"{KINDS[s.kind]}:{s.start}:{s.end}" for s in sorted(spans))


REPORT = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string, n_added long"


def report(text: Column, field: EntityField) -> Column:
    """A struct with the columns ``REPORT``; counts and digest are those of the pattern spans.  A null text is empty."""

    def search(column: pa.Array) -> pa.Array:
        rows = []
        for value in column.to_pylist():
            base, more = added_spans(value or "", field)
            counts = [sum(s.kind == k for s in base) for k in range(4)]
            rows.append((*counts, hashlib.sha256(written(base).encode()).hexdigest(), written(base + more), len(more)))
        columns = list(zip(*rows, strict=True)) if rows else [()] * 7
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.int64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [f.split()[0] for f in REPORT.split(", ")])

    return F.arrow_udf(search, REPORT).asNondeterministic()(text)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = docs.select("doc_id", report(F.col("text"), train(docs)).alias("found"))
    return found.select("doc_id", "found.*")
