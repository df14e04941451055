"""Mine collocations: phrases of 2 to 4 words that occur much more often together than their parts do.

Nearly all phrases of a corpus occur once, so texts of phrases travel only where they can matter.  First,
Rabin-Karp fingerprints, differences of prefix polynomials over the bytes of a text,
hash every phrase and are counted in a shuffle.  The frequent ones set bits of a filter.  Then every task goes through
its texts again: of the phrases that pass, it points at the first occurrence of each fingerprint, compares the others
with it byte by byte, and counts texts.  Their sums are exact, whatever fingerprints collided.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm import textbytes
from tarmac.llm.exchange import n_buckets
from tarmac.llm.storage import stored

LONGEST = 4
LEAST_COUNT = 30
#: A phrase goes when a longer one that holds it has at least this share of its occurrences.
HELD_PERCENT = 80
TOP = 2000
NO_LANGUAGE = "und"
#: The filter never takes more bits (256 MB); a fuller one lets more rare phrases through to the exact count.
_FILTER_BITS = 1 << 31
_AT_ONCE = 1 << 22
_HELD_PHRASES = 1 << 18

_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".,;:!?\n\x0b\x0c\r"]] = True
_APART = _ENDS.copy()
_APART[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Phrases(NamedTuple):
    data: np.ndarray  # lower-cased words, each followed by one space
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray  # row of the slice
    print: np.ndarray  # fingerprint of language and phrase


def _phrases(data: np.ndarray, offsets: np.ndarray, language: np.ndarray) -> Iterator[_Phrases]:
    """All phrases of one word, of two words and so on, in a slice of texts; ``language`` has a hash for each row."""
    data = np.insert(data, offsets[1:], 10)  # texts end like lines, so no phrase crosses them
    apart = _APART[data]
    inside = ~apart
    start = np.flatnonzero(inside & np.append(True, apart[:-1]))
    end = np.flatnonzero(apart & np.append(False, inside[:-1]))
    piece = np.cumsum(_ENDS[data])[start]
    row = np.searchsorted(offsets[1:] + np.arange(len(offsets) - 1), start)
    words = _LOWER[data]
    words[end] = 32
    inside[end] = True
    words = words[inside]
    length = end - start
    start = np.cumsum(length + 1) - length - 1
    end = start + length
    for n in range(1, min(LONGEST, len(start)) + 1):
        at = np.flatnonzero(piece[: len(start) - n + 1] == piece[n - 1 :])
        first, last, own = start[at], end[at + n - 1], row[at]
        yield _Phrases(words, first, last, own, textbytes.mixed(textbytes.span_hashes(words, first, last) ^ language[own]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], list[_Phrases]]]:
    """Languages of the rows and all phrases, for slices of the texts."""
    for batch in batches:
        names = [NO_LANGUAGE if v is None else v for v in batch["lang"].to_pylist()]
        known = {v: np.frombuffer(v.encode(), np.uint8) for v in set(names)}
        known = {v: textbytes.span_hashes(b, np.array([0]), np.array([len(b)]))[0] for v, b in known.items()}
        hashes = np.array([known[v] for v in names], np.uint64)
        for at, data, offsets in textbytes.slices(batch["text"]):
            own = slice(at, at + len(offsets) - 1)
            yield names[own], list(_phrases(data, offsets, hashes[own]))


def _split(prints: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of each fingerprint, in the order of fingerprints, and the 32 bits that stand for it there."""
    bucket = (prints >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return bucket.astype(np.int64), (prints & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def _places(value: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The four bits of a bucket's part of the filter that stand for each value."""
    h = textbytes.mixed(value.astype(np.uint64))
    for shift in (0, 16, 32, 48):
        yield (h >> np.uint64(shift) & np.uint64(bits - 1)).astype(np.int64)


def _frequent(docs: DataFrame, buckets: int, bits: int) -> np.ndarray:
    """A filter of ``buckets`` x ``bits`` bits that all phrases with ``LEAST_COUNT`` occurrences pass."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            prints, n = np.unique(np.concatenate(held), return_counts=True)
            bucket, value = _split(prints, buckets)
            own, begin = np.unique(bucket, return_index=True)
            parts = ([p.tobytes() for p in np.split(x, begin[1:])] for x in (value, np.minimum(n, LEAST_COUNT).astype(np.uint8)))
            return pa.RecordBatch.from_arrays([pa.array(own, pa.int32()), *(pa.array(p, pa.binary()) for p in parts)], ["bucket", "prints", "n"])

        for _, phrases in _slices(batches):
            held += [p.print for p in phrases]
            size += sum(len(p.print) for p in phrases)
            if size > _AT_ONCE:
                yield flush()
                held, size = [], 0
        if size:
            yield flush()

    def add(table: pa.Table) -> pa.Table:
        value, n = (np.concatenate([np.frombuffer(b.as_py(), k) for b in table[c]]) for c, k in (("prints", np.uint32), ("n", np.uint8)))
        order = np.argsort(value)
        value = value[order]
        begin = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        frequent = value[begin][np.add.reduceat(n[order].astype(np.int64), begin) >= LEAST_COUNT]
        part = np.zeros(bits, bool)
        for place in _places(frequent, bits):
            part[place] = True
        return pa.table({"bucket": table["bucket"][:1], "part": pa.array([np.packbits(part).tobytes()], pa.binary())})

    counted = docs.mapInArrow(count, "bucket int, prints binary, n binary")
    parts = stored(counted.groupBy("bucket").applyInArrow(add, "bucket int, part binary"), "phrase_filter")
    whole = np.zeros((buckets, bits // 8), np.uint8)
    for bucket, part in parts.toLocalIterator():
        whole[bucket] = np.frombuffer(part, np.uint8)
    return whole


def _alike(p: _Phrases, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether the phrases at ``one`` and ``other`` have the same bytes."""
    length = p.end[one] - p.start[one]
    same = length == p.end[other] - p.start[other]
    length = np.where(same, length, 0)
    begin = np.cumsum(length) - length
    step = np.arange(int(length.sum())) - np.repeat(begin, length)
    differs = p.data[np.repeat(p.start[one], length) + step] != p.data[np.repeat(p.start[other], length) + step]
    same[np.repeat(np.arange(len(one)), length)[differs]] = False
    return same


def count_phrases(docs: DataFrame) -> DataFrame:
    """``lang, phrase, words, n`` for all phrases of up to ``LONGEST`` words with ``LEAST_COUNT`` occurrences in a language.

    One more row for each language, without a phrase, has its number of words.  ``docs`` has
    ``text`` (null: empty) and ``lang`` (null: ``NO_LANGUAGE``).
    """
    spark = docs.sparkSession
    docs = docs.select("text", "lang")
    buckets = n_buckets(spark)
    bits = min(1 << 14, 1 << (_FILTER_BITS // buckets).bit_length() - 1)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    passes = spark.sparkContext.broadcast(_frequent(docs, buckets, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict[str, Counter[bytes]] = defaultdict(Counter)

        def flush() -> Iterator[pa.RecordBatch]:
            for lang, found in held.items():
                phrase, n = list(found), np.fromiter(found.values(), np.int64, len(found))
                part = np.fromiter((crc32(p) % parts for p in phrase), np.int32, len(n))
                order = np.argsort(part, kind="stable")
                own, begin = np.unique(part[order], return_index=True)
                split = np.split(order, begin[1:])
                lines = pa.array([b"\n".join([phrase[i] for i in at]) for at in split], pa.binary())
                columns = [pa.array(own), pa.repeat(lang, len(own)), lines, pa.array([n[at].tobytes() for at in split], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["part", "lang", "phrases", "n"])
            held.clear()

        for languages, phrases in _slices(batches):
            for words, p in enumerate(phrases, 1):
                if words == 1:
                    for row, n in enumerate(np.bincount(p.row).tolist()):
                        held[languages[row]][b""] += n
                bucket, value = _split(p.print, buckets)
                found = np.ones(len(value), bool)
                for place in _places(value, bits):
                    found &= (passes.value[bucket, place >> 3] >> (7 - (place & 7)).astype(np.uint8) & 1).astype(bool)
                at = np.flatnonzero(found)
                _, first, which, n = np.unique(p.print[at], return_index=True, return_inverse=True, return_counts=True)
                other = np.flatnonzero(~_alike(p, at, at[first[which]]))
                np.subtract.at(n, which[other], 1)
                text = p.data.tobytes()
                for i, times in [*zip(at[first].tolist(), n.tolist(), strict=True), *((i, 1) for i in at[other].tolist())]:
                    held[languages[p.row[i]]][text[p.start[i] : p.end[i]]] += times
            if sum(map(len, held.values())) > _HELD_PHRASES:
                yield from flush()
        yield from flush()

    def add(table: pa.Table) -> pa.Table:
        """The sums of one part of a language's phrases, which travel as lines: no phrase holds a line break."""
        phrase = pc.list_flatten(pc.split_pattern(table["phrases"].cast(pa.string()), "\n"))
        n = np.concatenate([np.frombuffer(b.as_py(), np.int64) for b in table["n"]])
        sums = pa.table({"phrase": phrase, "n": n}).group_by("phrase").aggregate([("n", "sum")])
        sums = sums.filter(pc.or_(pc.greater_equal(sums["n_sum"], LEAST_COUNT), pc.equal(sums["phrase"], "")))
        return pa.table({"lang": pa.repeat(table["lang"][0], len(sums)), "phrase": sums["phrase"], "n": sums["n_sum"]})

    # A task hands over a language's counts for a partition of the shuffle as one row.
    counts = docs.mapInArrow(count, "part int, lang string, phrases binary, n binary")
    counts = counts.groupBy("lang", "part").applyInArrow(add, "lang string, phrase string, n long")
    words = F.size(F.split("phrase", " "))
    return counts.select("lang", F.nullif("phrase", F.lit("")).alias("phrase"), F.when(F.col("phrase") == "", 0).otherwise(words).alias("words"), "n")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def rank_collocations(counts: DataFrame, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score`` for the best ``top`` phrases of every language in ``counts`` (see ``count_phrases``).

    A phrase with ``a`` occurrences is cut into two parts with ``l`` and ``r``; its score is ``2000000 a / (l + r)``, rounded
    down, at the cut where this is least.  Phrases that mostly occur within a longer one are left out.
    """
    known = counts.where("phrase is not null")
    longer = known.where("words >= 3").select("lang", F.split("phrase", " ").alias("w"), "words", F.col("n").alias("held"))
    spans = F.explode(F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> struct(i, k))))"))
    within = longer.select("lang", "w", "held", spans.alias("s")).select("lang", _joined(F.col("w"), F.col("s.i"), F.col("s.k")).alias("phrase"), "held")
    within = within.groupBy("lang", "phrase").agg(F.max("held").alias("held"))
    big = lambda c: F.col(c).cast("decimal(20,0)")
    phrases = known.where("words >= 2").join(within, ["lang", "phrase"], "left")
    phrases = phrases.where(F.col("held").isNull() | (big("held") * 100 < big("n") * HELD_PERCENT))

    w = F.split("phrase", " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "words", F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select("lang", "phrase", "a", "cut", _joined(w, 1, F.col("cut")).alias("left"), _joined(w, F.col("cut") + 1, F.col("words")).alias("right"))
    part = lambda phrase, n: known.select("lang", F.col("phrase").alias(phrase), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.select("lang", "phrase", "a", "least.l", "least.r", "least.score").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    sizes = counts.where("phrase is null").select("lang", "n")
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language in ``documents``."""
    counts = count_phrases(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rank_collocations(stored(counts, "frequent_phrases"))
