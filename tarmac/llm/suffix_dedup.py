"""Remove every byte of a 100-byte string that also starts earlier in the corpus.

All 100-byte windows of the texts are grouped by the least hash of the 24-byte
strings inside them.  Equal windows have equal least hashes, so they meet in one
shard; neighbouring windows mostly share theirs, so a shard holds short segments
of text, and those whose hash occurs once in the corpus need no look.  A shard
sorts the suffixes of its differing segments with numpy (Larsson-Sadakane
refinement), takes the common prefixes of neighbours in that order (Kasai's rule)
and finds the earliest place of every window.  Where one hash has more text than
a shard takes, the next shard looks its windows up in the earlier ones by binary
search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import textbytes
from tarmac.llm.exchange import SCHEMA, brought_together, bucketed, gathered, n_buckets
from tarmac.llm.removal import identified, remaining, remove_spans
from tarmac.llm.storage import stored

LENGTH = 100
_GRAM = 24
#: Bytes of differing segments that are sorted together.
SHARD_BYTES = 1 << 21
_AT_ONCE = 1 << 21


class Segments(NamedTuple):
    text: np.ndarray
    least: np.ndarray  # the hash that the windows share
    start: np.ndarray  # first window, as a byte of the text
    windows: np.ndarray  # how many
    repeats: np.ndarray  # whether the string of that hash may occur twice in it


def _sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = pick(values[:-reach], values[reach:])
        reach *= 2
    return pick(values[: reach - width], values[width - reach :]) if width > reach else values


def segments(data: np.ndarray, offsets: np.ndarray) -> Segments:
    """The runs of neighbouring windows with one least hash, for all texts of a slice."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return Segments(none, none.view(np.uint64), none, none, none.astype(bool))
    at, width = np.arange(len(data) - _GRAM + 1), LENGTH - _GRAM + 1
    grams = textbytes.span_hashes(data, at, at + _GRAM)
    least = _sliding(grams, width, np.minimum)
    pad = np.zeros(width - 1, np.uint64)
    chosen = grams[grams == _sliding(np.concatenate([pad, least, pad]), width, np.maximum)]
    twice = np.unique(chosen[1:][chosen[1:] == chosen[:-1]])
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(least)]
    whole = np.flatnonzero(np.arange(len(least)) + LENGTH <= offsets[text + 1])
    text, least = text[whole], least[whole]
    first = np.flatnonzero(np.append(True, (least[1:] != least[:-1]) | (text[1:] != text[:-1]))[: len(whole)])
    n = np.diff(np.append(first, len(whole)))
    return Segments(text[first], least[first], whole[first] - offsets[text[first]], n, np.isin(least[first], twice))


def suffix_order(data: np.ndarray, length: int) -> np.ndarray:
    """All positions of ``data`` in the order of at least the ``length`` bytes that follow."""
    n = len(data)
    padded = np.append(data, np.zeros(8, np.uint8))
    key = np.zeros(n, np.uint64)
    for j in range(8):
        key = (key << np.uint64(8)) | padded[j : j + n]
    order = np.argsort(key, kind="stable")
    new = np.append(True, key[order][1:] != key[order][:-1])
    rank = np.zeros(n + 1, np.int64)  # the place after the end ranks first
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
    sorted_to = 8
    while sorted_to < length:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero(~alone)
        if not len(open_):
            break
        own = order[open_]
        group, then = rank[own], rank[np.minimum(own + sorted_to, n)]
        by = np.lexsort((then, group))
        order[open_], group, then = own[by], group[by], then[by]
        new[open_] |= np.append(True, (group[1:] != group[:-1]) | (then[1:] != then[:-1]))
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0)) + 1
        sorted_to *= 2
    return order


def common_prefixes(data: np.ndarray, order: np.ndarray, end: np.ndarray) -> np.ndarray:
    """For each place in ``order``, the bytes shared with the one before, within both segments (``end`` by position).

    A prefix shared at one position continues at the next, one byte shorter, so
    only positions whose neighbour does not continue that of the position before
    are compared byte by byte.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    at = np.arange(n)
    fresh = np.ones(n, bool)
    fresh[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] < 0) | (end[1:] != end[:-1])
    fresh[1:] |= end[before[1:]] != end[before[:-1]]
    shared = np.zeros(n, np.int64)
    live = np.flatnonzero(fresh & (before >= 0))
    step = 0
    while len(live):
        i, j = live + step, before[live] + step
        inside = (i < end[live]) & (j < end[before[live]])
        live = live[inside]
        live = live[data[live + step] == data[before[live] + step]]
        step += 1
        shared[live] = step
    source = np.maximum.accumulate(np.where(fresh, at, 0))
    return np.maximum(shared[source] - (at - source), 0)[order]


def repeated_windows(parts: list[bytes], counts: np.ndarray, earlier: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of ``parts`` occur in an earlier part, earlier in their own, or in ``earlier`` shards.

    ``counts`` holds the windows of each part.  Also returns the sorted distinct windows.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    lengths = np.array([len(p) for p in parts])
    begin = np.cumsum(lengths) - lengths
    end = np.repeat(begin + lengths, lengths)
    order = suffix_order(data, LENGTH)
    order = order[order + LENGTH <= end[order]]
    full = np.zeros(len(data), np.int64) - 1
    full[order] = np.arange(len(order))
    shared = _neighbours(data, order, end)
    group = np.cumsum(shared < LENGTH) - 1
    first = np.full(group[-1] + 1, len(data)) if len(group) else np.zeros(0, np.int64)
    np.minimum.at(first, group, order)
    windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[first] if len(first) else np.zeros((0, LENGTH), np.uint8)
    windows = np.ascontiguousarray(windows).view(f"S{LENGTH}").ravel()
    seen = np.zeros(len(first), bool)
    for old in earlier:
        place = np.minimum(np.searchsorted(old, windows), len(old) - 1)
        seen |= old[place] == windows
    again = np.zeros(len(data), bool)
    again[order] = (order != first[group]) | seen[group]
    starts = np.repeat(begin - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
    return again[starts], windows


def _neighbours(data: np.ndarray, order: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Common prefixes along ``order``, which may leave out positions."""
    rest = np.ones(len(data), bool)
    rest[order] = False
    shared = common_prefixes(data, np.append(order, np.flatnonzero(rest)), end)
    return shared[: len(order)]


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans to remove, given segments in the order of hash, document and start."""
    found: list[tuple[int, int, int, int]] = []
    waiting: list[tuple] = []  # differing segments of whole hashes, to be sorted together

    def sort(rows: list[tuple], earlier: list[np.ndarray]) -> np.ndarray:
        counts = np.array([r[3] for r in rows])
        again, windows = repeated_windows([r[4] for r in rows], counts, earlier)
        owner = np.repeat(np.arange(len(rows)), counts)[again]
        place = np.arange(counts.sum())[again] - (np.cumsum(counts) - counts)[owner]
        cut = np.flatnonzero((np.diff(owner) != 0) | (np.diff(place) != 1)) + 1
        for i, j in zip(np.append(0, cut), np.append(cut, len(owner)) - 1, strict=True) if len(owner) else ():
            doc_id, text_hash, start, *_ = rows[owner[i]]
            found.append((doc_id, text_hash, start + int(place[i]), start + int(place[j]) + LENGTH))
        return windows

    def close(differing: list[tuple], earlier: list[np.ndarray]) -> None:
        """Every segment of a hash has been seen."""
        if earlier and differing:
            sort(differing, earlier)
        elif len(differing) > 1 or differing and _repeats_inside(differing[0][4]):
            waiting.extend(differing)

    last, known, differing, earlier, size = None, set(), [], [], 0
    for batch in batches:
        for *row, least in zip(*(batch[c].to_pylist() for c in (*SEGMENT, "least")), strict=True):
            if least != last:
                close(differing, earlier)
                last, known, differing, earlier, size = least, set(), [], [], 0
            doc_id, text_hash, start, n, text = row
            digest = text if len(text) < 32 else hashlib.blake2b(text, digest_size=16).digest()
            if digest in known:
                found.append((doc_id, text_hash, start, start + n + LENGTH - 1))
                continue
            known.add(digest)
            differing.append(row)
            size += len(text)
            if size > SHARD_BYTES:
                earlier.append(sort(differing, earlier))
                differing, size = [], 0
        if sum(len(r[4]) for r in waiting) > SHARD_BYTES:
            sort(waiting, [])
            waiting.clear()
        if found:
            yield _span_batch(found)
            found.clear()
    close(differing, earlier)
    if waiting:
        sort(waiting, [])
    yield _span_batch(found)


SEGMENT = ("doc_id", "text_hash", "start", "windows", "bytes")


def _span_batch(spans: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = zip(*spans, strict=True) if spans else ((),) * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "text_hash", "start", "end"])


def _repeats_inside(text: bytes) -> bool:
    """Whether some 24-byte string occurs twice; without one no window does."""
    n = len(text) - _GRAM + 1
    return len({text[i : i + _GRAM] for i in range(n)}) < n


def _recurring(docs: DataFrame) -> DataFrame:
    """``text_hash, hashes``: of each text, the least hashes that may stand for a repeated window."""
    buckets = n_buckets(docs.sparkSession)
    kind = [("least", "<u8"), ("text", "<i8"), ("twice", "?")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, seen = [], 0, set()

        for batch in batches:
            hashes = batch["text_hash"].to_numpy()
            for at, data, offsets in textbytes.slices(batch["text"]):
                own = hashes[at : at + len(offsets) - 1]
                new = np.array([h not in seen and not seen.add(h) for h in own.tolist()], bool)
                found = segments(data, offsets)
                order = np.lexsort((found.least, found.text))
                text, least, repeats = found.text[order], found.least[order], found.repeats[order]
                first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (least[1:] != least[:-1]))[: len(text)])
                e = np.zeros(len(first), kind)
                e["least"], e["text"] = least[first], own[text[first]]
                e["twice"] = (np.diff(np.append(first, len(text))) > 1) | repeats[first]
                held.append(e[new[text[first]]])
                size += len(held[-1])
            if size > _AT_ONCE:
                e = np.concatenate(held)
                yield bucketed(e, e["least"], buckets)
                held, size, seen = [], 0, set()
        if size:
            e = np.concatenate(held)
            yield bucketed(e, e["least"], buckets)

    def recur(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = gathered(batches, kind)
        if not len(e):
            return
        e = e[np.lexsort((e["text"], e["least"]))]
        same = e["least"][1:] == e["least"][:-1]
        e = e[np.append(True, ~same | (e["text"][1:] != e["text"][:-1]))]
        same = e["least"][1:] == e["least"][:-1]
        e = e[np.append(False, same) | np.append(same, False) | e["twice"]]
        e = e[np.argsort(e["text"], kind="stable")]
        text, begin = np.unique(e["text"], return_index=True)
        for at in range(0, len(text), 10_000):
            ends = np.append(begin, len(e))[at : at + 10_001]
            lists = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), pa.array(e["least"][ends[0] : ends[-1]].view(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(text[at : at + 10_000]), lists], ["text_hash", "hashes"])

    spread = brought_together(docs.select("text_hash", "text").mapInArrow(index, SCHEMA))
    found = spread.mapInArrow(recur, "text_hash long, hashes array<long>")
    return found.groupBy("text_hash").agg(F.flatten(F.collect_list("hashes")).alias("hashes"))


def _cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of the listed hashes, with their bytes."""
    for batch in batches:
        hashes = batch["hashes"].to_pylist()
        for at, data, offsets in textbytes.slices(batch["text"]):
            found, raw = segments(data, offsets), data.tobytes()
            ends = np.searchsorted(found.text, np.arange(len(offsets)))
            chosen = [
                a + np.flatnonzero(np.isin(found.least[a:b].view(np.int64), hashes[at + i]))
                for i, (a, b) in enumerate(zip(ends[:-1], ends[1:], strict=True))
            ]
            own = np.concatenate(chosen)
            begin = offsets[found.text[own]] + found.start[own]
            end = begin + found.windows[own] + LENGTH - 1
            row = pa.array(at + found.text[own])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(row), batch["text_hash"].take(row), pa.array(found.start[own]), pa.array(found.windows[own])]
                + [pa.array([raw[a:b] for a, b in zip(begin.tolist(), end.tolist(), strict=True)], pa.binary())]
                + [pa.array(found.least[own].view(np.int64))],
                [*SEGMENT, "least"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``text_hash, text, spans``: the first document of each text that repeats earlier strings.

    ``docs`` has the columns of ``identified``; ``spans`` lists ``start, end`` of repeated windows in bytes, and may overlap.
    """
    first = docs.groupBy("text_hash").agg(F.min("doc_id").alias("first_id"))
    recurring = stored(_recurring(docs).join(first, "text_hash"), "recurring_hashes")
    same = (docs["text_hash"] == recurring["text_hash"]) & docs["doc_id"].eqNullSafe(recurring["first_id"])
    texts = docs.join(recurring, same).select(docs["doc_id"], docs["text_hash"], "text", "hashes").dropDuplicates(["text_hash"])
    texts = stored(texts, "recurring_texts")
    cut = texts.mapInArrow(_cut_segments, "doc_id long, text_hash long, start long, windows long, bytes binary, least long")
    by_place = cut.repartition("least").sortWithinPartitions("least", F.asc_nulls_last("doc_id"), "start")
    spans = by_place.mapInArrow(_spans, "doc_id long, text_hash long, start long, end long")
    per_text = spans.groupBy("text_hash").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    return texts.join(per_text, "text_hash").select("text_hash", "text", "spans")


def remove_repeated_strings(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` for every row of ``docs`` (``doc_id, text``).

    A null text is empty.  Of equal texts the one with the smallest id is the
    earliest, a null id being the last; rows that repeat both id and text are one
    document and get equal results.
    """
    docs = identified(docs)
    return remaining(docs, remove_spans(repeated_spans(docs)), copy_bytes=LENGTH)


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What repeated strings leave of every document."""
    return remove_repeated_strings(spark.read.parquet(f"{data_dir}/documents.parquet"))
