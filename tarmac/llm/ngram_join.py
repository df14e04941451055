"""Link documents whose sets of 5-word shingles have a Jaccard similarity of 0.75 or more.

Shingles are ordered from rare to frequent, by how many documents are seen to share them.  Of a set of ``n`` shingles at most
``n - ceil(0.75 n)`` are missing in a similar one, so two similar sets share a
signature built from a prefix of one shingle more.  Rare shingles are signatures
of their own.  Frequent ones, which copies of one text or passage share, are
divided into cells and indexed as pairs within a cell; as one match per cell may then go
unseen, the prefix is extended by one shingle for every cell it touches.
Documents that share a signature are verified on their whole texts, first with the leader of
their group.  Members of a large group that differ from its leader are indexed again, by what the leader lacks.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import textbytes
from tarmac.llm.components import connected_components
from tarmac.llm.exchange import SCHEMA, brought_together, bucketed, gathered, n_buckets
from tarmac.llm.storage import stored

WIDTH = 5
PERCENT = 75
#: A shingle is frequent when this many documents are seen to share it; a group is large beyond as many members.
FREQUENT = 50
#: Counts are kept for at most so many shingles, the most frequent ones; results do not depend on it.
COUNTED_SHINGLES = 1 << 18
_AT_ONCE = 1 << 20


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, int, np.ndarray]]:
    """Batch, row, key and shingle set of every document; equal sets have equal keys."""
    for batch in batches:
        for at, data, offsets in textbytes.slices(batch["text"]):
            for i, s in enumerate(textbytes.shingle_sets(data, offsets, WIDTH), at):
                yield batch, i, int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True), s


def bitmap(s: np.ndarray) -> bytes:
    """The shingles of a set as bits, four or more for each shingle; their number is a power of two."""
    bits = np.zeros(max(8, 4 << len(s).bit_length()), bool)
    bits[(s & np.uint64(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def may_be_similar(n: int, x: bytes, m: int, y: bytes) -> bool:
    """Whether two sets of ``n`` and ``m`` shingles can be similar, given their bitmaps; never wrongly False."""
    a, b = int.from_bytes(x, "little"), int.from_bytes(y, "little")
    size = 8 * min(len(x), len(y))
    while a >> size or b >> size:  # fold the larger one: it is less than four times the other, or the sizes differ too much
        a, b = a >> size | a & ((1 << size) - 1), b >> size | b & ((1 << size) - 1)
    # A common bit stands for one common shingle, and for more only where several shingles of both sets share it.
    most = (a & b).bit_count() + min(n - a.bit_count(), m - b.bit_count())
    return 100 * most >= PERCENT * (n + m - most)


def repeated(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that several of ``sets`` hold, and in how many; empties the list, so that there is one copy of them at a time."""
    every = np.concatenate([np.zeros(0, np.uint64), *sets])
    sets.clear()
    every.sort()
    again = np.zeros(len(every) + 1, bool)
    np.equal(every[1:], every[:-1], out=again[1:-1])
    first, last = np.flatnonzero(again[1:] & ~again[:-1]), np.flatnonzero(again[:-1] & ~again[1:])
    return every[first].view(np.int64), last - first + 1


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per document, and counts of the shingles that several different texts of a stretch share."""
    seen: set[int] = set()
    held, size, docs = [], 0, []

    def flush() -> pa.RecordBatch:
        shingle, n = repeated(held)
        ids, hashes, keys, sizes, bitmaps = zip(*docs, strict=True) if docs else ((),) * 5
        pad = lambda values, before, after, kind: pa.array([None] * before + list(values) + [None] * after, kind)
        k, m = len(docs), len(shingle)
        return pa.RecordBatch.from_arrays(
            [pad(v, 0, m, pa.int64()) for v in (ids, hashes, keys, sizes)]
            + [pad(bitmaps, 0, m, pa.binary())]
            + [pad(v.tolist(), k, 0, pa.int64()) for v in (shingle, n)],
            ["doc_id", "text_hash", "key", "n_shingles", "bitmap", "shingle", "n"],
        )

    for batch, i, key, s in _sets(batches):
        docs.append((batch["doc_id"][i].as_py(), batch["text_hash"][i].as_py(), key, len(s), None if key in seen else bitmap(s)))
        if key not in seen:
            seen.add(key)
            held.append(s)
            size += len(s)
        if size > 4 * _AT_ONCE:
            yield flush()
            held, size, docs, seen = [], 0, [], set()
    yield flush()


def signatures(s: np.ndarray, frequency: np.ndarray) -> np.ndarray:
    """The signatures of a shingle set; ``frequency`` is 0 for shingles that no other document is known to share."""
    n = len(s)
    need = n - math.ceil(PERCENT * n / 100) + 1
    order = np.lexsort((s, frequency))
    s, frequency = s[order], frequency[order]
    rare = s[frequency < FREQUENT][:need]
    need -= len(rare)
    if need <= 0 or n < 3:  # sets of one or two shingles are similar only if equal
        return rare
    common = s[frequency >= FREQUENT]
    out = [rare]
    # The smaller of two similar sets decides on the number of cells.
    for level in range((math.ceil(PERCENT * n / 100)).bit_length(), n.bit_length() + 1):
        cells = max(1, (1 << level) // 8)
        cell = textbytes.mixed(common) % np.uint64(cells)
        new = np.zeros(len(cell), bool)
        new[np.unique(cell, return_index=True)[1]] = True
        size = int(np.searchsorted(np.cumsum(~new), need)) + 1
        order = np.argsort(cell[:size], kind="stable")
        own, token = cell[:size][order], common[:size][order]
        for step in range(1, size):
            same = np.flatnonzero(own[step:] == own[:-step])
            if not len(same):
                break
            pair = textbytes.mixed(token[same] * np.uint64(3) + textbytes.mixed(token[same + step]))
            out.append(pair + np.uint64(level))
    return np.concatenate(out)


def _shared_signatures(docs: DataFrame, common: np.ndarray, frequency: np.ndarray) -> DataFrame:
    """``members, leader, leader_rare, key`` for the documents that share a signature.

    Of the signatures that the same documents share, a task keeps one.  The leader is the
    document with the fewest rare shingles: the likeliest original of a group of edited copies.
    """
    buckets = n_buckets(docs.sparkSession)
    kind = [("signature", "<u8"), ("key", "<i8"), ("rare", "<u2")]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held, keys, rare, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            lengths = [len(h) for h in held]
            entry = np.zeros(sum(lengths), kind)
            entry["signature"] = np.concatenate(held)
            entry["key"], entry["rare"] = np.repeat(keys, lengths), np.repeat(rare, lengths)
            return bucketed(entry, entry["signature"], buckets)

        for _, _, key, s in _sets(batches):
            if key in seen or not len(s):
                continue
            seen.add(key)
            place = np.minimum(np.searchsorted(common, s), max(len(common) - 1, 0))
            known = np.where(common[place] == s, frequency[place], 0) if len(common) else np.zeros(len(s), np.int64)
            held.append(signatures(s, known))
            keys.append(key)
            rare.append(int(65535 * (known < 2).mean()))
            size += len(held[-1])
            if size > _AT_ONCE:
                yield flush()
                held, keys, rare, size = [], [], [], 0
        if held:
            yield flush()

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = gathered(batches, kind)
        if not len(e):
            return
        e = e[np.lexsort((e["key"], e["rare"], e["signature"]))]
        e = e[np.append(True, (e["signature"][1:] != e["signature"][:-1]) | (e["key"][1:] != e["key"][:-1]))]
        begin = np.flatnonzero(np.append(True, e["signature"][1:] != e["signature"][:-1]))
        n = np.diff(np.append(begin, len(e)))
        members = np.add.reduceat(textbytes.mixed(e["key"].view(np.uint64)), begin)
        first = np.zeros(len(begin), bool)
        first[np.unique(members, return_index=True)[1]] = True
        chosen = first & (n > 1)
        rows = np.repeat(chosen, n)
        leader, leader_rare = np.repeat(e["key"][begin], n), np.repeat(e["rare"][begin], n).astype(np.int32)
        group = np.repeat(members, n).view(np.int64)
        for at in range(0, int(rows.sum()), 100_000):
            own = np.flatnonzero(rows)[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(x[own]) for x in (group, leader, leader_rare, e["key"])], ["members", "leader", "leader_rare", "key"])

    return brought_together(docs.select("text").mapInArrow(index, SCHEMA)).mapInArrow(gather, "members long, leader long, leader_rare int, key long").distinct()


def _linked(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of keys whose shingle sets are similar.

    Bitmaps rule out most others, then the exact overlap decides.  The pairs that bitmaps leave are
    written in between: a task that did both would hold two Python workers, which keep their memory.
    """

    def filter_pairs(n: pa.Array, x: pa.Array, m: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array([may_be_similar(*(v.as_py() for v in row)) for row in zip(n, x, m, y, strict=True)], pa.bool_())

    may = F.arrow_udf(filter_pairs, "boolean")
    for side in ("a", "b"):
        pairs = pairs.join(sketches.select(F.col("key").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("n_shingles", "bitmap", "row"))), side)
    close = F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * PERCENT
    pairs = pairs.where(close).where(may("n_shingles_a", "bitmap_a", "n_shingles_b", "bitmap_b"))
    pairs = stored(pairs.select("a", "b", "row_a", "row_b"), "close_pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(256)
        def shingles(text: str) -> np.ndarray:
            (_, data, offsets), *_ = textbytes.slices(pa.array([text], pa.string()))
            return textbytes.shingle_sets(data, offsets, WIDTH)[0]

        for batch in batches:
            linked = []
            for a, b in zip(batch["text_a"], batch["text_b"], strict=True):
                x, y = shingles(a.as_py()), shingles(b.as_py())
                both = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * both >= PERCENT * (len(x) + len(y) - both))
            linked = pa.array(linked, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch["a"].filter(linked), batch["b"].filter(linked)], ["a", "b"])

    for side in ("a", "b"):
        pairs = pairs.join(texts.select(F.col("row").alias(f"row_{side}"), F.col("text").alias(f"text_{side}")), f"row_{side}")
    return pairs.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _unsettled(groups: DataFrame, part: DataFrame) -> DataFrame:
    """The groups whose documents lie in several components, with the components of each document and its leader."""
    for column, name in (("key", "component"), ("leader", "leader_component")):
        own = part.select(F.col("node").alias(column), F.col("component").alias("found"))
        groups = groups.join(own, column, "left").withColumn(name, F.coalesce("found", column)).drop("found")
    split = groups.groupBy("members").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    return groups.join(split.select("members"), "members")


def _beside_leader(members: DataFrame, sketches: DataFrame, texts: DataFrame, common: np.ndarray, frequency: np.ndarray) -> DataFrame:
    """``leader, key, component, led, n, n_leader, both, outside`` for every member of large groups.

    ``both`` counts the shingles that a member shares with its leader.  ``outside`` is the prefix of
    its other shingles, rare ones first, of which a similar member has one as well (see ``_across``).
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(256)
        def shingles(text: str) -> np.ndarray:
            (_, data, offsets), *_ = textbytes.slices(pa.array([text], pa.string()))
            return textbytes.shingle_sets(data, offsets, WIDTH)[0]

        for batch in batches:
            n, n_leader, both, outside = [], [], [], []
            for of_leader, own in zip(batch["text_leader"], batch["text_key"], strict=True):
                x, y = shingles(own.as_py()), shingles(of_leader.as_py())
                rest = np.setdiff1d(x, y, assume_unique=True)
                t = len(x) - len(rest)
                place = np.minimum(np.searchsorted(common, rest), max(len(common) - 1, 0))
                known = np.where(common[place] == rest, frequency[place], 0) if len(common) else np.zeros(len(rest), np.int64)
                size = len(x) - max(t + 1, math.ceil(PERCENT * len(x) / 100)) + 1
                n.append(len(x))
                n_leader.append(len(y))
                both.append(t)
                outside.append(rest[np.lexsort((rest, known))][: max(size, 0)].view(np.int64))
            new = [pa.array(n, pa.int64()), pa.array(n_leader, pa.int64()), pa.array(both, pa.int64()), pa.array(outside, pa.list_(pa.int64()))]
            kept = ["leader", "key", "component", "led"]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + new, [*kept, "n", "n_leader", "both", "outside"])

    for side in ("leader", "key"):
        members = members.join(sketches.select(F.col("key").alias(side), F.col("row").alias(f"row_{side}")), side)
    for side in ("leader", "key"):
        members = members.join(texts.select(F.col("row").alias(f"row_{side}"), F.col("text").alias(f"text_{side}")), f"row_{side}")
    schema = "leader long, key long, component long, led boolean, n long, n_leader long, both long, outside array<long>"
    return members.select("leader", "key", "component", "led", "text_leader", "text_key").mapInArrow(compare, schema)


def _across(groups: DataFrame, sketches: DataFrame, texts: DataFrame, common: np.ndarray, frequency: np.ndarray) -> DataFrame:
    """Pairs ``a, b`` that hold all links between different components of one group.

    Small groups give their pairs.  In a large one, take two similar members ``x`` and ``y`` of different components.
    One of them, ``x``, is not in the leader's component, so it is not similar to the leader.  If ``x`` and ``y`` share nothing
    that the leader lacks, they share at most what each shares with the leader, which is
    enough only if ``y`` is smaller than the leader.  So the first join matches members by a
    shingle that the leader lacks, and the second one by the sizes that ``y`` may have.
    """
    led = (F.col("component") == F.col("leader_component")).alias("led")
    members = stored(groups.select("leader", "key", "component", led).distinct(), "open_members")
    size = members.groupBy("leader").agg(F.count("*").alias("size"))
    small = members.join(size.where(F.col("size") <= FREQUENT), "leader").join(sketches.select("key", F.col("n_shingles").alias("n")), "key")
    x, y = small.alias("x"), small.alias("y")
    close = (F.col("x.n") * 100 >= F.col("y.n") * PERCENT) & (F.col("y.n") * 100 >= F.col("x.n") * PERCENT)
    few = x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.component") < F.col("y.component")) & close)

    large = members.join(size.where(F.col("size") > FREQUENT).select("leader"), "leader")
    large = stored(_beside_leader(large, sketches, texts, common, frequency), "beside_leader")
    apart = F.col("x.component") != F.col("y.component")
    columns = ["leader", "key", "component", "led", "n"]
    outside = large.select(*columns, F.explode("outside").alias("shingle"))
    x, y = outside.where("not led").alias("x"), outside.alias("y")
    by_shingle = x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.shingle") == F.col("y.shingle")) & apart & close)
    # Similar sets of n and m shingles share PERCENT / (100 + PERCENT) of n + m or more.
    least, most = F.ceil(F.col("n") * PERCENT / 100), F.floor(F.col("both") * (100 + PERCENT) / PERCENT) - F.col("n")
    sizes = large.where("not led").where(least <= most).select(*columns, F.explode(F.sequence(least, most)).alias("wanted"))
    x, y = sizes.alias("x"), large.where("n < n_leader").alias("y")
    enough = F.col("y.both") * (100 + PERCENT) >= (F.col("x.n") + F.col("y.n")) * PERCENT
    by_size = x.join(y, (F.col("x.leader") == F.col("y.leader")) & (F.col("x.wanted") == F.col("y.n")) & apart & enough)
    pair = [F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b")]
    return few.select(pair).union(by_shingle.select(pair)).union(by_size.select(pair)).distinct()


def _components(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_shingles, component`` for every row of ``docs``; rows without shingles share one component."""
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    profile = stored(
        docs.mapInArrow(_profile, "doc_id long, text_hash long, key long, n_shingles long, bitmap binary, shingle long, n long"), "shingle_profile"
    )
    shared = profile.where("shingle is not null").groupBy("shingle").agg(F.sum("n").cast("int").alias("n"))
    top = shared.orderBy(F.desc("n"), "shingle").limit(COUNTED_SHINGLES).toArrow()
    common = top["shingle"].to_numpy().view(np.uint64)
    order = np.argsort(common)
    common, frequency = common[order], top["n"].to_numpy()[order]
    groups = stored(_shared_signatures(docs, common, frequency), "signature_groups")

    rows = profile.where("key is not null").select("doc_id", "text_hash", "key", "n_shingles")
    one = rows.groupBy("key").agg(F.min(F.struct("text_hash", "doc_id")).alias("one"))
    sketches = profile.where("bitmap is not null").select("key", "n_shingles", "bitmap").dropDuplicates(["key"])
    wanted = groups.select("key").distinct().join(one, "key").select("key", F.xxhash64("one.doc_id", "one.text_hash").alias("row"))
    sketches = stored(sketches.join(wanted, "key"), "candidate_bitmaps", by="key")
    # Texts are by far the largest rows: they are shuffled once, by their row, and stay where that puts them.
    texts = docs.select(F.xxhash64("doc_id", "text_hash").alias("row"), "text").join(sketches.select("row"), "row")
    texts = stored(texts.dropDuplicates(["row"]), "candidate_texts", by="row")

    # Each document is first compared with one leader, then with those of all groups that this leaves
    # in several components, and at last, in groups that still are, with documents of other components.
    best = groups.where("key != leader").groupBy("key").agg(F.min(F.struct("leader_rare", "leader")).alias("best"))
    links = stored(_linked(best.select(F.col("best.leader").alias("a"), F.col("key").alias("b")), sketches, texts), "links_to_best")
    part = connected_components(links)
    led = _unsettled(groups, part).where("component != leader_component").select(F.col("leader").alias("a"), F.col("key").alias("b"))
    links = links.union(stored(_linked(led.distinct(), sketches, texts), "links_to_leaders"))
    part = connected_components(links)
    rest = stored(_across(_unsettled(groups, part), sketches, texts, common, frequency), "pairs_across")
    whole = connected_components(stored(links.union(_linked(rest, sketches, texts)), "all_links"))

    grouped = rows.join(whole.withColumnRenamed("node", "key"), "key", "left")
    return grouped.select("doc_id", "text_hash", "n_shingles", F.coalesce("component", "key").alias("component"))


def link_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` that links reach.  Null, empty and
    wordless texts have no shingles and stand alone; rows with equal texts are
    always in one component; a null ``doc_id`` counts only where its whole component has no other.
    """
    grouped = _components(docs)
    first = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return grouped.join(first, "component").select("doc_id", "n_shingles", alone.alias("component_id"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str | None = None) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each component one row stays.

    It is the row of the smallest ``doc_id``; a row without an id stays only where its component has
    no other, and among different texts with one id the hash decides.  So a version of every
    text is kept.  Rows without words are no duplicates of each other: all stay, but for exact repeats.
    """
    grouped = _components(docs)
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = grouped.where("n_shingles > 0").groupBy("component").agg(F.min(row).alias("kept")).select("kept.doc_id", "kept.text_hash")
    kept = kept.union(grouped.where("n_shingles = 0").select("doc_id", "text_hash").distinct())
    kept = stored(kept, "kept_rows")
    row = max(docs.columns, key=len) + "_row"  # a name that no column has
    hashed = docs.withColumn(row, F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64("text")))
    kept = kept.select(F.xxhash64("doc_id", "text_hash").alias(row))
    return hashed.join(kept, row, "left_semi").dropDuplicates([row]).select(docs.columns)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of the whole ``documents`` table."""
    return link_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
