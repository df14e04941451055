"""Group spelling variants: words one edit apart, each led to a much more frequent form.

Every word gets a terminator and is rotated to all its positions.  Two words that differ in one replaced
character have rotations that end in it and are equal before it; where a character is inserted, the shorter
word's rotation is what comes before it.  So the edited character is skipped as the last one of a
rotation, near words share the rest, and after sorting they stand together.  Such a group holds one word
for each letter at most, however large the vocabulary is.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LENGTH = 6
LEAST_COUNT = 5
#: A word's form is at least so many times as frequent.
RATIO = 5
_END = "$"
_TO_LOWER = {c: c + 32 for c in range(65, 91)}
_HELD_WORDS = 1 << 18


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` for all runs of letters in the texts of ``docs`` that have the least length and count.

    Only A-Z are lower-cased.  Null texts have no words; a repeated row counts again.  Only the column ``text`` is read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])
            held.clear()
            return out

        for batch in batches:
            for text in batch["text"]:
                for run, n in Counter(RUN.findall(text.as_py() or "")).items():
                    if len(run) >= LEAST_LENGTH:
                        held[run.lower() if run.isascii() else run.translate(_TO_LOWER)] += n
                if len(held) > _HELD_WORDS:
                    yield flush()
        yield flush()

    words = docs.select("text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def near_words(words: DataFrame) -> DataFrame:
    """``word, n_near, best``: how many words of ``words`` (``word, n``) are one edit away, and ``(n, word)`` of the most frequent.

    Words without a near one are left out; of equally frequent ones the first in code-point order is the best.
    """
    before = lambda i: F.substring(F.col("word"), F.lit(1), i - 1)
    after = lambda i: F.substring(F.col("word"), i, F.length("word"))
    letter = lambda i: F.substring(F.col("word"), i, F.lit(1))
    # Leaving out any letter of "ll" gives the same word: only the first one counts.
    skipping = lambda i: F.struct(
        F.concat(after(i + 1), F.lit(_END), before(i)).alias("rest"), letter(i).alias("skipped"), ((i == 1) | (letter(i) != letter(i - 1))).alias("counts")
    )
    whole = lambda i: F.struct(F.concat(after(i), F.lit(_END), before(i)).alias("rest"), F.lit("").alias("skipped"), F.lit(True).alias("counts"))
    places = F.sequence(F.lit(1), F.length("word"))
    rotations = F.concat(F.transform(places, skipping), F.transform(F.sequence(F.lit(1), F.length("word") + 1), whole))
    rotated = words.select("word", "n", F.explode(rotations).alias("r")).select("word", "n", "r.*").repartitionByRange("rest")

    group = F.collect_list(F.struct((-F.col("n")).alias("order"), "word", "skipped", "counts")).over(Window.partitionBy("rest"))
    replaced = lambda o: (o["skipped"] != "") & (F.col("skipped") != "")
    others = F.filter("together", lambda o: (o["word"] != F.col("word")) & (replaced(o) | (o["counts"] & F.col("counts"))))
    near = rotated.withColumn("together", group).where("size(together) > 1").select("word", others.alias("near")).where("size(near) > 0")
    best = F.array_min(F.transform("near", lambda o: F.struct(o["order"].alias("order"), o["word"].alias("word"))))
    near = near.groupBy("word").agg(F.sum(F.size("near")).alias("n_near"), F.min(best).alias("best"))
    return near.select("word", "n_near", F.struct((-F.col("best.order")).alias("n"), F.col("best.word").alias("word")).alias("best"))


def _with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``, found by following ``form``; each step doubles the distance, and counts grow too fast for long chains."""
    ends = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "spelling_forms")
    while True:
        onward = ends.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = stored(ends.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        ends = step.select("word", "root")
        if step.where("moved").isEmpty():
            return words.join(ends, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_variants(words: DataFrame) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once).

    The form is the most frequent near word if it is ``RATIO`` times as frequent, else
    null; the root is where forms lead to, the word itself if it has none.
    """
    words = stored(words.select("word", "n"), "vocabulary")
    known = F.col("best.n") >= F.col("n") * RATIO
    formed = words.join(near_words(words), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(known, F.col("best.word")).alias("form"),
        F.when(known, F.col("best.n")).alias("form_n"),
    )
    return _with_roots(stored(formed, "near_words")).select("word", "form", "root", "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame) -> DataFrame:
    """The variants among all words of ``docs`` (column ``text``), as in ``group_variants``."""
    return group_variants(count_words(docs))
