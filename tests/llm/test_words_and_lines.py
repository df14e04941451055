"""Shared lines, collocations and spelling variants against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tarmac.llm import line_dedup, phrases, spelling

DOCS = "doc_id long, text string, lang string"


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def lined_documents() -> list[tuple]:
    r = random.Random(1)
    common = ["All rights reserved, any year.", "  all RIGHTS reserved, any year.\t", "Über uns und andere Seiten", "über uns und andere Seiten", "short one", "x" * 20]
    rows = [(i, "\n".join(r.choices([*common, f"a line of its own, number {i}", ""], k=r.randint(1, 150)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "only here, but twice, yes\nonly here, but twice, yes"), (104, "x" * 20 + "\r\n")]
    return rows + [rows[3], (3, "x" * 20 + "\n" + common[0]), (None, common[0] + "\nb"), (None, None)]


def test_shared_lines_stay_in_the_last_document_only(spark):
    rows = lined_documents()
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    number = lambda i: -1 if i is None else i
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(number(doc_id))
    want = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == number(doc_id)]
        want.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    assert any(w[2] for w in want)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("keep", F.lit("a column with a clashing name")).repartition(5)
    got = line_dedup.drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert line_dedup.drop_shared_lines(docs.limit(0)).count() == 0


def test_shared_line_query_covers_the_whole_table(spark, small_dir):
    got = line_dedup.shared_line_removal(spark, small_dir).agg(F.count("*"), F.sum("n_lines")).first()
    texts = spark.read.parquet(f"{small_dir}/documents.parquet").select("text").toPandas()["text"]
    assert tuple(got) == (len(texts), sum((t or "").count("\n") + 1 for t in texts))


def phrase_documents() -> list[tuple]:
    r = random.Random(2)
    words = [f"w{i}" for i in range(25)]
    fixed = ["New York City", "new\t york", "in front of the house", "É É"]
    piece = lambda: " ".join(r.choice([r.choice(words), r.choice(fixed)]) for _ in range(r.randint(1, 9)))
    rows = [(i, "".join(piece() + r.choice([", ", ".\n", " ; ", "!"]) for _ in range(20)), r.choice(["en", "de", None])) for i in range(60)]
    return rows + [(60, None, "en"), (61, "", "fr"), (62, " . , ", None), (63, "one", "fr"), rows[0]]


def test_collocations_equal_counts_of_all_phrases(spark):
    counts, total = defaultdict(Counter), Counter()
    for _, text, lang in phrase_documents():
        lang = lang or "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lower(text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            for k in range(1, 5):
                counts[lang].update(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    want = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            inside = lambda q: len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if len(p) < 2 or a < 30 or any(n >= 30 and 100 * n >= 80 * a and inside(q) for q, n in f.items()):
                continue
            score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found), 1)]
    docs = spark.createDataFrame(phrase_documents(), DOCS).repartition(3)
    got = phrases.rank_collocations(phrases.count_phrases(docs).cache())
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert len(want) > 50
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert phrases.rank_collocations(phrases.count_phrases(docs.limit(0))).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark):
    big = 9_000_000_000_000_000
    rows = [("en", "a b", 2, big), ("en", "a", 1, big + 1), ("en", "b", 1, big), ("en", None, 0, 4 * big)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, words int, n long")
    assert [r["score"] for r in phrases.rank_collocations(counts).collect()] == [2000000 * big // (2 * big + 1)]


def test_colliding_fingerprints_are_told_apart_by_their_bytes():
    data = phrases.np.frombuffer(b"one two one ", phrases.np.uint8)
    at = phrases.np.array
    p = phrases._Phrases(data, at([0, 4, 8]), at([3, 7, 11]), at([0, 0, 0]), at([7, 7, 7]))
    assert phrases._alike(p, at([0, 1, 2]), at([0, 0, 0])).tolist() == [True, False, True]


@pytest.fixture(scope="module")
def vocabulary() -> dict[str, int]:
    r = random.Random(3)
    base = ["balloon", "letter", "aaaaaa", "straßen", "Übermut", "committee"]
    words = {w: r.choice([5, 40, 300, 9000]) for w in base}
    for _ in range(400):
        w = r.choice(list(words))
        i, c = r.randrange(len(w)), r.choice("abltoß")
        w = r.choice([w[:i] + w[i + 1 :], w[:i] + c + w[i:], w[:i] + c + w[i + 1 :]])
        if len(w) >= 6:
            words.setdefault(w, r.choice([5, 5, 6, 25, 26, 130]))
    return words


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_variants_equal_those_of_all_pairs(spark, vocabulary):
    form, want = {}, {}
    for w, n in vocabulary.items():
        others = [o for o in vocabulary if near(w, o)]
        best = min(others, key=lambda o: (-vocabulary[o], o), default=None)
        form[w] = best if best and vocabulary[best] >= 5 * n else None
        want[w] = (n, len(others))
    rows = []
    for w, (n, n_near) in want.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, n_near, vocabulary.get(form[w])))
    assert any(r[1] and r[1] != r[2] for r in rows)
    got = spelling.group_variants(spark.createDataFrame(list(vocabulary.items()), "word string, n long").repartition(4))
    assert sorted(map(tuple, got.collect())) == sorted(rows)
    assert spelling.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_runs_of_letters_of_whole_texts(spark):
    text = "Letters letters, LETTERS-letters_letters2 Éclairs éclairs " + "Éclairs " * 5 + "x" * 40000
    docs = spark.createDataFrame([(1, text), (2, None), (3, ""), (3, "short " * 9)], "doc_id long, text string")
    assert sorted(map(tuple, spelling.count_words(docs).collect())) == [("letters", 5), ("Éclairs", 6)]
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
