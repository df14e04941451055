"""The corpus operators against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tarmac.llm import chunk_dedup, co_training, decontamination, html_text, ngram_join, packing, personal_data, quality_rules, secret_scan, suffix_dedup, textbytes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 8))) for _ in range(n)) + "."


def edited(text: str, seed: int, share: float) -> str:
    r = random.Random(seed)
    return " ".join("zz" + w if r.random() < share else w for w in text.split(" "))


def odd_texts() -> list[tuple]:
    """Copies, edited copies, a shared passage, nulls, empty, blank, short, repeated and very long texts."""
    base, passage = prose(1, 150), prose(2, 60)
    texts = [base, base, *(edited(base, s, 0.02) for s in range(60)), base.upper(), *(prose(s, 40) + "\n" + passage + " " + prose(-s, 50) for s in range(10, 16))]
    texts += [None, "", " \t\n", "one", "One", "one two three", "é ü ß " * 30, "und " * 120, "ab" * 90, prose(5, 9000), prose(6, 30) + " " + base]
    return [(i, t) for i, t in enumerate(texts)] + [(0, base), (7, "another text with a repeated id")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_texts(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None) -> frozenset:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def large_group() -> list[tuple]:
    """Many edited copies of one text, some too far from it but close to each other, some cut short or drawn out."""
    base = prose(3, 160)
    texts = [base, *(edited(base, s, 0.01 + 0.001 * s) for s in range(70))]
    for s in range(100, 112):
        far = edited(base, s, 0.05)
        texts += [far, edited(far, -s, 0.01), " ".join(far.split(" ")[: 100 + 4 * (s - 100)]), far + " " + prose(s, 12)]
    texts += [" ".join(base.split(" ")[k : 160 - k]) for k in range(2, 30, 3)]
    return list(enumerate(texts))


@pytest.mark.parametrize("rows", [odd_texts(), large_group()], ids=["odd texts", "large group"])
def test_components_are_those_of_all_pairs(spark, nothing, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(r[0] for r, h in zip(rows, group) if h == g) for g in group}
    want = sorted((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    assert sorted(map(tuple, ngram_join.link_documents(docs).collect())) == want
    assert ngram_join.link_documents(nothing).count() == 0


def test_one_version_of_every_text_stays(spark, nothing):
    a, b, c = prose(41, 60), prose(42, 60), prose(43, 60)
    rows = [(1, a), (1, b), (2, b + " more"), (3, a), (3, a), (None, c), (None, c + " more"), (None, a), (4, None), (5, ""), (5, "")]
    docs = spark.createDataFrame([(*r, 0) for r in rows], DOCS + ", text_hash int")
    out = ngram_join.keep_one_of_each_group(spark, docs)
    assert out.columns == docs.columns
    kept = [(r.doc_id, r.text) for r in out.collect()]
    named = [r for r in kept if r[0] is not None]
    assert sorted(named, key=str) == sorted([(1, a), (1, b), (4, None), (5, "")], key=str)
    assert len(kept) == 5 and [r for r in kept if r[0] is None][0][1] in (c, c + " more")
    assert ngram_join.keep_one_of_each_group(spark, nothing).count() == 0


def test_tasks_that_compare_texts_hold_one_python_worker(spark, capsys):
    texts = [prose(1, 60), edited(prose(1, 60), 2, 0.02), prose(3, 60)]
    sets = [textbytes.shingle_sets(*list(textbytes.slices(pa.array([t])))[0][1:], ngram_join.WIDTH)[0] for t in texts]
    sketches = [(k, len(s), bytearray(ngram_join.bitmap(s)), k + 10) for k, s in enumerate(sets)]
    sketches = spark.createDataFrame(sketches, "key long, n_shingles long, bitmap binary, row long")
    rows = spark.createDataFrame([(k + 10, t) for k, t in enumerate(texts)], "row long, text string")
    linked = ngram_join._linked(spark.createDataFrame([(0, 1), (0, 2)], "a long, b long"), sketches, rows)
    linked.explain("simple")
    assert len(re.findall(r"ArrowEvalPython|MapInArrow", capsys.readouterr().out)) == 1
    assert linked.collect() == [(0, 1)]


def test_bitmaps_never_rule_out_similar_sets():
    r = np.random.default_rng(3)
    for _ in range(300):
        x = np.unique(r.integers(0, 2**63, r.integers(3, 90), dtype=np.uint64))
        y = np.unique(np.concatenate([r.choice(x, int(len(x) * r.uniform(0.7, 1)), replace=False), r.integers(0, 2**63, r.integers(0, 20), dtype=np.uint64)]))
        both = len(np.intersect1d(x, y))
        if 100 * both >= 75 * (len(x) + len(y) - both):
            assert ngram_join.may_be_similar(len(x), ngram_join.bitmap(x), len(y), ngram_join.bitmap(y))


def test_repeated_strings_are_removed_exactly(spark, nothing):
    rows = [r for r in odd_texts()[:-2] if r[0] != 79]
    docs = spark.createDataFrame(rows, DOCS).repartition(3)
    seen, want = set(), []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            gone[i : i + 100] |= raw[i : i + 100] in seen
            seen.add(raw[i : i + 100])
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        want.append((doc_id, len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(tuple, suffix_dedup.remove_repeated_strings(docs).collect())) == want
    assert suffix_dedup.remove_repeated_strings(nothing).count() == 0


def test_one_hash_in_several_shards_is_merged(monkeypatch, spark):
    rows = [(i, "und " * 60 + prose(i % 3, 8)) for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS)
    whole = sorted(map(tuple, suffix_dedup.remove_repeated_strings(docs).collect()))
    parts = [("x" * 30 + prose(k, 30)).encode()[:130] for k in (1, 2, 1)]
    counts = np.array([31, 31, 31])
    _, earlier = suffix_dedup.repeated_windows(parts[:1], counts[:1], [])
    again, _ = suffix_dedup.repeated_windows(parts[1:], counts[1:], [earlier])
    assert again.tolist() == [False] * 31 + [True] * 31
    assert len(whole) == 12 and all(r[2] > 0 for r in whole[3:])


def test_chunks_resist_insertions(spark, nothing):
    passage = prose(1, 400)
    rows = [(1, passage), (2, "inserted words " + passage), (3, prose(2, 300)), (4, passage), (5, None)]
    found = {r.doc_id: r for r in chunk_dedup.remove_repeated_chunks(spark.createDataFrame(rows, DOCS)).collect()}
    assert found[1].n_removed == found[3].n_removed == found[5].n_removed == 0
    assert found[2].n_removed > 0.9 * len(passage) and found[4].n_removed == len(passage)
    assert chunk_dedup.remove_repeated_chunks(nothing).count() == 0


def test_packing_is_gapless_and_complete(docs, nothing):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = []
    for doc_id, text in odd_texts():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want += [(doc_id, k, s, len(ids[s : s + 2048]), zlib.crc32(ids[s : s + 2048])) for k, s in enumerate(range(0, len(ids), 2048))]
    rows = packing.pack_documents(None, docs).collect()
    assert sorted(tuple(r)[:0] + (r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == sorted(want)
    assert all(zlib.crc32(np.array(r.ids, "<u4")) == r.ids_crc32 for r in rows)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for own in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(own)])]
        assert [o for o, _ in sorted(own)] == ends[:-1] and ends[-1] <= 2048
    assert len(sequences) <= 1 + 1.1 * sum(w[3] for w in want) / 2048
    assert packing.pack_documents(None, nothing).count() == 0


def test_special_tokens_and_odd_spaces_encode_as_the_tokenizer_does():
    encoder = packing._encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["A<|endoftext|>b", "x y\tZ  q", "it's 12,5%, d'A.", "é ́x ÀÉ. ΣΑΣ", "", "\n\n"]
    texts += ["hello İstanbul city river", "İ. क़लम DİYARBAKIR, river city", "x İ<|endoftext|> y"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_containment_finds_exactly_the_items_that_texts_hold(spark, docs, nothing):
    base, passage = prose(1, 150), prose(2, 60)
    items = [(1, passage), (2, " ".join(base.split(" ")[20:50])), (3, prose(99, 40)), (4, None), (5, ""), (6, "one"), (6, "one")]
    want = set()
    for doc_id, text in odd_texts():
        for item_id, item in items:
            own = shingles(item)
            if own and 100 * len(own & shingles(text)) >= 75 * len(own):
                want.add((doc_id, item_id))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontamination.contained_items(docs, benchmark).collect()} == want
    assert decontamination.contained_items(docs, benchmark.limit(0)).count() == decontamination.contained_items(nothing, benchmark).count() == 0


def test_secrets_are_told_from_lookalikes(spark):
    findings = secret_scan.labelled_findings(spark)
    model = secret_scan.train(findings.where("pmod(hash(candidate), 5) > 0"))
    held = model.transform(secret_scan._features(findings.where("pmod(hash(candidate), 5) = 0")))
    assert held.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0] > 0.95
    key = hashlib.sha1(b"made up for this test").hexdigest()
    rows = [(1, f'set token = "{key}" here'), (2, f"see commit {key} for it"), (3, None), (4, ""), (5, "a plain text")]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, DOCS), model).collect()
    assert [(r.doc_id, r.secret, r.start) for r in found] == [(1, key, 13)]


def test_secrets_are_found_however_they_are_written(spark):
    """All values are made up for this test."""
    lines, plain = [], []
    for i in range(40):
        hex_ = hashlib.sha1(f"made up {i}".encode()).hexdigest()
        b64 = base64.b64encode(hashlib.sha256(f"made up {i}".encode()).digest()).decode()
        word = re.sub("[+/=]", "x", b64)[:36]
        lines += [f"{lead}|{key}" for lead, key in [
            ("password=", hex_), ("export API_KEY=", hex_), ("AWS_SECRET_ACCESS_KEY=", b64[:40]), ("run it with ", "ghp_" + word),
            ("S3_BUCKET_2_SECRET_KEY=", b64), ('fix of the commit: token = "', hex_), ("https://example.org/?page=2&access_token=", hex_),
            ("password=", hex_[:18]),
        ]]
        plain += [f"the auth token fix is in commit {hex_}", f"checksum={hex_}", f"password reset, order number {10**17 + i}", f"see secret_image_file_name_{2000 + i}.png"]
    rows = [(i, line.replace("|", "")) for i, line in enumerate(lines)] + [(1000 + i, line) for i, line in enumerate(plain)]
    want = {(i, line.split("|")[1], line.index("|")) for i, line in enumerate(lines)}
    model = secret_scan.train(secret_scan.labelled_findings(spark))
    found = {(r.doc_id, r.secret, r.start) for r in secret_scan.find_secrets(spark.createDataFrame(rows, DOCS), model).collect()}
    missed, wrong = [lines[i] for i, *_ in want - found], [dict(rows)[i] for i, *_ in found - want]
    assert (missed, wrong) == ([], [])


def test_every_place_of_a_secret_is_reported(spark):
    key = hashlib.sha1(b"made up as well").hexdigest()
    text = f"é😀 password={key}\n\nagain {key}, {key}"
    docs = spark.createDataFrame([(1, text), (1, text)], DOCS)
    found = secret_scan.find_secrets(docs, secret_scan.train(secret_scan.labelled_findings(spark))).collect()
    assert sorted(r.start for r in found) == [m.start() for m in re.finditer(key, text)]


def test_masking_keeps_rows_and_columns(spark):
    key = hashlib.sha1(b"also made up").hexdigest()
    rows = [(1, f'token = "{key}"', 49, "x"), (1, f'token = "{key}"', 49, "x"), (None, None, None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, found_secrets string")
    out = secret_scan.mask_secrets(spark, docs)
    assert out.columns == docs.columns
    assert sorted(map(str, out.collect())) == sorted(map(str, [*out.where("text is null").collect(), *out.where("n_chars = 18").collect()]))
    assert out.count() == 3


def test_quality_measures_and_held_out_decisions(spark, nothing):
    good = [(i, "\n".join(prose(100 * i + k, 15).capitalize() for k in range(5))) for i in range(60)]
    poor = [(100 + i, "\n".join(re.sub(r"\b ", "### ", prose(9000 * i + k, 15)) for k in range(5))) for i in range(60)]
    docs = spark.createDataFrame(good + poor, DOCS)
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in good[:30] + poor[:30]] + [(None, 1), (3, None)], "doc_id long, quality int")
    field = quality_rules.train(docs, labels)
    judged = docs.select("doc_id", quality_rules.verdict(F.col("text"), field).alias("v")).select("doc_id", "v.*").collect()
    assert sum(r.kept != (r.doc_id < 100) for r in judged) <= 2
    empty = quality_rules.train(docs, labels.limit(0))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a b\n\na b\nc"), (4, "u v w x y z a b " * 4)], DOCS)
    rows = odd.select("doc_id", quality_rules.verdict(F.col("text"), empty).alias("v")).orderBy("doc_id").select("v.*").collect()
    assert [(r.n_words, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows] == [(0, 0, 0, True), (0, 0, 0, True), (5, 1, 0, True), (32, 0, 32, True)]
    assert nothing.select(quality_rules.verdict(F.col("text"), field)).count() == 0


def test_personal_data_patterns_and_linked_mentions():
    text = "a.b@x.org, 1.2.3.4.5 and 1.2.3.999; +1 (555) 010-9999 or 4111 1111 1111 1111 a@b @c.d"  # made up
    found = personal_data.written(personal_data.pattern_spans(text))
    assert found == "email:0:9,ip:11:18,phone:36:53,card:57:76"
    base, more = personal_data.added_spans("call +1 (555) 010-9999 or (555) 010-9999, order 5550109998", personal_data.EntityField())
    assert personal_data.written(base) == "phone:5:22" and personal_data.written(more) == "phone:26:40"
    assert personal_data.added_spans("", personal_data.EntityField()) == ([], [])
    assert personal_data.pattern_spans("0" * 50_000 + "1.1.1.1")[0].kind == 1


@pytest.mark.parametrize("repeats", [1, 2, 10, 50])
def test_every_repeat_of_a_known_number_is_found(repeats):
    first, again = "call +1 (555) 010-9999", " or (555) 010-9999"  # made up
    for text, start in ((first + again * repeats, 26), (again * repeats + " " + first, 4)):
        _, more = personal_data.added_spans(text, personal_data.EntityField())
        assert more == [personal_data.Span(start + 18 * i, 3, start + 18 * i + 14) for i in range(repeats)]


def test_main_text_of_articles():
    page = """<html><head><title>t</title><script>var a="<p>no</p>"</script></head><body><nav><a href=x>Home</a></nav>
      <div class="cookie-notice">We use cookies</div><article><header><h1>A &amp; B</h1></header><p><b>One
      two.<br><p>x</p><div class="ad">Buy it</div></article><div id="comments"><p>Nice one</p></div><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A & B\nOne two.\nx"
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<nav><a>x") == ""


def test_main_text_whatever_the_layout():
    long = prose(1, 40)
    assert html_text.main_text(f"<body><p>{long}</p><p>He said no.</p><p>{long}</p></body>") == f"{long}\nHe said no.\n{long}"
    assert html_text.main_text("<head><title>t</title><body><p>text</p>") == "text"
    assert html_text.main_text("<head><meta charset=utf-8><title>t</title><p>text</p>") == "text"
    assert html_text.main_text("<p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p>") == "so x=2 holds"
    assert html_text.main_text("<div>" * 20_000 + "</section>" * 20_000 + "text") == "text"
    assert html_text.main_text("<body><p>text</p></body>") == "text"
    assert html_text.main_text(f"<body><h1>Title</h1><p>{long}</p><p>{long}</p></body>") == f"Title\n{long}\n{long}"
    for outer in ("has-sidebar", "no-sidebar comments-open", "right-sidebar"):
        for tag in ("body", "div"):
            page = f'<{tag} class="{outer}"><nav><a href=x>Home</a></nav><article><p>{long}</p><p>End.</p></article><div class="sidebar"><p>Other</p></div></{tag}>'
            assert html_text.main_text(page) == f"{long}\nEnd."
    assert html_text.main_text(f"<p>{long}</p><p><a href=x>{long}</a></p><div id=comments><article><p>{long}</p></article></div>") == long


def test_co_training_on_held_out_documents(spark):
    row = lambda i, good: (i, "\n".join((prose(70 * i + k, 15) if good else prose(70 * i + k, 15).upper().replace(" ", "!! ")) for k in range(4)), f"s{i % 2 if i % 5 else good}", "en", 400)
    docs = spark.createDataFrame([row(i, i % 3 > 0) for i in range(240)] + [(None, None, None, None, None)], f"{DOCS}, source string, lang string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(80)], "doc_id long, quality int")
    trained = co_training.train(docs, labels)
    out = docs.select("doc_id", co_training.scores(docs, trained).alias("s")).select("doc_id", "s.*").where("doc_id >= 80").collect()
    assert sum((r.quality_score >= 0.5) == (r.doc_id % 3 > 0) for r in out) > 0.95 * len(out)
    assert co_training.train(docs, labels.limit(0)) is None


def test_repeated_shingles_are_counted_and_the_sets_let_go():
    r = np.random.default_rng(1)
    for _ in range(100):
        sets = [np.unique(r.integers(0, 30, r.integers(0, 9)).astype(np.uint64)) for _ in range(r.integers(0, 7))]
        value, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *sets]), return_counts=True)
        shingle, found = ngram_join.repeated(sets)
        assert shingle.tolist() == value[n > 1].tolist() and found.tolist() == n[n > 1].tolist() and not sets
