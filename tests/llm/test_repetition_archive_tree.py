"""Repeated word runs, web archives and hash trees against plain versions on made-up rows."""

import gzip
import hashlib
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.llm import hash_tree, repeated_runs, web_archive
from revlens.llm.numbering import numbered


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_runs(words, least=6, exponent=4):
    """Every period is tried at every place."""
    found = {}
    for period in range(1, len(words) // exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, exponent * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def made_up_words(r):
    words = [str(r.randrange(r.choice([1, 2, 3, 9]))) for _ in range(r.randrange(70))]
    period, start = r.randrange(1, 6), r.randrange(70)
    for i in range(start + period, min(len(words), start + period * r.randrange(2, 9))):
        words[i] = words[i - period]
    return words


def test_runs_equal_those_of_every_period_tried():
    r = random.Random(5)
    for _ in range(400):
        texts, least, exponent = [made_up_words(r) for _ in range(3)], r.choice([2, 6]), r.choice([2, 3, 4])
        text_of = np.repeat(np.arange(3), [len(t) for t in texts])
        expected, at = [], 0
        for words in texts:
            expected += [(s + at, n, p) for s, n, p in plain_runs(words, least, exponent)]
            at += len(words)
        got = repeated_runs.find_runs(np.array([int(w) for t in texts for w in t], np.int64), text_of, least, exponent)
        assert [tuple(map(int, x)) for x in got] == expected


def test_texts_are_collapsed_to_one_turn(spark):
    r = random.Random(6)
    texts = [None, "", " \t\n", "no  repeats\there", "a " * 50_000, "Ho ho Ho ho Ho ho Ho ho end", "x\x1cy\x85 " * 7, *(" ".join(made_up_words(r)) for _ in range(60))]
    docs = spark.createDataFrame([(i, t, "other") for i, t in [*enumerate(texts), (3, texts[3])]], "doc_id long, text string, runs string")
    rows = repeated_runs.collapse_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    digests = {d["doc_id"]: d for d in repeated_runs.run_digests(docs).collect()}
    for row in rows:
        words = re.findall("[^\x20\x09-\x0D]+", row["text"] or "")
        if len(words) < 1000:
            runs = plain_runs(words)
            assert [tuple(x) for x in row["runs"]] == runs
            repeats = {i for s, n, p in runs for i in range(s + p, s + n)}
            assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeats) and row["n_words"] == len(words)
            most = min(runs, key=lambda x: (-Fraction(x[1], x[2]), x[0], x[2]), default=None)
            d = digests[row["doc_id"]]
            assert (d["start"], d["length"], d["period"]) == (most or (None,) * 3)
            assert d["exponent_milli"] == (most and 1000 * most[1] // most[2])
            assert d["runs_sha256"] == sha("".join(f"{s},{n},{p}\n" for s, n, p in runs)) and d["collapsed_sha256"] == sha(row["collapsed"])
    assert [r["collapsed"] for r in rows if r["doc_id"] == 4] == ["a"]
    assert repeated_runs.run_digests(docs.limit(0)).count() == 0


def test_numbers_follow_the_order_within_groups(spark):
    r = random.Random(7)
    rows = [(r.choice([None, "a", "a", "a", "b"]), r.choice([None, *range(50)])) for _ in range(500)]
    got = numbered(spark.createDataFrame(rows, "g string, k long").repartition(7), ["k"], "g").collect()
    for group in (None, "a", "b"):
        keys = [k for g, k in rows if g == group]
        mine = sorted((x for x in got if x["g"] == group), key=lambda x: x["index"])
        assert [x["index"] for x in mine] == list(range(len(keys))) and {x["size"] for x in mine} == {len(keys)}
        assert [x["k"] for x in mine] == sorted(keys, key=lambda k: (k is not None, k))


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def test_tree_equals_a_plain_one_and_finds_changed_rows(spark):
    r = random.Random(8)
    rows = [(i, r.choice([None, "en", "en", "é"]), r.choice([None, "", "ünï", "text %d" % i])) for i in range(300)] + [(7, "en", "again"), (7, "en", "again"), (None, "lone", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit("clash"))
    signed = hash_tree.manifest(docs.withColumn("leaf", hash_tree.row_digest("doc_id", "text")))
    got = signed.withColumn("folded", hash_tree.folded("leaf")).withColumn("proof", hash_tree.proof_digest()).collect()

    def text(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    trees = {}
    for lang in sorted({x[1] for x in rows}, key=lambda g: (g is not None, (g or "").encode())):
        leaves = sorted(((i is not None, i or 0, sha(text(i) + text(t))) for i, g, t in rows if g == lang))
        trees[lang] = plain_tree([x[-1] for x in leaves])
    top = plain_tree([t[-1][0] for t in trees.values()])
    assert len(got) == len(rows) and {x["root"] for x in got} == {top[-1][0]} == {x["folded"] for x in got}
    for row in got:
        assert row["leaf"] == sha(text(row["doc_id"]) + text(row["text"])) and row["subroot"] == trees[row["lang"]][-1][0]
        proof, at = "", trees[row["lang"]][0].index(row["leaf"])
        for levels, i in ((trees[row["lang"]], at), (top, list(trees).index(row["lang"]))):
            for level in levels[:-1]:
                proof += "".join(d for k, d in enumerate(level) if k // 8 == i // 8 and k != i)
                i //= 8
        assert row["proof"] == sha(proof) or row["text"] == "again"
    changed = docs.withColumn("leaf", hash_tree.row_digest("doc_id", "text")).withColumn("found", hash_tree.row_digest("doc_id", F.upper("text")))
    for row in hash_tree.audit(changed).join(docs.select("doc_id", "text").distinct(), "doc_id").collect():
        assert row["verified"] == (row["text"] is None or row["text"] == row["text"].upper())
    assert hash_tree.audit(changed.limit(0)).count() == 0


def test_archive_stores_each_page_once_and_reads_back(spark, scratch):
    r = random.Random(9)
    long = ["<p>%s</p>" % ("é\r\n\r\n" * 60), "x" * 100, "<p>%s</p>" % ("y " * 200_000)]
    pages = [(i, None if i == 5 else f"http://h.example/{i} a\r\nb", r.choice([None, "", "short", "x" * 99, *long, *long, "<b>%s</b>" % r.random() * 40])) for i in range(200)]
    pages += [(3, "http://h.example/again", pages[3][2]), (None, None, long[0])]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, refers_to int")
    folder = scratch + "/archive"
    files = web_archive.write_archive(table, folder, file_bytes=2000).collect()
    rows = web_archive.read_archive(spark, folder).collect()
    first = {}
    for i, _, html in pages:
        if i is not None and len((html or "").encode()) >= 100:
            first[html] = min(i, first.get(html, i))

    def expected(i, url, html):
        payload, of = (html or "").encode(), first.get(html)
        again = i is not None and of is not None and of < i
        return (i, url and url.replace(" ", "%20").replace("\r\n", "%0D%0A"), "revisit" if again else "response", of if again else None, len(payload),
                hashlib.sha256(payload).hexdigest(), None if again else html or "")

    assert sorted(map(tuple, rows), key=str) == sorted((expected(*p) for p in pages), key=str)
    assert len(files) > 3 and sorted(os.listdir(folder)) == sorted([f["file"] for f in files] + ["manifest"])
    for f in files:
        with open(f"{folder}/{f['file']}", "rb") as data:
            raw = data.read()
        assert f["sha256"] == hashlib.sha256(raw).hexdigest() and gzip.decompress(raw).count(b"WARC/1.1\r\nWARC-Type") == f["records"]
        assert f["records"] == 1 or f["bytes"] <= 2000
    again = web_archive.write_archive(table.repartition(5), scratch + "/again", file_bytes=2000).collect()
    assert sorted(f["sha256"] for f in again) == sorted(f["sha256"] for f in files)  # whatever the layout
    web_archive.write_archive(table.limit(0), scratch + "/empty")
    assert web_archive.read_archive(spark, scratch + "/empty").count() == 0


def test_damaged_records_are_refused():
    data = gzip.decompress(web_archive.record(1, "http://h.example/", b"made up for the test", sha("made up for the test"), None, web_archive.UNDATED))
    assert web_archive.parse_record(data)["html"] == "made up for the test"
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parse_record(data.replace(b"made up", b"fake up"))
