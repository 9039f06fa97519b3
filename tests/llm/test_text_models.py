"""Toxicity, quality, rules and language-model scores on small made-up texts."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.llm import lm_scoring, quality_model, quality_rules, toxicity
from revlens.llm.training import training_sample

WORDS = "the of and river stone walks under green light with every morning quiet garden".split()


def prose(seed: int, n: int = 60) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n)) + "."


def labelled(spark, bad, n=240):
    """Made-up documents, every third one spoiled by bad(seed), with labels."""
    rows = [(i, bad(i) if i % 3 == 0 else prose(i), int(i % 3 == 0)) for i in range(n)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, bad int").cache()
    return frame.select("doc_id", "text"), frame.select("doc_id", "bad", (1 - F.col("bad")).alias("good"))


ODD = [(-1, None), (-2, ""), (-3, " \n\t "), (-4, "a"), (-4, "a"), (-5, "lone " * 30_000)]


def test_toxic_words_are_found_in_disguise(spark):
    # "zorbnik" is a made-up insult
    docs, labels = labelled(spark, lambda i: prose(i, 30) + " zorbnik " + prose(i + 1, 30))
    model = toxicity.fit(docs, training_sample(docs, labels, "bad"))
    tests = spark.createDataFrame([(1, prose(901)), (2, prose(902) + " zorbnik"), (3, prose(903) + " z0rbnik"), (4, prose(904) + " z o r b n i k"),
                                   (5, prose(905) + " zooorbniiik"), *ODD], "doc_id long, text string").withColumn("score", F.lit("clash"))
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(tests, model).collect()}
    assert scores[1] < 0.3 and all(scores[i] > 0.7 for i in (2, 3, 4, 5)), scores
    assert all(0 <= s <= 1 for s in scores.values())
    restored = toxicity.restore_texts(tests.where("doc_id between 1 and 5").drop("score"), model.cost).collect()
    assert all("zorbnik" in r["restored"] for r in restored if r["doc_id"] > 1)


def test_every_kind_of_disguise_is_seen_through(spark):
    # "zorbnik" and "vass" are made-up insults, disguised for this test
    docs, labels = labelled(spark, lambda i: prose(i, 30) + (" a zorbnik " if i % 2 else " a vass ") + prose(i + 1, 30), 480)
    model = toxicity.fit(docs, training_sample(docs, labels, "bad"))
    disguises = ["zorbn1k", "v4$$", "va55", "z 0 r b n 1 k", "z o r b n i k", "a z o r b n i k", "zzoorrbbnniikk", "zorrbnik", "zorbnik!", "i z o r b n i k"]
    rows = [(i, f"{prose(900 + i)} {d} {prose(950 + i)}") for i, d in enumerate(["zorbnik", "vass", *disguises])]
    clean = [(100 + i, f"{prose(900 + i)} {w} {prose(950 + i)}") for i, w in enumerate(["green!", "1 2 3 4 5", "walls"])]
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(spark.createDataFrame(rows + clean, "doc_id long, text string"), model).collect()}
    plain = min(scores[0], scores[1])
    assert plain > 0.5 and {d: scores[i + 2] for i, d in enumerate(disguises) if scores[i + 2] < plain - 0.02} == {}
    assert all(scores[i] < 0.3 for i, _ in clean), scores


@pytest.mark.parametrize("module, label", [(toxicity, "bad"), (quality_model, "good")])
def test_classifiers_take_empty_tables(spark, module, label):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], f"doc_id long, {label} int")
    sample = training_sample(docs, labels, label)
    model = module.fit(docs, sample) if module is toxicity else module.fit(sample)
    assert module.score(docs, model).count() == 0
    assert module.score(spark.createDataFrame(ODD, docs.schema), model).where("score between 0 and 1").count() == len(ODD)


def test_quality_separates_held_out_junk(spark):
    docs, labels = labelled(spark, lambda i: " | ".join(f"{w}$$$" for w in prose(i).split()))
    model = quality_model.fit(training_sample(docs, labels.where("doc_id < 160"), "good"))
    scored = quality_model.score(docs, model).join(labels, "doc_id").where("doc_id >= 160")
    assert scored.where("(score >= 0.5) != (good = 1)").count() == 0
    assert quality_model.score(spark.createDataFrame(ODD, "doc_id long, text string"), model).where("score between 0 and 1").count() == len(ODD)


def test_rule_counts_equal_brute_force(spark):
    r = random.Random(5)
    texts = ["".join(r.choice(["a ", "b ", "a b c ", "#", "\n", "x\n", "\x0b", " ", "é"]) for _ in range(r.randrange(90))) for _ in range(150)]
    rows = [(i, t, r.choice(["en", "xx", None])) for i, t in enumerate([None, "", *texts])]
    got = {x["doc_id"]: x for x in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(got) == len(rows)
    for i, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(got[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, text
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_rules_drop_text_far_from_its_language(spark):
    rows = [(i, " ".join(f"{w}{i}{k}" if k % 3 else w for k, w in enumerate(prose(i, 200).split())), "en") for i in range(40)]
    rows += [(100, " ".join(f"{w.upper()}%%%{k}" for k, w in enumerate(prose(7, 200).split())), "en")]
    kept = {r["doc_id"]: r["kept"] for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not kept.pop(100) and all(kept.values())


def test_base_scores_equal_brute_force(spark):
    rows = [(i, prose(i)) for i in range(60)] + [(100, "Unseen WORDS here"), *ODD]
    got = lm_scoring.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id").between(0, 59)).collect()
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i in range(60) for w in tokens[i])
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for r in got:
        own = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(w in counts for w in own), n)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own), rel=1e-9)
        assert r["score"] < 0
    per_token = {r["doc_id"]: r["score"] / r["n_tokens"] for r in got}
    assert per_token[3] > per_token[100]  # familiar words are likelier


def test_pair_scores_equal_brute_force_however_many_pairs(spark, monkeypatch):
    r = random.Random(8)
    texts = [" ".join(f"w{int(r.paretovariate(0.4)) % 40_000}" for _ in range(1500)) for _ in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    streams = [[None, *t.split(), None] for t in texts]
    words = Counter(w for s in streams[:100] for w in s[1:])
    pairs = Counter(p for s in streams[:100] for p in zip(s, s[1:]))
    total = sum(words.values()) + len(words) + 1

    def expected(s):
        return sum(math.log10((2 ** (pairs[v, w].bit_length() - 1) if (v, w) in pairs else 4 * (words[w] + 1) / total) / (words[v] + 4)) for v, w in zip(s, s[1:]))

    monkeypatch.setattr(lm_scoring, "FREQUENT", 1e-3)
    whole = {x["doc_id"]: x for x in lm_scoring.score(docs, F.col("doc_id") < 100).collect()}
    for i, s in enumerate(streams):
        assert whole[i]["score"] == pytest.approx(expected(s), rel=0.02)  # 1 in 100 unseen pairs seems seen
    monkeypatch.setattr(lm_scoring, "FILTER_BYTES", 50_000)  # several rounds
    for x in lm_scoring.score(docs, F.col("doc_id") < 100).collect():
        for c in ("n_tokens", "n_known", "base_score", "score"):
            assert x[c] == pytest.approx(whole[x["doc_id"]][c], rel=1e-9)


def test_filters_grow_with_the_pairs(spark):
    def size(n):
        r = random.Random(n)
        docs = spark.createDataFrame([(" ".join(f"w{r.randrange(10**6)}" for _ in range(1000)),) for _ in range(n)], "text string")
        return lm_scoring.pair_filters(docs, 1001 * n)[0].agg(F.sum(F.length("bits"))).first()[0]

    assert 7 < size(80) / size(10) < 9


def test_scores_without_training_texts(spark):
    got = lm_scoring.score(spark.createDataFrame(ODD, "doc_id long, text string"), F.lit(False)).collect()
    assert len(got) == len(ODD) and all(r["train_tokens"] == 0 and r["n_known"] == 0 for r in got)
