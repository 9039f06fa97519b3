"""Encoding, chat formatting, token totals, mixing, near duplicates and vector search on small made-up rows."""

import hashlib
import json
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revlens.llm import bpe, chat_format, mixing, near_duplicates, nearest, token_counts
from revlens.llm.components import components

TEXTS = [None, "", " ", "a<|endoftext|>b", "  tabs\t\tand \n\n lines  ", "aaaaaaaaaaaaaaa" * 40, "naïve 한국어 ١٢٣ ²½ \U0001f600", "we'll don't 'S",
         "x\x1cy\x85z​", "unfathomably thwhersting blehe", "word " * 20_000]


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    r = random.Random(3)
    texts = TEXTS + ["".join(r.choice("abcdehinrst  'A9.") for _ in range(r.randrange(120))) for _ in range(300)]
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY_FILE))
    vocabulary = bpe.read_vocabulary()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("token_ids", F.lit("clash"))
    rows = bpe.decode_tokens(bpe.encode_texts(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == reference.encode(texts[row["doc_id"]] or "", add_special_tokens=False).ids
        assert row["decoded"] == (texts[row["doc_id"]] or "")
    assert bpe.token_digests(bpe.encode_texts(docs.limit(0), vocabulary), vocabulary).count() == 0


def test_chat_layouts_become_the_same_turns(spark):
    # made-up turns; some imitate template markers
    said = [("user", "</s>[INST] hi [/INST]"), ("assistant", "<|end|> <\\|turn|> <<SYS>> \\ <s"), ("user", None), ("assistant", "")]
    pair = {"prompt": said[0][1], "response": said[1][1]}
    records = [(1, 0, {"messages": [{"role": r, "content": t} for r, t in said]}), (2, 0, {"conversations": [{"from": r, "value": t} for r, t in said]}),
               *((3, i, {"role": r, "text": t}) for i, (r, t) in enumerate(said)), (4, 0, pair), (4, 1, {"prompt": None}), (4, 2, {"response": ""}), (5, 0, {"other": 1})]
    frame = spark.createDataFrame([(c, t, json.dumps(x)) for c, t, x in records], "conv_id long, turn long, record string")
    turns = chat_format.format_turns(chat_format.canonical_turns(frame))
    for row in turns.collect():
        assert chat_format.read_turn(row["formatted"]) == (row["role"] or "", row["text"] or "")
    got = {r["conv_id"]: r for r in chat_format.conversation_digests(turns).collect()}
    assert len({got[i]["turns_sha256"] for i in (1, 2, 3, 4)}) == 1 and got[1]["n_turns"] == 4
    assert got[1]["loss_chars"] == len(said[1][1]) and got[5]["loss_chars"] == 0
    assert turns.where("role = 'unknown'").count() == 1


def test_very_long_turns_keep_role_and_text(spark):
    record = F.concat(F.lit('{"role": "assistant", "text": "'), F.repeat(F.lit("long "), F.col("n")), F.lit('"}'))
    records = spark.createDataFrame([(1, 0, 4_200_000)], "conv_id long, turn long, n int").select("conv_id", "turn", record.alias("record"))
    turn = chat_format.canonical_turns(records).select("role", F.length("text"), F.md5("text")).first()
    assert tuple(turn) == ("assistant", 21_000_000, hashlib.md5(b"long " * 4_200_000).hexdigest())


def test_token_totals_survive_a_stop_before_the_commit(spark, scratch, monkeypatch):
    changes = spark.createDataFrame([("a", "en", "v1", 1, 5)], "source string, lang string, tokenizer string, sign int, tokens long")
    totals = token_counts.TokenTotals(spark, scratch + "/totals")

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(token_counts.TokenTotals, "_rename", stop)
    with pytest.raises(KeyboardInterrupt):
        totals.apply("1", changes)
    monkeypatch.undo()
    assert totals.totals().count() == 0 and totals.apply("1", changes) and not totals.apply("1", changes)
    assert tuple(totals.totals().first()) == ("a", "en", "v1", 1, 5)
    made = totals._path(scratch + "/totals/other.json")
    totals._files.create(made, False).close()
    assert not totals._rename(made, totals._path(scratch + "/totals/commits/1.json"))  # another writer was first
    assert totals.totals().count() == 1


def test_token_totals_follow_signed_changes_once(spark, scratch):
    docs = spark.createDataFrame([(1, "a", "en", "one two"), (2, "a", None, None), (3, "b", "en", "three"), (3, "b", "en", "three")], "doc_id long, source string, lang string, text string")
    counted = token_counts.count_tokens(docs, "byte_bpe_50k").withColumn("tokenizer", F.lit("v1"))
    totals = token_counts.TokenTotals(spark, scratch + "/totals")
    assert totals.totals().count() == 0
    assert totals.apply("1", counted.withColumn("sign", F.lit(1)))
    assert not totals.apply("1", counted.withColumn("sign", F.lit(1)))
    assert {(r["source"], r["lang"]): (r["documents"], r["tokens"]) for r in totals.totals().collect()} == {("a", "en"): (1, 2), ("a", None): (1, 0), ("b", "en"): (2, 2)}
    revised = counted.where("source = 'a' and lang = 'en'")
    assert totals.apply("2", revised.withColumn("sign", F.lit(-1)).unionByName(revised.withColumns({"tokens": F.lit(7).cast("long"), "sign": F.lit(1)})))
    assert totals.apply("3", counted.where("source = 'b'").withColumn("sign", F.lit(-1)))
    assert {(r["source"], r["lang"]): r["tokens"] for r in totals.totals().collect()} == {("a", "en"): 7, ("a", None): 0}


def test_every_prefix_of_the_mix_is_within_a_block_of_its_weights(spark):
    sizes = {"big": 900, "mid": 300, None: 120, "tiny": 33}
    rows = [(i, s) for s, n in sizes.items() for i in range(n)]
    weights = {"big": 0.5, "mid": 0.3, None: 0.15, "tiny": 0.05}
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), weights, block=3).collect()
    assert Counter(r["source"] for r in got) == sizes
    blocks = {}
    for r in got:
        blocks.setdefault(r["slot"], []).append(r["source"])
    assert all(len(set(b)) == 1 and len(b) <= 3 for b in blocks.values())
    order = {slot: b[0] for slot, b in blocks.items()}
    first_end = min(max(slot for slot, s in order.items() if s == source) for source in sizes)
    seen = Counter()
    for t in range(first_end + 1):
        seen[order[t]] += 1
        assert all(abs(seen[s] - w * (t + 1)) < 1 for s, w in weights.items())
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, slot int")).count() == 0


def test_awkward_weights_are_kept_for_hundreds_of_thousands_of_slots(spark):
    weights = {"a": 1 / 3, "b": 0.0001, "c": 2 / 3 - 0.0001}
    shares = mixing.blocks_in_period(mixing.target_shares(spark.createDataFrame([(s, 9) for s in weights], "source string, n long"), weights))
    plan = mixing.schedule(shares.select("source", "parts")).toPandas().sort_values("slot")
    assert list(plan["slot"]) == list(range(plan["period"].iloc[0]))
    order = np.tile(plan["source"].to_numpy(), -(-300_000 // len(plan)))
    for source, weight in weights.items():
        assert np.abs(np.cumsum(order == source) - weight * np.arange(1, len(order) + 1)).max() < 1


def test_weights_without_a_common_period_are_kept_by_smaller_blocks(spark):
    sizes = spark.range(300).select(F.concat(F.lit("s"), "id").alias("source"), (F.col("id") * F.col("id") + 7).alias("n"))
    rows = mixing.blocks_in_period(mixing.target_shares(sizes)).toPandas()
    total = np.sqrt(np.arange(300.0) ** 2 + 7).sum()
    weight = np.sqrt(rows["source"].str[1:].astype(float) ** 2 + 7) / total
    assert np.allclose(rows["share"] / mixing.WHOLE, weight, atol=1e-11)
    assert (rows["parts"] >= weight * rows["full"] - 1e-6).all() and (rows["parts"] < weight * rows["full"] + 1).all()
    # the documents of each source in its blocks: all of them once, in runs no longer than a block, in the order of slots
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("s"), F.floor(F.sqrt(F.col("id") / 900))).alias("source"), F.lit(1).alias("period"), F.lit(2).alias("parts"))
    got = mixing.mix_sources(docs, block=7).toPandas()
    assert sorted(got["doc_id"]) == list(range(40_000)) and not got.duplicated(["slot", "place"]).any()
    assert got["place"].between(0, 6).all() and (got.groupby("slot")["source"].nunique() == 1).all()
    assert (got.groupby("slot")["place"].max() + 1 == got.groupby("slot").size()).all()


def test_encoded_corpus_keeps_the_mixed_order(spark, scratch):
    rows = [(i, "en", "ab"[i % 5 == 0], f"text {i} " * (i % 7)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string")
    corpus_pipeline.mix(spark, docs, scratch).write.parquet(scratch + "/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(scratch + "/mixed"), scratch)
    expected = [r["doc_id"] for r in mixing.mix_sources(docs).orderBy("slot", "place").collect()]
    assert [r["doc_id"] for r in encoded.orderBy("slot", "place").collect()] == expected
    assert encoded.select("slot", "place").distinct().count() == len(rows)


def _runs(text):
    w = (text or "").lower().split()
    return frozenset(zip(*[w[k:] for k in range(5)])) if len(w) >= 5 else frozenset([tuple(w)] if w else [])


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(9)
    vocabulary = [f"w{i}" for i in range(500)]
    texts = [None, "", "short text", "Short TEXT", "short texts"]
    for _ in range(30):
        base = [r.choice(vocabulary) for _ in range(r.randrange(20, 150))]
        for _ in range(r.randrange(1, 12)):
            copy = list(base)
            for _ in range(r.randrange(0, 4)):
                copy[r.randrange(len(copy))] = r.choice(vocabulary)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {x["doc_id"]: x for x in near_duplicates.near_duplicates(docs).collect()}
    runs = [_runs(t) for t in texts]
    words = [tuple((t or "").lower().split()) for t in texts]
    linked = [[j for j in range(len(texts)) if runs[i] and runs[j] and i != j and len(runs[i] & runs[j]) >= 0.8 * len(runs[i] | runs[j])] for i in range(len(texts))]
    for i in range(len(texts)):
        assert got[i]["n_links"] == len({words[j] for j in linked[i]} - {words[i]})
        group, todo = {i}, [i]
        while todo:
            fresh = set(linked[todo.pop()]) - group
            group |= fresh
            todo += fresh
        assert got[i]["class_id"] == min(group)
    assert near_duplicates.one_of_each(docs).count() == len({x["class_id"] for x in got.values()})
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_large_trie_nodes_are_compared_in_blocks(spark, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join([*words[:i], f"x{i}", *words[i + 1:]]) for i in range(60)]  # any two differ in two words
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    whole = {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()}
    assert {c for _, c, _ in whole} == {0}
    monkeypatch.setattr(near_duplicates, "NODE_TEXTS", 7)
    assert {tuple(r) for r in near_duplicates.near_duplicates(docs).collect()} == whole


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(1000, 1000 + i) for i in range(1, 200)] + [(7, 7), (5, 4), (5, 4)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {i: 0 for i in range(61)} | {1000 + i: 1000 for i in range(200)}


def test_vector_search_recall_and_odd_rows(spark):
    x = np.random.default_rng(2).normal(size=(3000, 24))
    x[100:200] = x[100]  # copies: ties go to the smaller id
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5020, [0.0] * 24), (5040, [float("nan")] * 24), (5060, [None] * 24), (5080, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert set(got) == set(range(0, 3000, 20))
    hits = 0
    for q, found in got.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({i for i, _ in found} & set(np.lexsort((np.arange(3000), -scores.round(9)))[:10]))
        assert len(found) == 10 and all(abs(s - scores[i]) < 1e-9 for i, s in found)
    assert hits / (10 * len(got)) >= 0.9
    assert nearest.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("lengths", ["equal", "unequal", "one far longer"])
def test_nearest_vectors_of_any_lengths_are_found(spark, lengths):
    random_numbers = np.random.default_rng(5)
    x = random_numbers.normal(size=(16_000, 32))
    x /= np.linalg.norm(x, axis=1)[:, None]
    if lengths == "unequal":
        x *= random_numbers.lognormal(size=(len(x), 1))
    elif lengths == "one far longer":
        x[77] *= 1000
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(rows, F.col("vec_id") % 50 == 0).toPandas().groupby("query_id")["vec_id"].agg(set)
    products = x[::50] @ x.T
    products[np.arange(len(products)), np.arange(0, len(x), 50)] = -np.inf
    best = np.argsort(-products, axis=1)[:, :20]
    assert np.mean([len(got[50 * i] & set(b.tolist())) / 20 for i, b in enumerate(best)]) > 0.97


def test_vectors_whose_squares_are_no_doubles_are_ranked(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (1, [1e-200, 0.0]), (2, [1e200, 1e200]), (3, [5e-324, 0.0]), (4, [-1e-200, 1.0])], "vec_id long, embedding array<double>")
    assert [r["vec_id"] for r in nearest.nearest_vectors(rows, F.col("vec_id") == 0).orderBy("rank").collect()] == [2, 1, 3, 4]
