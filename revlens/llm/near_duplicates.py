"""Texts that share most of their runs of five words: a Jaccard similarity join with exact results per text.

1. Texts with the same words in the same order are one text from here on.
2. MinHash bands find texts that may be alike. Every text has TREES short signatures, and texts with an equal one share a
   node. All signatures have the same length: the longest with which a pair at the threshold shares one with probability
   RECALL.
3. Inside a trie node, texts are compared with a few pivots by their whole signatures. Jaccard distance obeys the triangle
   inequality, so a text very close to a pivot needs no comparison of its own. This gives groups that hold every link.
4. Texts of a group are compared exactly, in blocks of bounded size, and each counts its links.

Only group members, an edge for each and counts leave a task, never all pairs of a group, and groups of any size are split.

Defined results: null texts and texts without words are alone; texts of fewer than five words are alike only if all their
words are equal; A-Z count as a-z; repeated rows are copies of each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revlens.llm.batches import text_slices
from revlens.llm.components import components
from revlens.llm.store import stored
from revlens.llm.words import Words, hash_words, mix, shingles, text_bytes

WIDTH, THRESHOLD = 5, 0.8
TREES, LONGEST_PREFIX, RECALL = 32, 8, 0.999999
LINKED, CLOSE = 0.5, 0.8  #: estimated similarity to a pivot that puts a text in its group, and that settles it
NODE_TEXTS = 65_536  #: texts (on average) of a trie node's block; a task compares the signatures of two blocks
BLOCK_TEXTS, BLOCK_WORDS = 1024, 1_000_000  #: most texts and words (on average) of a block that is compared exactly


def prefix_length(threshold: float = THRESHOLD, trees: int = TREES, longest: int = LONGEST_PREFIX, recall: float = RECALL) -> int:
    """The longest prefix with which the forest still finds a pair at the threshold with the wanted probability."""
    length = longest
    while length > 1 and 1 - (1 - threshold**length) ** trees < recall:
        length -= 1
    return length


_DEPTH = prefix_length()
_random = np.random.default_rng(11)
_FLIPS = _random.integers(0, 2**32, TREES * _DEPTH, dtype=np.uint32)
_FACTORS = _random.integers(0, 2**31, TREES * _DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def _text_ids(words: Words, sh: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A 64-bit number for each text's sequence of words; 0 without words."""
    place = np.arange(len(sh)) - np.repeat(offsets[:-1], np.diff(offsets))
    full = offsets[:-1] < offsets[1:]
    out = np.zeros(len(offsets) - 1, np.uint64)
    if full.any():
        out[full] = mix(np.add.reduceat(mix(sh + place.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), offsets[:-1][full]))
    return out


def _signatures(sh: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """MinHash values, a row for each text that has words."""
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    low = (sh >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(begins), len(_FLIPS)), np.uint32)
    for k, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS)):
        if len(begins):
            x = (low ^ flip) * factor
            out[:, k] = np.minimum.reduceat((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D), begins)
    return out


def sign(docs: DataFrame) -> DataFrame:
    """(doc_id, node, n, keys, signature): the text's number, its runs, its prefix in each tree, and a byte per MinHash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = np.arange(TREES, dtype=np.uint64)
        for batch in text_slices(batches):
            words = hash_words(*text_bytes(batch.column("text")))
            sh, offsets = shingles(words, WIDTH)
            full = np.diff(offsets) > 0
            values = _signatures(sh, offsets)
            keys = np.repeat(tree[None, :], len(values), 0)
            for level in range(_DEPTH):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, level::_DEPTH])
            at = np.r_[0, np.cumsum(full)].astype(np.int32)
            signature = [x.tobytes() for x in (values >> np.uint32(24)).astype(np.uint8)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(_text_ids(words, sh, offsets).view(np.int64)), pa.array(np.diff(offsets)),
                pa.ListArray.from_arrays(pa.array(at * TREES), pa.array(keys.view(np.int64).ravel())),
                pa.array(signature, pa.binary()).take(pa.array(np.where(full, at[:-1], 0), mask=~full))],
                names=["doc_id", "node", "n", "keys", "signature"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("node", T.LongType()), T.StructField("n", T.LongType()),
                           T.StructField("keys", T.ArrayType(T.LongType())), T.StructField("signature", T.BinaryType())])
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows of each key, from batches in which equal keys are adjacent."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), batch.num_rows]
        for a, b in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(a, b - a)
            if held and held[-1].column(key)[0].as_py() != part.column(key)[0].as_py():
                yield pa.Table.from_batches(held)
                held = []
            held.append(part)
    if held:
        yield pa.Table.from_batches(held)


def _pivot_edges(nodes: np.ndarray, signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An edge from each text to the first one of its group, where any two texts at the threshold share a group."""
    group, open_ = np.arange(len(nodes)), np.ones(len(nodes), bool)
    while open_.any():
        pivot = int(np.argmax(open_))
        alike = (signatures == signatures[pivot]).mean(1)
        joined = np.zeros(len(nodes), bool)
        joined[group[alike >= LINKED]] = True  # groups that the pivot connects
        members = joined[group]
        group[members] = group[members].min()
        open_ &= alike < CLOSE
        open_[pivot] = False
    linked = group != np.arange(len(nodes))
    return nodes[linked], nodes[group[linked]]


def candidate_groups(texts: DataFrame) -> DataFrame:
    """(node, component) of texts (node, keys, signature) that may have links.

    Trie nodes of many texts are cut into blocks, and every two blocks of a node meet in some task.
    """
    keys = texts.select("node", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key", F.ceil(F.col("c") / NODE_TEXTS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = keys.join(shared, "key").select("key", "node", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pair = F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))
    rows = dealt.select("node", pair.alias("key")).join(texts.select("node", "signature"), "node")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        us, vs = [], []
        for table in _runs(batches, "key"):
            signatures = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(table.num_rows, -1)
            u, v = _pivot_edges(table.column("node").to_numpy(), signatures)
            us.append(u)
            vs.append(v)
            if sum(map(len, us)) > 100_000:
                pairs = np.unique(np.stack([np.concatenate(us), np.concatenate(vs)]), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["u", "v"])
                us, vs = [], []
        if us:
            pairs = np.unique(np.stack([np.concatenate(us), np.concatenate(vs)]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["u", "v"])

    return components(rows.select("key", "node", "signature").repartition("key").sortWithinPartitions("key", "node").mapInArrow(link, "u long, v long"))


def _shared_runs(owner: np.ndarray, sh: np.ndarray, rows: int) -> np.ndarray:
    """For each pair of texts, the number of runs that both have; owner and sh: distinct (text, run)."""
    _, of, times = np.unique(sh, return_inverse=True, return_counts=True)
    common = times[of] > 1
    owner, (_, of) = owner[common], np.unique(of[common], return_inverse=True)
    out = np.zeros((rows, rows), np.float32)
    order = np.argsort(of, kind="stable")
    owner, of = owner[order], of[order]
    width = 4096
    for a in range(0, int(of[-1]) + 1 if len(of) else 0, width):
        x, y = np.searchsorted(of, [a, a + width])
        part = np.zeros((rows, width), np.float32)
        part[owner[x:y], of[x:y] - a] = 1
        out += part @ part.T
    return out


def exact_links(docs: DataFrame, texts: DataFrame, groups: DataFrame) -> DataFrame:
    """(node, first, links) per text and block pair: its links there, and the smallest text that they lead to."""
    members = groups.join(texts.select("node", "n", "doc_id"), "node")
    sizes = members.groupBy("component").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("n") / BLOCK_WORDS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    dealt = members.join(sizes, "component").select("doc_id", "node", "component", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    pair = F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other"))
    # The texts cross the network once, by id; only those in groups go on.
    rows = dealt.select("doc_id", "node", "own", (F.col("own") == F.col("other")).alias("alone"), pair.alias("pair")).join(docs.select("doc_id", "text"), "doc_id")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _runs(batches, "pair"):
            words = hash_words(*text_bytes(table.column("text")))
            sh, offsets = shingles(words, WIDTH)
            nodes = table.column("node").to_numpy()
            _, once = np.unique(nodes, return_index=True)  # ids may repeat
            right = np.zeros(len(nodes), bool)
            right[once] = True
            right &= _text_ids(words, sh, offsets).view(np.int64) == nodes
            local = np.cumsum(right) - 1
            of = np.repeat(np.arange(len(nodes)), np.diff(offsets))
            keep = right[of]
            of, runs = local[of[keep]], sh[keep]
            order = np.lexsort((runs, of))
            of, runs = of[order], runs[order]
            first = np.r_[True, (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])][:len(of)]
            of, runs, nodes = of[first], runs[first], nodes[right]
            n = np.bincount(of, minlength=len(nodes)).astype(np.float32)
            both = _shared_runs(of, runs, len(nodes))
            linked = both >= np.float32(THRESHOLD - 1e-6) * (n[:, None] + n[None, :] - both)
            np.fill_diagonal(linked, False)
            own = table.column("own").to_numpy()[right]
            if not table.column("alone")[0].as_py():
                linked &= own[:, None] != own[None, :]  # pairs within a block are another task's
            at, other = np.nonzero(linked)
            begins = np.flatnonzero(np.r_[True, at[1:] != at[:-1]][:len(at)])
            least, before = nodes.copy(), None
            while len(at) and not np.array_equal(least, before):  # the smallest text that links lead to
                before = least.copy()
                least[at[begins]] = np.minimum(before[at[begins]], np.minimum.reduceat(before[other], begins))
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(least), pa.array(linked.sum(1).astype(np.int64))], names=["node", "first", "links"])

    return rows.repartition("pair").sortWithinPartitions("pair").mapInArrow(compare, "node long, first long, links long")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, class_id, n_links) for every row of docs: the smallest id among all documents connected with it by links,
    and the number of other texts at least THRESHOLD similar to its own."""
    signed = stored(sign(docs), "signatures")
    texts = stored(signed.where("n > 0").groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n").alias("n"), F.first("keys").alias("keys"),
                                                             F.first("signature").alias("signature")), "texts")
    links = stored(exact_links(docs, texts, candidate_groups(texts)), "links")
    joined = components(links.select(F.col("node").alias("u"), F.col("first").alias("v")))
    counts = links.groupBy("node").agg(F.sum("links").alias("n_links"))
    ids = texts.select("node", "doc_id").join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = ids.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    classes = ids.select("node", "component").join(lowest, "component").join(counts, "node", "left").select("node", "class_id", "n_links")
    return (signed.select("doc_id", F.when(F.col("n") > 0, F.col("node")).alias("node")).join(classes, "node", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """docs without near duplicates: of each class the document with the smallest id stays, once."""
    others = near_duplicates(docs).where("class_id != doc_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*[F.col(f"`{c}`") for c in docs.columns])
