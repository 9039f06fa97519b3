"""Byte-level BPE encoding and decoding of whole texts by guessing and checking.

Each distinct word is first cut greedily into the longest vocabulary entries. A cut is the BPE encoding exactly when
BPE would keep every two neighbours apart, so all neighbours of a batch are tested together on arrays; only words that
fail are merged step by step. Results equal the `tokenizers` library's for the same vocabulary file.

Defined results: a null text counts as empty and has no tokens; the text of a special token in a document becomes that
token and decodes back to the same text; every row is returned, repeated ones too, with all of its other columns.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from revlens.llm.batches import text_slices

VOCABULARY_FILE = "byte_bpe_50k.json"
#: How the vocabulary's texts are cut into words before any merging.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: Distinct words whose encodings a task keeps; beyond that it starts over.
CACHED_WORDS = 200_000
_NEVER = np.int64(2**62)


def read_vocabulary(folder: str | None = None) -> str:
    """The vocabulary file's text; folder defaults to the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def _printable_bytes() -> dict[str, int]:
    """The vocabulary writes each byte as one visible character: itself if visible, else the next one from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Codec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        as_byte = _printable_bytes()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.id_of = {bytes(as_byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                      if token not in self.special}
        size = 1 + max([*self.id_of.values(), *self.special.values()])
        self.bytes_of = [b""] * size
        for token, i in [*self.id_of.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.bytes_of[i] = token
        self.reach: dict[bytes, int] = {}  # the longest entry that begins with these four bytes
        for token in sorted(self.id_of, key=len):
            self.reach[token[:4]] = max(len(token), 3)
        self.left, self.right = np.full(size, -1), np.full(size, -1)
        self.made_at = np.full(size, -1)  # the merge that makes a token; -1 for single bytes
        self.byte_ids = np.array([self.id_of[bytes([b])] for b in range(256)])
        keys, made = [], []
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = (bytes(as_byte[c] for c in part) for part in (merge.split(" ") if isinstance(merge, str) else merge))
            i, j, k = self.id_of[a], self.id_of[b], self.id_of[a + b]
            self.left[k], self.right[k], self.made_at[k] = i, j, rank
            keys.append((i << 32 | j, rank))
            made.append(k)
        keys.sort()
        self.pair_keys, self.pair_ranks = (np.array(x, np.int64) for x in zip(*keys))
        self.made = np.array(made)  # the token of each merge
        self.word = regex.compile(WORD_PATTERN)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.token_lengths = np.array([len(t) for t in self.bytes_of], np.int64)
        self.token_starts = np.concatenate([[0], np.cumsum(self.token_lengths)])
        self.token_data = np.frombuffer(b"".join(self.bytes_of), np.uint8)
        self.forget()

    def forget(self) -> None:
        self.index_of: dict[str, int] = {}
        self.ids = np.zeros(0, np.uint32)  # encodings of the words seen so far, end to end
        self.starts = np.zeros(1, np.int64)

    def guess(self, word: bytes) -> list[int]:
        """Longest vocabulary entries from left to right."""
        out, at, end, id_of = [], 0, len(word), self.id_of
        while at < end:
            stop = min(end, at + self.reach.get(word[at:at + 4], 3))
            while word[at:stop] not in id_of:
                stop -= 1
            out.append(id_of[word[at:stop]])
            at = stop
        return out

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The merge that joins a[i] and b[i], or _NEVER."""
        key = a << 32 | b
        at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)

    def keeps_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging would leave each token a[i] beside b[i] as they are.

        Undo the merges of the two tokens from the last to the first. The parts that touch at each moment must have
        no merge of their own that comes before the one just undone.
        """
        a, b = a.astype(np.int64), b.astype(np.int64)
        apart, open_ = np.ones(len(a), bool), np.arange(len(a))
        until = np.full(len(a), _NEVER)
        while len(open_):
            joined = self.rank_of(a, b) < until
            apart[open_[joined]] = False
            made_a, made_b = self.made_at[a], self.made_at[b]
            go = ~joined & ((made_a >= 0) | (made_b >= 0))
            a, b, made_a, made_b, open_ = a[go], b[go], made_a[go], made_b[go], open_[go]
            undo_a = made_a > made_b
            until = np.where(undo_a, made_a, made_b + 1)  # equal merges happen from left to right
            a, b = np.where(undo_a, self.right[a], a), np.where(undo_a, b, self.left[b])
        return apart

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Exact encodings, end to end, and their lengths: in every word, apply its earliest merge wherever it fits
        from left to right, until no word has any."""
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(parts):
            rank = np.full(len(parts), _NEVER)  # of each part with the next one
            rank[:-1] = np.where(owner[1:] == owner[:-1], self.rank_of(parts[:-1], parts[1:]), _NEVER)
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[begins, len(parts)])
            first = np.repeat(np.minimum.reduceat(rank, begins), sizes)
            if (ended := first == _NEVER).any():
                done.append((owner[ended], parts[ended]))
                parts, owner, rank, first = (x[~ended] for x in (parts, owner, rank, first))
            joins = rank == first
            at = np.arange(len(parts))
            before = np.maximum.accumulate(np.where(joins, -1, at))  # last part before a run of equal merges
            joins &= (at - before) % 2 == 1
            parts = np.where(joins, self.made[np.where(joins, rank, 0)], parts)
            keep = np.r_[True, ~joins[:-1]][:len(parts)]
            parts, owner = parts[keep], owner[keep]
        owner, parts = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return parts[order], np.bincount(owner, minlength=len(words))

    def learn(self, words: list[str]) -> None:
        """Encode words not met before."""
        raw = [w.encode() for w in words]
        tokens = [[self.special[w]] if w in self.special else self.guess(r) for w, r in zip(words, raw)]
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        ids = np.fromiter(chain.from_iterable(tokens), np.int64, int(lengths.sum()))
        owner = np.repeat(np.arange(len(tokens)), lengths)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(ids[inside] << 32 | ids[inside + 1], return_inverse=True)
        wrong = np.unique(owner[inside[~self.keeps_apart(pairs >> 32, pairs & 0xFFFFFFFF)[where]]])
        starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
        if len(wrong):
            merged, lengths[wrong] = self.merge([raw[i] for i in wrong])
            starts[wrong] = len(ids) + np.cumsum(lengths[wrong]) - lengths[wrong]
            ids = np.concatenate([ids, merged])
        ids, ends = _gather(ids, starts, lengths)
        self.index_of.update(zip(words, range(len(self.index_of), len(self.index_of) + len(words))))
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + ends[1:]])

    def words(self, text: str) -> list[str]:
        if self.specials is None or not any(s in text for s in self.special):
            return self.word.findall(text)
        return [w for part in self.specials.split(text) for w in ([part] if part in self.special else self.word.findall(part))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts end to end, offsets)."""
        cut = [self.words(t) for t in texts]
        if len(self.index_of) > CACHED_WORDS:
            self.forget()
        fresh = list(set().union(*cut).difference(self.index_of)) if cut else []
        if fresh:
            self.learn(fresh)
        counts = np.fromiter(map(len, cut), np.int64, len(cut))
        index = np.fromiter(map(self.index_of.__getitem__, chain.from_iterable(cut)), np.int64, int(counts.sum()))
        ids, ends = _gather(self.ids, self.starts[index], self.starts[index + 1] - self.starts[index])
        return ids, ends[np.concatenate([[0], np.cumsum(counts)])]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of all texts end to end, offsets)."""
        data, ends = _gather(self.token_data, self.token_starts[ids], self.token_lengths[ids])
        return data, ends[offsets]


def _gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of values that begin at starts, end to end, and where each one begins (and the end)."""
    ends = np.concatenate([[0], np.cumsum(lengths)])
    return values[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])], ends


@lru_cache(maxsize=2)
def _codec(vocabulary: str) -> Codec:
    return Codec(vocabulary)


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as an array column; a column of that name in docs is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one tokenizer file, a few MB
    docs = docs.drop(into)
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.ArrayType(T.IntegerType(), False))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in text_slices(batches, text):
            ids, offsets = codec.encode(batch.column(text).fill_null("").to_pylist())
            column = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, into])

    return docs.mapInArrow(run, schema)


def encode_corpus(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """Replace each whole text by token_ids, their number n_tokens, and decodes: whether they stand for exactly that text. The
    texts are read once and don't come back."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType(), False)), T.StructField("n_tokens", T.IntegerType()), T.StructField("decodes", T.BooleanType())])
    docs = docs.drop(*(set(added.names) - {text}))
    kept = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for batch in text_slices(batches, text):
            texts = batch.column(text).fill_null("").to_pylist()
            ids, offsets = codec.encode(texts)
            data, ends = codec.decode(ids.astype(np.int64), offsets)
            same = [data[a:b].tobytes() == t.encode() for t, a, b in zip(texts, ends[:-1], ends[1:])]
            tokens = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), tokens, pa.array(np.diff(offsets), pa.int32()), pa.array(same)], names=[*kept, *added.names])

    return docs.mapInArrow(run, T.StructType([*(docs.schema[c] for c in kept), *added.fields]))


def decode_tokens(encoded: DataFrame, vocabulary: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """Add the text that each array of token ids stands for; bytes that are no UTF-8 become the replacement character."""
    return _read_back(encoded, vocabulary, ids, T.StructType([T.StructField(into, T.StringType())]),
                      lambda _, texts: [pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())])


def token_digests(encoded: DataFrame, vocabulary: str, ids: str = "token_ids") -> DataFrame:
    """Replace the ids by n_tokens, ids_sha256 (of little-endian unsigned 32-bit ids) and decoded_sha256 (of the
    decoded text in UTF-8), to compare two encodings of a corpus without storing them."""
    schema = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
                           T.StructField("decoded_sha256", T.StringType())])

    def digests(tokens: list[np.ndarray], texts: list[bytes]) -> list[pa.Array]:
        return [pa.array([len(t) for t in tokens], pa.int64()),
                pa.array([hashlib.sha256(t.astype("<u4").tobytes()).hexdigest() for t in tokens], pa.string()),
                pa.array([hashlib.sha256(t.decode("utf-8", "replace").encode()).hexdigest() for t in texts], pa.string())]

    return _read_back(encoded, vocabulary, ids, schema, digests).drop(ids)


def _read_back(encoded: DataFrame, vocabulary: str, ids: str, added: T.StructType, columns) -> DataFrame:
    shared = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    encoded = encoded.drop(*added.names)
    rows_at_a_time = 256

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared.value)
        for whole in batches:
            for batch in (whole.slice(i, rows_at_a_time) for i in range(0, whole.num_rows, rows_at_a_time)):
                column = batch.column(ids)
                offsets = np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))]).astype(np.int64)
                flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                data, ends = codec.decode(flat, offsets)
                spans = list(zip(ends[:-1], ends[1:]))
                made = columns([flat[a:b] for a, b in zip(offsets[:-1], offsets[1:])], [data[a:b].tobytes() for a, b in spans])
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=[*batch.schema.names, *added.names])

    return encoded.mapInArrow(run, T.StructType([*encoded.schema.fields, *added.fields]))
