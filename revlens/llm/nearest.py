"""Nearest vectors by inner product, through an index of binary codes.

Rotations learned from a bounded sample turn each vector into a code of CODE_BITS bits, which is cut into substrings, each
with a table of its values, so that a query's distance to each value is counted once. Summed over the m substrings, they give
its distance to every code of a block. The radius grows by m bits at a time, query by query, until enough codes lie inside
it; their original vectors then give the ranking.

Queries meet all rows in blocks: a task holds one block of each, and the best of all blocks are ranked last. Inner products
become angles by one more coordinate that gives all rows of a block the same length. The rows of a block are about equally
long, as beside a much longer vector the others would all get nearly the same code.

Defined results: vectors that are null, zero, of another length than most, or with null or non-finite components take no
part; a query never finds its own id; rows that share an id count as one, with its best score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

CODE_BITS, SUBSTRING_BITS = 256, 16
SAMPLE = 20_000  #: vectors that the rotations are learned from
ROWS_IN_BLOCK, QUERIES_IN_BLOCK = 16_384, 4_096
ENOUGH = 0.02  #: share of a block that the radius must hold, at least
LEAST = 200  #: codes that it must hold in any case
LENGTHS_PER_DOUBLING = 3  #: ranges of length


@dataclass(frozen=True)
class Coder:
    """Binary codes of vectors that are brought to equal length."""

    centre: np.ndarray
    directions: np.ndarray  #: one column for each bit

    def codes(self, x: np.ndarray, rows: bool) -> np.ndarray:
        """Substring values of a block's rows, or of queries, whose own length doesn't matter."""
        lengths = _lengths(x)
        bits = (_brought_to(x, lengths.max() if rows else lengths) - self.centre) @ self.directions > 0
        return np.packbits(bits, axis=1).view(np.uint16)


def _lengths(x: np.ndarray) -> np.ndarray:
    """Lengths of vectors without a zero one, also of those whose squares are no doubles."""
    largest = np.abs(x).max(1)
    return np.minimum(largest * np.linalg.norm(x / largest[:, None], axis=1), np.finfo(float).max)


def _brought_to(x: np.ndarray, length: np.ndarray | float) -> np.ndarray:
    """The vectors as parts of a length that none exceeds, with one more coordinate that makes up for what they lack."""
    x = x / np.broadcast_to(length, len(x))[:, None]
    return np.column_stack([x, np.sqrt(np.maximum(1 - (x**2).sum(1), 0))])


def learn_codes(sample: np.ndarray, ranges: np.ndarray, rounds: int = 20, seed: int = 3) -> Coder:
    """Principal directions of the sample, rotated so that the signs of the coordinates lose as little as possible; several
    rotations side by side where a code has more bits than the vectors have coordinates. ranges: each vector's range of length."""
    _, of_range = np.unique(ranges, return_inverse=True)
    longest = np.zeros(of_range.max() + 1)
    np.maximum.at(longest, of_range, _lengths(sample))
    x = _brought_to(sample, longest[of_range])
    centre = x.mean(0)
    _, _, axes = np.linalg.svd((x - centre).T @ (x - centre))
    axes = axes[:min(sample.shape[1], CODE_BITS)].T
    v, random, found = (x - centre) @ axes, np.random.default_rng(seed), []
    for _ in range(-(-CODE_BITS // axes.shape[1])):
        rotation, _ = np.linalg.qr(random.normal(size=(axes.shape[1],) * 2))
        for _ in range(rounds):
            u, _, w = np.linalg.svd(np.sign(v @ rotation).T @ v)
            rotation = (u @ w).T
        found.append(axes @ rotation)
    return Coder(centre, np.column_stack(found)[:, :CODE_BITS])


def search_block(query_codes: np.ndarray, queries: np.ndarray, codes: np.ndarray, rows: np.ndarray, k: int,
                 own: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, row number, score) of the k best rows of a block for each query; own: the queries' ids."""
    tables = [np.unique(codes[:, j], return_inverse=True) for j in range(codes.shape[1])]
    m, enough = codes.shape[1], max(LEAST, k + 1, int(ENOUGH * len(rows)))
    found = []
    for a in range(0, len(queries), 64):
        q = query_codes[a:a + 64]
        apart, nearest = np.zeros((len(q), len(rows)), np.uint16), np.full((len(q), len(rows)), 255, np.uint8)
        for j, (values, of_row) in enumerate(tables):
            near = np.take(np.bitwise_count(q[:, j, None] ^ values[None, :]), of_row, axis=1)  # by substring value, then by row
            apart += near
            np.minimum(nearest, near, out=nearest)
        inside, left = np.zeros(apart.shape, bool), np.arange(len(q))
        for s in range(SUBSTRING_BITS + 1):
            reached = (nearest[left] <= s) & (apart[left] < m * (s + 1))
            done = (reached.sum(1) >= enough) | (s == SUBSTRING_BITS)
            inside[left[done]] = reached[done]
            left = left[~done]
            if not len(left):
                break
        at, row = np.nonzero(inside)
        at += a
        other = own[at] != ids[row]
        at, row = at[other], row[other]
        score = np.concatenate([np.zeros(0), *(np.einsum("ij,ij->i", queries[at[i:i + 65536]], rows[row[i:i + 65536]]) for i in range(0, len(at), 65536))])
        order = np.lexsort((ids[row], -score, at))
        at, row, score = at[order], row[order], score[order]
        rank = np.arange(len(at)) - np.searchsorted(at, at)
        found.append((at[rank < k], row[rank < k], score[rank < k]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table.column("embedding").combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k rows with the largest inner product for each query row of vectors (vec_id,
    embedding), nearest first, ties to the smaller id."""
    values = F.col("embedding").cast("array<double>")
    good = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    vectors = vectors.where(F.col("vec_id").isNotNull() & good).select("vec_id", values.alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("_query"))
    norm = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x))
    # where the squares are no doubles, the largest component is near enough
    exponent = F.log2(norm)
    exponent = F.when(F.abs(exponent) < 500, exponent).otherwise(F.log2(F.array_max(F.transform("embedding", F.abs))))
    vectors = vectors.withColumn("_range", F.floor(exponent * LENGTHS_PER_DOUBLING + 0.5).cast("int"))
    facts = vectors.agg(F.count_if("_query").alias("queries"), F.mode(F.size("embedding"), deterministic=True).alias("size")).first()
    result = "query_id long, vec_id long, score double"
    if not facts["queries"]:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    vectors = vectors.where(F.size("embedding") == facts["size"])
    sample = vectors.select("vec_id", "embedding", "_range").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    coder = vectors.sparkSession.sparkContext.broadcast(learn_codes(_matrix(sample), sample.column("_range").to_numpy()))
    # a range of length is cut into blocks of its own; blocks are numbered through all ranges, of which doubles have 6,300 at most
    ranges = vectors.groupBy("_range").agg(F.ceil(F.count("*") / ROWS_IN_BLOCK).cast("int").alias("_blocks"))
    ranges = ranges.withColumn("_before", (F.sum("_blocks").over(W.orderBy("_range")) - F.col("_blocks")).cast("int"))
    row_blocks, query_blocks = ranges.agg(F.sum("_blocks")).first()[0], -(-facts["queries"] // QUERIES_IN_BLOCK)

    def block(blocks: Column) -> Column:
        return F.pmod(F.xxhash64("vec_id"), blocks).cast("int")

    def dealt(df: DataFrame, own: Column, other_blocks: int, names: tuple[str, str]) -> DataFrame:
        # columns of their own, as both sides come from one table
        return df.select(F.col("vec_id").alias("vec_id"), F.col("embedding").alias("embedding"), own.alias(names[0]), F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(names[1]))

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        if not queries.num_rows or not rows.num_rows:
            return empty
        q, x = _matrix(queries), _matrix(rows)
        own, ids = queries.column("vec_id").to_numpy(), rows.column("vec_id").to_numpy()
        at, row, score = search_block(coder.value.codes(q, rows=False), q, coder.value.codes(x, rows=True), x, k, own, ids)
        return pa.table({"query_id": own[at], "vec_id": ids[row], "score": score})

    rows = dealt(vectors.join(F.broadcast(ranges), "_range"), F.col("_before") + block(F.col("_blocks")), query_blocks, ("rb", "qb")).groupBy("qb", "rb")
    queries = dealt(vectors.where("_query"), block(F.lit(query_blocks)), row_blocks, ("qb", "rb")).groupBy("qb", "rb")
    found = queries.cogroup(rows).applyInArrow(search, result)
    best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
