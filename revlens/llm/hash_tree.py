"""Sign a table with one digest, and prove or disprove single rows against it.

Rows are the leaves of a hash tree for each group (such as a language), and the trees' roots are the leaves of one last tree.
Up to eight neighbours share a parent, the digest of their digests end to end. On every level the row in slot 0 of a family
joins the rows at the indices next to its own, and so emits the parent. A row's siblings on the way up, a few hundred bytes a
level, suffice to recompute the root from the row alone: if it differs, the row or its place has changed.

Digests are lowercase hexadecimal SHA-256. Levels are stored as they are made.

Defined results: null is a group of its own and comes first; rows are ordered by key (null first), then digest, so repeated rows
and keys are leaves each and the root doesn't depend on how the table is laid out; a tree of one leaf is that leaf; an empty table
has an empty manifest. Columns beside key and group are kept, but for those named like the added ones, which are replaced.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.llm.numbering import numbered
from revlens.llm.store import stored

FAMILY = 8  #: neighbours that share a parent
ADDED = ("index", "size", "digest", "subroot", "root", "siblings")
STEPS = "array<struct<before string, after string>>"


def row_digest(*values: Column | str) -> Column:
    """Digest of a row's values in order: each as `-` if null, else its length in UTF-8 bytes, a colon and its text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _parents(nodes: DataFrame) -> DataFrame:
    """The next level of the trees that have more than one node left, with the digests of each parent's family."""
    left = nodes.where("size > 1").select("_tree", "index", "size", "digest")
    heads = left.where(F.col("index") % FAMILY == 0).select("_tree", F.col("index").alias("_head"), F.explode(
        F.sequence(F.col("index"), F.least(F.col("index") + FAMILY, F.col("size")) - 1)).alias("index"))
    families = heads.join(left, ["_tree", "index"]).groupBy("_tree", "_head").agg(
        F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("index", "digest"))).alias("family"))  # FAMILY at most
    digests = F.col("family.digest")
    return stored(families.select("_tree", F.expr(f"_head div {FAMILY}").alias("index"), F.ceil(F.col("size") / FAMILY).alias("size"),
                                  F.sha2(F.array_join(digests, ""), 256).alias("digest"), digests.alias("family")), "tree_level")


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """All levels of the trees (_tree, index, size, digest), leaves first."""
    levels, most = [leaves], leaves.agg(F.max("size")).first()[0] or 0
    while most > 1:
        levels.append(_parents(levels[-1]))
        most = -(-most // FAMILY)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """(_tree, digest) of each tree's root."""
    return reduce(DataFrame.union, [level.where("size = 1").select("_tree", "digest") for level in levels])


def _descend(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with the columns of their tree's row of tops (_tree, subroot, root, siblings), siblings from the leaf up."""
    above = None
    for depth in range(len(levels) - 1, -1, -1):
        level = levels[depth]
        now = level.where("size = 1").join(tops, "_tree")
        if above is not None:
            parents = above.select("_tree", F.col("index").alias("_parent"), F.col("family").alias("_family"), "subroot", "root", F.col("siblings").alias("_up"))
            slot = (F.col("index") % FAMILY).cast("int")
            step = F.struct(F.array_join(F.slice("_family", F.lit(1), slot), "").alias("before"),
                            F.array_join(F.slice("_family", slot + 2, F.lit(FAMILY)), "").alias("after"))
            below = (level.where("size > 1").withColumn("_parent", F.expr(f"index div {FAMILY}")).join(parents, ["_tree", "_parent"])
                     .withColumn("siblings", F.concat(F.array(step), "_up")))
            now = now.unionByName(below.select(*now.columns))
        above = now
    return above


def manifest(rows: DataFrame, leaf: str = "leaf", key: str = "doc_id", group: str = "lang") -> DataFrame:
    """Add subroot (of the row's group), root (of the table) and siblings (the digests before and after the row's own on each
    level, up to the root) to rows that hold their row_digest in the column leaf."""
    kept = [c for c in rows.columns if c not in ADDED]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("-"))  # null comes first
    leaves = stored(rows.select(*kept, tree.alias("_tree"), F.col(leaf).alias("digest")), "leaves")
    levels = _climb(stored(numbered(leaves, [key, "digest"], "_tree"), "numbered_leaves"))
    groups = numbered(_tops(levels).select(F.col("_tree").alias("_of"), "digest"), ["_of"]).withColumn("_tree", F.lit("all"))
    upper = _climb(stored(groups, "groups"))
    root = _tops(upper).select("_tree", F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"), F.array().cast(STEPS).alias("siblings"))
    of_groups = _descend(upper, root).select(F.col("_of").alias("_tree"), F.col("digest").alias("subroot"), "root", "siblings")
    return _descend(levels, stored(of_groups, "subroots")).select(*kept, "subroot", "root", "siblings")


def folded(leaf: Column | str, siblings: Column | str = "siblings") -> Column:
    """The root that follows from a row's digest and its siblings; it equals the table's root if the row is unchanged."""
    return F.aggregate(siblings, F.col(leaf) if isinstance(leaf, str) else leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def proof_digest(siblings: Column | str = "siblings") -> Column:
    """Digest of all siblings from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def audit(rows: DataFrame, found: str = "found") -> DataFrame:
    """Sign rows by their column leaf, then check each against the root with the digest now found for it."""
    return manifest(rows).select("doc_id", "leaf", "subroot", "root", proof_digest().alias("proof_sha256"), folded(found).alias("folded_root"),
                                 (folded(found) == F.col("root")).alias("verified"))
