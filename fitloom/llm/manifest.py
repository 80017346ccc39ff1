"""A tamper-proof manifest of a dataset: a hash tree over all of its rows.

Every row has a digest. The digests of a partition of the dataset, in order of
their keys, are the leaves of a tree in which each node hashes its children;
the roots of all partitions are the leaves of one more tree. Its root stands
for the whole dataset, and a row together with the digests beside its way up
proves that it is part of it.

Nodes are processed in order of time. A node is labelled with its level, tree
and place, and what it has to say waits in a queue, ordered by label, for the
node that needs it. Here that queue is Spark's shuffle. One sweep upwards brings
digests to parents, a level at a time; a second one, downwards, brings every
node the end of its proof, to which it adds its own siblings. No task ever holds
more than a few siblings at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.tables import stored
from fitloom.operators.rank import ordered_index

PATH = "array<struct<before:string,after:string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values. Each is preceded by its length in bytes, so no
    two rows can read alike; null is a hyphen."""
    values = [F.coalesce(F.concat(F.octet_length(c.cast("string")), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*values), 256)


def upwards(nodes: DataFrame, fan: int) -> list[DataFrame]:
    """The levels of all trees: rows (tree, place, width, digest), `width` being
    how many nodes the tree has on that level. All but the first level have the
    digests of a node's `children`."""
    levels = [nodes]
    width = nodes.agg(F.max("width")).first()[0] or 0
    while width > 1:
        below, width = levels[-1].where("width > 1"), -(-width // fan)
        children = F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"]
        parents = below.groupBy(
            "tree", F.floor(F.col("place") / fan).alias("place"), F.ceil(F.col("width") / fan).alias("width")
        ).agg(children.alias("children"))
        levels.append(stored(parents.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "tree-level"))
    return levels


def downwards(levels: list[DataFrame], above: DataFrame, fan: int) -> DataFrame:
    """The first level with the `path` of every node: what lies before and after
    it among its siblings, from its own level to the top. `above` (tree, path,
    subroot) says how the paths of each tree end."""
    done = None
    for nodes in reversed(levels):
        tops = nodes.where("width = 1").join(above, "tree")
        if done is None:
            done = tops
            continue
        parents = done.select("tree", F.col("place").alias("_up"), F.col("children").alias("_all"), F.col("path").alias("_end"), "subroot")
        at = (F.col("place") % fan).cast("int")
        siblings = F.struct(
            F.array_join(F.slice("_all", F.lit(1), at), "").alias("before"),
            F.array_join(F.slice("_all", at + 2, F.lit(fan)), "").alias("after"),
        )
        below = nodes.where("width > 1").withColumn("_up", F.floor(F.col("place") / fan)).join(parents, ["tree", "_up"])
        below = below.withColumn("path", F.concat(F.array(siblings), "_end"))
        done = below.select(tops.columns).union(tops)
    return done


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the digests beside its way up lead to."""
    return F.aggregate(path, leaf, lambda digest, beside: F.sha2(F.concat(beside["before"], digest, beside["after"]), 256))


def proof_digest(path: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's siblings upwards."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["before"], beside["after"])), ""), 256)


def manifest(rows: DataFrame, part: str, key: str, digest: str = "leaf", fan: int = 8) -> DataFrame:
    """Add to every row its proof (`path`), the root of its partition
    (`subroot`) and of the dataset (`root`).

    `part` and `key` name the columns that partition and order the rows, null
    first; rows with equal keys are in order of their digests. Other columns
    are kept, whatever their names. No row: no root."""
    own = F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")
    leaves = rows.select(F.col(f"`{part}`").alias("part"), F.col(f"`{key}`").alias("key"), F.col(f"`{digest}`").alias("digest"), own)
    leaves = ordered_index(leaves, ["part"], [F.col("key"), F.col("digest")], "place")
    trees = leaves.groupBy(F.col("part").alias("name")).agg(F.count("*").alias("width"))
    trees = stored(ordered_index(trees.withColumn("all", F.lit(0)), ["all"], [F.col("name")], "tree"), "tree-names")
    leaves = leaves.join(trees.drop("all"), F.col("part").eqNullSafe(F.col("name"))).select("tree", "place", "width", "digest", "row")
    leaves = stored(leaves, "tree-leaves")

    levels = upwards(leaves, fan)
    tops = [level.where("width = 1").select("tree", "digest") for level in levels]
    subroots = tops[0]
    for top in tops[1:]:
        subroots = subroots.union(top)
    subroots = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(trees.count()).cast("long").alias("width"), "digest"
    )
    upper = upwards(stored(subroots, "tree-roots"), fan)
    root = upper[-1].select("digest").first()
    start = rows.sparkSession.range(1).select(
        F.col("id").alias("tree"), F.array().cast(PATH).alias("path"), F.lit(None).cast("string").alias("subroot")
    )
    above = downwards(upper, start, fan).select(F.col("place").alias("tree"), "path", F.col("digest").alias("subroot"))
    return downwards(levels, stored(above, "tree-tops"), fan).select(
        "row.*", "path", "subroot", F.lit(root["digest"] if root else None).cast("string").alias("root")
    )
