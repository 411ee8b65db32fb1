"""Merkle manifest of a dataset, computed by time-forward processing over sorted node labels.

The rows of each tree stand in a fixed order and every ``FANOUT`` consecutive nodes have a common
parent. A node's label is its level and place, so children come before parents. Digests travel
forward: each node sends its own to its parent's label and is done with. A second sweep in reverse
order sends every node the part of its proof that lies above it.

The queue that delivers messages in label order is external. Labels are cut into bands of
``LEVELS`` levels and bands into blocks that hang below one node. Between bands messages are a table
that Spark sorts and deals out by block; inside a block a heap holds them. So no task sees more than
``FANOUT ** LEVELS`` nodes, whatever a tree's size, and a tree of n rows takes a number of bands that
is logarithmic in n.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.operators.joins import resplit

FANOUT = 3
LEVELS = 8  # of a band; a block has up to 3**8 = 6,561 nodes on its lowest level
OWN = "."  # where a node's own digest goes between its siblings in a proof


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 over ``values``: ``-`` for null, else the length in UTF-8 bytes, ``:`` and the value as text."""
    texts = [(F.col(f"`{v}`") if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to when each level of ``proof`` takes in the digest of the level below."""
    return F.when(proof == "", leaf).otherwise(F.aggregate(F.split(proof, " "), leaf, lambda digest, level: F.sha2(F.replace(level, F.lit(OWN), digest), 256)))


def siblings(proof: Column) -> Column:
    """The digests a proof holds, from the leaf's level to the root, left to right."""
    return F.translate(proof, f"{OWN} ", "")


def _inner_nodes(digests: list[str], n: int, levels: int) -> Iterator[tuple[int, int, list[str], str]]:
    """Level, place, children's digests and digest of each node above the lowest level of a block, in label order.

    ``n`` is the size of the block's tree. If the block holds all of it, the last node is the root.
    """
    levels = next((k for k in range(levels) if FANOUT**k >= n), levels)
    queue = [(1, i // FANOUT, i, digest) for i, digest in enumerate(digests)] if levels else []  # receiver's label, sender's place, message
    while queue:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heappop(queue)[3])
        digest = sha256("".join(children).encode()).hexdigest()
        yield level, place, children, digest
        if level < levels:
            heappush(queue, (level + 1, place // FANOUT, place, digest))


def _blocks(nodes: DataFrame, levels: int) -> GroupedData:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT**levels)).groupBy("tree", "block")


def number_rows(spark: SparkSession, rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their ``place`` (from 0) within ``tree`` in the given order, and the tree's size ``n``.

    The rows are range-sorted over all tasks and stored at ``path``. Only counts per task and tree
    are needed to turn places within a task into places within a tree.
    """
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("part", F.spark_partition_id()).withColumn("seq", F.monotonically_increasing_id()).write.parquet(path)
    stored = spark.read.parquet(path)
    runs = stored.groupBy("tree", "part").agg(F.min("seq").alias("first"), F.count("*").alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part")) - F.col("size")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("size").over(tree).alias("n"))
    placed = stored.join(resplit(runs, "tree", "part"), ["tree", "part"])
    return placed.withColumn("place", F.col("seq") + F.col("shift")).drop("part", "seq", "shift")


def climb(spark: SparkSession, nodes: DataFrame, path: str, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """The lowest nodes of every band of levels, from the leaves up, and the root of each tree."""

    def rise(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        n, digest = block["n"][0].as_py(), block["digest"][0].as_py()
        for *_, digest in _inner_nodes(block["digest"].to_pylist(), n, levels):
            pass
        return pa.table({"tree": block["tree"][:1], "place": block["block"][:1], "n": pa.array([-(-n // FANOUT**levels)]), "digest": pa.array([digest])})

    largest, bands = nodes.agg(F.max("n")).first()[0] or 0, []
    while not bands or largest > 1:
        bands.append(nodes)
        above = _blocks(nodes.select("tree", "place", "n", "digest"), levels)
        above.applyInArrow(rise, "tree string, place long, n long, digest string").write.parquet(f"{path}-{len(bands)}")
        nodes = spark.read.parquet(f"{path}-{len(bands)}")
        largest = -(-largest // FANOUT**levels)
    return bands, nodes


def descend(bands: list[DataFrame], proofs: DataFrame, levels: int) -> DataFrame:
    """The leaves with their proofs; ``proofs`` (tree, place, proof) has those of the roots."""

    def sink(block: pa.Table, above: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        inner = list(_inner_nodes(block["digest"].to_pylist(), block["n"][0].as_py(), levels))
        queue = [(-inner[-1][0] if inner else 0, 0, above["proof"][0].as_py())]  # now higher levels come first
        for level, place, children, _ in sorted(inner, key=lambda node: (-node[0], node[1])):
            proof = heappop(queue)[2]
            for i in range(len(children)):
                own = "".join([*children[:i], OWN, *children[i + 1 :]])
                heappush(queue, (1 - level, place * FANOUT + i, f"{own} {proof}" if proof else own))
        return block.drop_columns("block").append_column("proof", pa.array([heappop(queue)[2] for _ in range(len(block))], pa.string()))

    for nodes in reversed(bands):
        schema = T.StructType([*nodes.schema.fields, T.StructField("proof", T.StringType())])
        above = proofs.select("tree", "place", "proof").groupBy("tree", "place")
        proofs = _blocks(nodes, levels).cogroup(above).applyInArrow(sink, schema)
    return proofs


def build_manifest(spark: SparkSession, rows: DataFrame, work_dir: str, leaf: Column, *, tree: str = "source", order: str = "doc_id", levels: int = LEVELS, **kept: Column) -> DataFrame:
    """Per row of ``rows``: ``order``, the ``kept`` columns, leaf, subroot, root and ``proof``.

    Rows with an equal ``tree`` value form a tree, sorted by ``order``; the trees' roots, sorted by
    that value, form the tree that leads to ``root``. Nulls come first, strings in the order of their
    UTF-8 bytes. A proof has a word per level, from the leaf up: the siblings' digests with a dot where
    the own one belongs. It is empty for the only row of the only tree. Repeated rows are leaves of
    their own, other columns are ignored, and an empty table gives an empty manifest. Intermediate
    tables are written below ``work_dir``.
    """
    columns = {order: F.col(f"`{order}`"), **kept}
    key = F.coalesce(F.concat(F.lit("="), F.col(f"`{tree}`").cast("string")), F.lit(""))
    hashed = rows.select(key.alias("tree"), leaf.alias("digest"), F.struct(*[c.alias(name) for name, c in columns.items()]).alias("row"))
    hashed.write.parquet(f"{work_dir}/hashed")
    leaves = number_rows(spark, spark.read.schema(hashed.schema).parquet(f"{work_dir}/hashed"), [f"row.`{order}`", "digest"], f"{work_dir}/leaves")
    bands, subroots = climb(spark, leaves, f"{work_dir}/nodes", levels)

    tops = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    upper, root = climb(spark, number_rows(spark, tops, ["name"], f"{work_dir}/subroots"), f"{work_dir}/upper", levels)
    found = root.first()
    above = descend(upper, root.withColumn("proof", F.lit("")), levels)
    proved = descend(bands, above.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof"), levels)
    subroots = subroots.select("tree", F.col("digest").alias("subroot"))
    out = proved.join(resplit(subroots, "tree", "subroot"), "tree")
    return out.select("row.*", F.col("digest").alias("leaf"), "subroot", F.lit(found and found["digest"]).cast("string").alias("root"), "proof")
