"""Exact join of near-duplicate documents by the Jaccard distance of their word n-grams.

Sets of n-grams form a metric space. The join runs in four steps.

1. Every n-gram is counted over the whole corpus. A document whose own n-grams, found in no
   other document, are more than the allowed distance has no partner and drops out.
2. The others nominate pivots: two documents that link share one of the first few n-grams of
   both (rare ones first), and the smallest document that holds such an n-gram is its
   pivot. A document lies in the Voronoi region of the pivot it shares most of them with.
3. A document near a boundary is copied to each region where one of its first n-grams occurs,
   so no linked pair is torn apart.
4. Inside a region, pivot after pivot links the documents in its reach. By the triangle
   inequality, documents whose distances to an earlier pivot differ by more than the
   allowed distance can't link, and a pivot without such candidates is passed over.

Only links that hold groups together leave a region, never all pairs.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.frames import map_batches, map_chunks, pick, text_chunks
from panelkit.operators.joins import resplit
from panelkit.plans.components import connected_components

WORDS = 5  # of an n-gram
PERCENT = 80  # least similarity of a link
PACK_CHARS = 2_000_000  # characters of text whose n-grams are packed together
PART_CHARS = 24_000_000  # characters of text whose n-grams one task counts
COMMON = 8  # documents of a chunk with an n-gram, beyond which it is known to be shared
REGION_BLOCK = 2000  # documents of a region that one task takes; larger regions are joined block by block
KEPT_PIVOTS = 8  # of a region, whose distances rule out pairs
PIECE = 4_000_000  # bytes hashed at a time
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
BLANK = np.isin(np.arange(256), [*b" \t\n\v\f\r"])
MULTIPLIER = 0x9E3779B97F4A7C15
HOT = np.uint64(2**64 - 1)  # stands in for the holders of an n-gram that take no part in the count
HASH_BITS = 58  # of an n-gram, below the magnitude of its count
PACKED_BYTES = 6  # of an n-gram's hash that travel, besides the part it belongs to
RUN = np.dtype([("key", "<u8"), ("size", "<i4"), ("count", "<i4")])  # a document's share of a packed row


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random code per byte, and the powers of the multiplier and of its inverse, modulo 2**64."""
    codes = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64)
    up, down = (np.full(PIECE + 1, x, np.uint64) for x in (MULTIPLIER, pow(MULTIPLIER, -1, 1 << 64)))
    up[0] = down[0] = 1
    return codes, np.cumprod(up), np.cumprod(down)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(raw: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of every word of ``raw``; it ends with a blank."""
    codes, up, down = _powers()
    starts, hashes, at = [], [], 0
    begun = None  # start and sum of a word that goes on in the next piece
    while at < len(raw):
        stop = len(raw)
        within = False
        if stop - at > PIECE:  # cut behind a blank, or within a longer word
            blanks = np.flatnonzero(BLANK[np.frombuffer(raw, np.uint8, PIECE, at)])
            within = not len(blanks)
            stop = at + (PIECE if within else int(blanks[-1]) + 1)
        letters = np.frombuffer(raw, np.uint8, stop - at, at)
        inside = np.concatenate(([False], ~BLANK[letters], [False]))
        first, last = np.flatnonzero(~inside[:-1] & inside[1:]), np.flatnonzero(inside[:-1] & ~inside[1:])
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(codes[letters] * up[: len(letters)])))
        sums, first = (total[last] - total[first]) * down[first], first + at
        if begun:
            start, total = begun
            if len(first) and first[0] == at:
                total = total + sums[:1] * np.uint64(pow(MULTIPLIER, at - start, 1 << 64))
                sums, first = sums[1:], first[1:]
            sums, first = np.append(total, sums), np.append(start, first)
        begun = (int(first[0]), sums[:1]) if within else None
        if not within:
            hashes.append(_mixed(sums))
            starts.append(first)
        at = stop
    return np.concatenate(starts), np.concatenate(hashes)


def ngram_sets(texts: list[str], n: int = WORDS) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct word n-grams; all words as one where there are fewer."""
    parts = [t.encode().translate(LOWER) for t in texts]
    starts, words = word_hashes(b"\n".join([*parts, b""]))
    cuts = np.searchsorted(starts, np.cumsum([0, *(len(p) + 1 for p in parts)]))
    grams = np.zeros(max(0, len(words) - n + 1), np.uint64)
    for k in range(n):
        grams = grams * np.uint64(MULTIPLIER) + words[k : k + len(grams)]
    grams = _mixed(grams)
    out = []
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        if b - a >= n:
            out.append(np.unique(grams[a : b - n + 1]))
        else:
            out.append(np.frombuffer(hashlib.blake2b(words[a:b].tobytes(), digest_size=8).digest(), np.uint64)[: b - a])
    return out


def set_key(grams: np.ndarray) -> int | None:
    """A 64-bit digest that stands for the set; texts with equal sets share it. None for an empty set."""
    return int.from_bytes(hashlib.blake2b(grams.tobytes(), digest_size=8).digest(), "little", signed=True) if len(grams) else None


def document_sets(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, the hash of its text, the size of its set and the set's key."""

    def work(rows: pa.RecordBatch, texts: list[str]) -> dict:
        sets = ngram_sets(texts)
        return {"doc_id": rows.column("doc_id"), "text_hash": rows.column("text_hash"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()), "set_key": pa.array([set_key(s) for s in sets], pa.int64())}

    kind = dict(docs.dtypes)["doc_id"]
    return map_chunks(pick(docs, doc_id="doc_id", text="text", text_hash=F.xxhash64("text")), f"doc_id {kind}, text_hash long, n_shingles long, set_key long", work)


def shared_parts(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Sets of which at least ``percent`` % occur in other sets too: key, size and those n-grams, rare ones first.

    N-grams travel packed, a row for each chunk of texts and part of all hashes. Those that many
    texts of a chunk hold are known to be common. Only one of their holders takes part in the
    count, with a mark, so no n-gram gathers all its holders in one task. The magnitude of an
    n-gram's count comes to stand above its hash, the same for all holders, which puts rare ones first.
    """
    parts = max(1, -(-(docs.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_chunks(batch, chars=PACK_CHARS):
                sets = {set_key(s): s for s in ngram_sets(texts) if len(s)}
                if not sets:
                    continue
                sizes = np.array([len(s) for s in sets.values()])
                grams, owner = np.concatenate([*sets.values()]), np.repeat(np.arange(len(sets)), sizes)
                order = np.argsort(grams, kind="stable")
                begins = np.flatnonzero(np.concatenate(([True], np.diff(grams[order]) != 0)))
                held = np.diff(np.append(begins, len(order)))
                place = np.arange(len(order)) - np.repeat(begins, held)
                grams, owner, common = grams[order], owner[order], np.repeat(held, held) > COMMON
                part = np.where(common & (place > 0), -1 - owner % parts, (grams % np.uint64(parts)).astype(np.int64))
                marked = np.flatnonzero(common & (place == 0))
                part, grams, owner = np.append(part, part[marked]), np.append(grams, grams[marked]), np.append(owner, np.full(len(marked), len(sets)))
                order = np.argsort(part * (len(sets) + 1) + owner)
                part, grams, owner = part[order], grams[order], owner[order]
                keys, sizes = np.append(np.array([*sets], np.int64).view(np.uint64), HOT), np.append(sizes, 0)
                cuts = [*np.flatnonzero(np.concatenate(([True], np.diff(part) != 0))), len(part)]
                rows = []
                for a, b in zip(cuts, cuts[1:], strict=False):
                    who, count = np.unique(owner[a:b], return_counts=True)
                    runs = np.empty(len(who), RUN)
                    runs["key"], runs["size"], runs["count"] = keys[who], sizes[who], count
                    hashes = (grams[a:b] // np.uint64(parts)).view(np.uint8).reshape(-1, 8)[:, :PACKED_BYTES] if part[a] >= 0 else grams[a:b]
                    rows.append((int(part[a]), hashes.tobytes(), runs.tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)], names=["part", "grams", "runs"])

    def count(rows: pa.Table) -> pa.Table:
        # The largest arrays of the join: positions take 32 bits, and what is used up makes room for the next.
        part = rows["part"][0].as_py()
        runs = np.frombuffer(b"".join(rows["runs"].to_pylist()), RUN)
        owner = np.repeat(np.arange(len(runs), dtype=np.int32), runs["count"])
        width = PACKED_BYTES if part >= 0 else 8
        grams, at = np.zeros((len(owner), 8), np.uint8), 0
        for chunk in rows["grams"].chunks:
            for packed in chunk:
                piece = np.frombuffer(packed.as_buffer(), np.uint8).reshape(-1, width)
                grams[at : at + len(piece), :width] = piece
                at += len(piece)
        grams = grams.reshape(-1).view(np.uint64)
        if part < 0:  # known to be common
            grams, home, magnitude = grams // np.uint64(parts), grams % np.uint64(parts), np.uint64(31)
            grams &= np.uint64((1 << 8 * PACKED_BYTES) - 1)
        else:
            order = np.argsort(grams).astype(np.int32)
            grams, owner = grams[order], owner[order]
            del order
            begins = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1]))).astype(np.int32)
            held, key = np.diff(np.append(begins, np.int32(len(grams)))), runs["key"][owner]
            last = np.maximum.reduceat(key, begins)
            several = np.minimum.reduceat(key, begins) != last
            wanted = np.repeat(several, held) & (key != HOT)
            del key, begins
            magnitude = np.repeat(np.where(last == HOT, 31, np.minimum(np.log2(held), 30)).astype(np.uint8), held)[wanted].astype(np.uint64)
            grams, owner, home = grams[wanted], owner[wanted], np.uint64(part)
        grams = (grams * np.uint64(parts) + home) & np.uint64((1 << HASH_BITS) - 1) | magnitude << np.uint64(HASH_BITS)
        pa.default_memory_pool().release_unused()
        return pa.table({"key": runs["key"][owner].view(np.int64), "size": runs["size"][owner], "gram": grams.view(np.int64)})

    packed = map_batches(pick(docs, text="text"), pack, "part long, grams binary, runs binary")
    found = packed.groupBy("part").applyInArrow(count, "key long, size int, gram long")
    whole = found.groupBy("key").agg(F.first("size").alias("size"), F.array_sort(F.collect_set("gram")).alias("grams"))
    return whole.where(100 * F.size("grams") >= percent * F.col("size"))


def assign_regions(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Rows of key and region: each set's own region, and those that it borders on.

    Sets that link have ``percent`` % of either in common, so the first n-grams of both, up to
    one more than may differ, hold a common one. Of two regions that share such an n-gram,
    the smaller gets a copy of the other's set.
    """
    reach = F.size("grams") - F.ceil(percent * F.col("size") / 100).cast("int") + 1
    firsts = sets.select("key", F.explode(F.slice("grams", 1, reach)).alias("gram"))
    pivots = firsts.groupBy("gram").agg(F.min("key").alias("pivot"), F.count("*").alias("n")).where("n > 1").select("gram", "pivot")
    shared = firsts.join(resplit(pivots, "gram", "pivot"), "gram")
    nearest = shared.groupBy("key", "pivot").agg(F.count("*").alias("n")).groupBy("key").agg(F.min(F.struct(-F.col("n"), "pivot"))["pivot"].alias("region"))
    placed = shared.select("gram", "key").join(nearest, "key")
    regions = placed.select("gram", F.col("region").alias("other")).distinct()
    copied = placed.join(resplit(regions, "gram", "other"), "gram").where("other < region").select("key", F.col("other").alias("region"))
    return nearest.union(copied.distinct())


def link_region(sizes: np.ndarray, owner: np.ndarray, grams: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """For each set, the first set of its group. ``grams`` holds the n-grams of all, ``owner`` whose they are, in order."""
    n = len(sizes)
    ids = np.unique(grams, return_inverse=True)[1]
    holders, begins = owner[np.argsort(ids, kind="stable")], np.concatenate(([0], np.cumsum(np.bincount(ids))))
    cuts = np.searchsorted(owner, np.arange(n + 1))
    group, known = np.arange(n), []
    for pivot in range(n):
        rivals = group != group[pivot]
        for distance in known:
            rivals &= np.abs(distance - distance[pivot]) <= 1 - percent / 100 + 1e-9
        if not rivals.any():
            continue
        held = [holders[begins[i] : begins[i + 1]] for i in ids[cuts[pivot] : cuts[pivot + 1]]]
        common = np.bincount(np.concatenate(held), minlength=n)
        common[pivot] = sizes[pivot]  # only shared n-grams are listed
        union = sizes + sizes[pivot] - common
        if len(known) < KEPT_PIVOTS:
            known.append(1 - common / union)
        near = np.unique(group[100 * common >= percent * union])
        group[np.isin(group, near)] = near[0]
    return group


def join_regions(sets: DataFrame, placed: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Links (src, dst) between set keys that hold every group of linked sets together."""
    blocks = placed.groupBy("region").agg(F.ceil(F.count("*") / REGION_BLOCK).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    dealt = placed.join(resplit(blocks, "region", "blocks"), "region").withColumn("own", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))  # every pair of blocks meets once
    dealt = dealt.select("key", "region", "blocks", "own", other.alias("other")).where("blocks = 1 or own <> other")
    dealt = dealt.select("key", "region", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))

    def task(block: pa.Table) -> pa.Table:
        block = block.sort_by("key").combine_chunks()
        keys, lists = block["key"].to_numpy(), block["grams"].combine_chunks()
        owner = np.repeat(np.arange(len(keys)), np.diff(lists.offsets.to_numpy()))
        group = link_region(block["size"].to_numpy(), owner, lists.flatten().to_numpy(), percent)
        linked = np.flatnonzero(group != np.arange(len(keys)))
        return pa.table({"src": keys[linked], "dst": keys[group[linked]]})

    return dealt.join(sets, "key").groupBy("region", "a", "b").applyInArrow(task, "src long, dst long")


def link_documents(spark: SparkSession, docs: DataFrame, work_dir: str, percent: int = PERCENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles, component_id, text_hash (xxhash64 of the text) and group_key.

    ``component_id`` is the smallest doc_id that links lead to, the row's own included.
    Two documents link when their sets of lower-cased word 5-grams are at least ``percent`` %
    alike; a document of fewer words has one n-gram, all its words. A null, empty or blank text
    has an empty set and links with nothing. ``group_key`` tells groups apart even where
    texts share a doc_id, and is null for empty sets. Repeated rows have equal results, other columns are
    ignored, and an empty table gives an empty result. Intermediate tables are written below ``work_dir``.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(os.path.join(work_dir, name))
        return spark.read.schema(df.schema).parquet(os.path.join(work_dir, name))

    rows = stored(document_sets(docs), "documents")
    sets = stored(shared_parts(docs, percent), "sets")
    links = join_regions(sets, stored(assign_regions(sets, percent), "regions"), percent)
    groups = connected_components(spark, links, os.path.join(work_dir, "groups"))
    firsts = rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
    firsts = firsts.join(groups.withColumnRenamed("node", "set_key"), "set_key", "left").where("n > 1 or label is not null").withColumn("label", F.coalesce("label", "set_key"))
    smallest = firsts.groupBy("label").agg(F.min("first").alias("component_id"))
    found = firsts.join(resplit(smallest, "label", "component_id"), "label").select("set_key", "component_id", "label")
    joined = rows.join(resplit(found, "set_key", "component_id"), "set_key", "left")
    return joined.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "text_hash", F.coalesce("label", "set_key").alias("group_key"))
