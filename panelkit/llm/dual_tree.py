"""Ranked lexical search of many items at once by a dual tree.

Items and documents are vectors over the items' terms: what a term weighs in an item, and what its
occurrences are worth in a document. Either side forms a hierarchy whose nodes hold the largest
value of every coordinate below them. The product of two nodes therefore bounds the score of every
item below one with every document below the other. Where it can't reach the weakest of these
items' kth best scores, the whole batch is passed over, so results stay exact.

Documents stay where they are: each task searches its own and hands on k documents an item. The
items are a stated query set that comes to them in blocks of at most ``MAX_TERMS`` different terms.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.frames import map_batches, map_chunks, pick

TERM = re.compile(rb"[0-9a-z\x80-\xff]+")  # of lower-cased UTF-8
MAX_TERMS = 8192  # different ones in a block of items; an item with more is a block of its own
CELLS = 8_000_000  # of the matrix of documents by terms that a task holds at a time
ITEM_LEAF, DOC_LEAF = 8, 64  # vectors below a lowest node


def terms(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all other characters beyond ASCII, A to Z in lower case."""
    return TERM.findall((text or "").encode().lower())


def item_blocks(items: DataFrame, max_terms: int = MAX_TERMS) -> Iterator[tuple[dict[bytes, int], list[tuple[int, Counter]]]]:
    """The items in blocks: the places of their terms, and each item's id and counts."""
    places, block = {}, []
    for item_id, text in pick(items, item_id="item_id", text="text").toLocalIterator():
        counts = Counter(terms(text))
        if block and len(places.keys() | counts.keys()) > max_terms:
            yield places, block
            places, block = {}, []
        for term in counts:
            places.setdefault(term, len(places))
        block.append((item_id, counts))
    if block:
        yield places, block


def term_counts(docs: DataFrame, places: dict[bytes, int]) -> DataFrame:
    """Per row of ``docs``: doc_id, its number of terms ``n``, and place and count of those in ``places``."""

    def work(rows: pa.RecordBatch, texts: list[str]) -> dict:
        sizes, ends, found, counts = [], [0], [], []
        for text in texts:
            own = Counter(terms(text))
            held = own.keys() & places.keys()
            sizes.append(own.total())
            found += [places[t] for t in held]
            counts += [own[t] for t in held]
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32())) for values in (found, counts)]
        return {"doc_id": rows.column("doc_id"), "n": pa.array(sizes, pa.int64()), "terms": lists[0], "counts": lists[1]}

    return map_chunks(pick(docs, doc_id=F.col("doc_id").cast("long"), text="text"), "doc_id long, n long, terms array<int>, counts array<int>", work)


def hierarchy(vectors: np.ndarray, scale: np.ndarray | float, leaf: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """An order that brings vectors with the same heaviest coordinate together, and the maxima of each level, leaves first."""
    order = np.argsort((vectors * scale).argmax(axis=1), kind="stable")
    levels = [np.maximum.reduceat(vectors[order], np.arange(0, len(vectors), leaf))]
    while len(levels[-1]) > 1:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), 2)))
    return order, levels


class Search:
    """The k best documents of every item, among those seen so far.

    ``wanted`` has a row an item with the weights of its terms. Products are taken in doubles where
    these hold every possible score exactly, else in 64-bit integers.
    """

    def __init__(self, wanted: np.ndarray, k: int) -> None:
        self.k = k
        self.kind = np.float64 if wanted.sum(axis=1).max(initial=0) * 10**6 < 2**53 else np.int64
        self.weights = wanted.max(axis=0, initial=0).astype(np.float32)
        self.order, levels = hierarchy(wanted, 1.0, ITEM_LEAF)
        self.wanted, self.levels = wanted[self.order].astype(self.kind), [x.astype(self.kind) for x in levels]
        self.scores = np.zeros((len(wanted), k), np.int64)  # best first; 0 stands for no document
        self.ids = np.zeros((len(wanted), k), np.int64)

    def weakest(self, level: int) -> np.ndarray:
        """What a document must reach to matter to some item below each node of a level."""
        kth = np.maximum(self.scores[:, -1], 1)
        return np.minimum.reduceat(kth, np.arange(0, len(kth), ITEM_LEAF << level))

    def add(self, ids: np.ndarray, worth: np.ndarray) -> None:
        """Search documents; ``worth`` has a row for each."""
        order, levels = hierarchy(worth, self.weights, DOC_LEAF)
        ids, worth = ids[order], worth[order]
        i, d = len(self.levels) - 1, len(levels) - 1
        open_pairs = np.ones((1, 1), bool)
        while True:
            bounds = self.levels[i] @ levels[d].T.astype(self.kind)
            open_pairs &= bounds >= self.weakest(i)[:, None]
            if not open_pairs.any() or i == d == 0:
                break
            if i:
                i -= 1
                open_pairs = np.repeat(open_pairs, 2, axis=0)[: len(self.levels[i])]
            if d:
                d -= 1
                open_pairs = np.repeat(open_pairs, 2, axis=1)[:, : len(levels[d])]
        for a, b in zip(*np.unravel_index(np.argsort(-bounds, axis=None), bounds.shape), strict=True) if open_pairs.any() else ():
            first = a * ITEM_LEAF
            own = slice(first, first + ITEM_LEAF)
            if open_pairs[a, b] and bounds[a, b] >= max(1, self.scores[own, -1].min()):
                part = slice(b * DOC_LEAF, (b + 1) * DOC_LEAF)
                self._merge(first, ids[part], (self.wanted[own] @ worth[part].T.astype(self.kind)).astype(np.int64))

    def _merge(self, first: int, ids: np.ndarray, scores: np.ndarray) -> None:
        better = scores >= np.maximum(self.scores[first : first + len(scores), -1:], 1)
        for i in np.flatnonzero(better.any(axis=1)):
            all_scores = np.append(self.scores[first + i], scores[i, better[i]])
            all_ids = np.append(self.ids[first + i], ids[better[i]])
            best = np.lexsort((all_ids, -all_scores))[: self.k]
            self.scores[first + i], self.ids[first + i] = all_scores[best], all_ids[best]

    def result(self) -> pa.RecordBatch:
        item, rank = np.nonzero(self.scores)
        return pa.RecordBatch.from_pydict({"item": self.order[item], "doc_id": self.ids[item, rank], "score": self.scores[item, rank]})


def search_documents(spark: SparkSession, items: DataFrame, docs: DataFrame, k: int, work_dir: str, max_terms: int = MAX_TERMS) -> DataFrame:
    """The ``k`` documents with the highest score above 0 for each row of ``items``: item_id, rank, doc_id and score.

    Scores are whole numbers in the manner of BM25: rare terms weigh more, repeated ones gain less
    and less, and long documents count for less. Of equal scores the smaller doc_id comes first.
    An item without terms finds nothing, nor does any item in an empty table; repeated items have
    results of their own, repeated documents are ranked one by one. Documents with a null id count
    in the statistics only. Other columns are ignored. Term counts and results are written below ``work_dir``.
    """
    schema = f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long"
    results = []
    for number, (places, block) in enumerate(item_blocks(items, max_terms)):
        term_counts(docs, places).write.parquet(f"{work_dir}/counts-{number}")
        counted = spark.read.parquet(f"{work_dir}/counts-{number}")
        with_terms, total = counted.agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        holders = dict(counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # a row for each of the block's terms at most
        wanted = np.zeros((len(block), max(1, len(places))), np.int64)
        for row, (_, counts) in enumerate(block):
            for term, times in counts.items():
                wanted[row, places[term]] = times * math.floor(1000 * math.log((2 * with_terms + 2) / (2 * holders.get(places[term], 0) + 1)))

        def task(batches: Iterator[pa.RecordBatch], wanted: np.ndarray = wanted, with_terms: int = with_terms, total: int = total) -> Iterator[pa.RecordBatch]:
            search, width = Search(wanted, k), wanted.shape[1]
            rows = max(DOC_LEAF, CELLS // width)
            for whole in batches:
                for start in range(0, len(whole), rows):
                    batch = whole.slice(start, rows)
                    places, counts = (batch.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                    n = batch.column("n").to_numpy()
                    length = 25 + 75 * n * with_terms // max(1, total)
                    owner = np.repeat(np.arange(len(batch)), batch.column("terms").value_lengths().to_numpy())
                    worth = np.zeros((len(batch), width), np.float32)  # below a million, so exact
                    worth[owner, places] = 10**9 * counts // (1000 * counts + 8 * length[owner])
                    search.add(batch.column("doc_id").to_numpy(), worth)
            yield search.result()

        found = map_batches(counted.where("doc_id is not null"), task, "item long, doc_id long, score long")
        best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(block)], f"item long, {schema.split(',')[0]}")
        ranked.join(names, "item").select("item_id", "rank", "doc_id", "score").write.parquet(f"{work_dir}/found-{number}")
        results.append(f"{work_dir}/found-{number}")
    return spark.read.schema(schema).parquet(*results) if results else spark.createDataFrame([], schema)
