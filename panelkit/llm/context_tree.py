"""Scores texts by context-tree weighting over bytes, beside a plain word-frequency score.

A byte is eight binary choices, each with a tree of its own over the ``DEPTH`` bytes before it. Every
node of a tree counts the zeros and ones that followed its context in training and estimates the
next one as Krichevsky and Trofimov do. Context-tree weighting mixes the estimates of all depths
along a context, each by how well the tree would do if it ended there. Contexts that training
never saw have no node, so there the mix ends above.

The counts are nowhere in one piece. Texts lie in chunks, and each chunk asks for the byte strings
and words it holds: one row for each part of all strings, split by the two bytes next to the
predicted one. A part adds up what chunks counted, computes its branches of the trees and answers
every chunk. Only the two topmost levels, 65,536 nodes at most, are put together from all parts.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEPTH = 4  # bytes of context
CHUNK_CHARS = 4_000_000  # of the texts that are scored together
PART_CHARS = 64_000_000  # of all texts for each part of the strings
MAX_PARTS = 4096
WAVE = 32  # chunks for each part that a task answers at a time
EDGE = b"\xff"  # stands around a text; never a part of UTF-8
WORD = re.compile(rb"[^ \t-\r]+")
ASKED = "words boolean, part int, chunk int, keys binary, counts binary"
LOG_HALF = np.log(0.5)


def byte_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and for its end: the bytes before it, nearest first, and itself; and the text's place."""
    raw = np.frombuffer(b"".join([EDGE * DEPTH + t + EDGE for t in texts]), np.uint8).astype(np.uint64)
    keys = raw[DEPTH:].copy()
    for back in range(1, DEPTH + 1):
        keys |= raw[DEPTH - back : len(raw) - back] << np.uint64(8 * (DEPTH + 1 - back))
    sizes = np.array([len(t) + 1 for t in texts])
    begins = np.cumsum(sizes[:-1] + DEPTH)
    inside = np.ones(len(keys), bool)
    for back in range(1, DEPTH + 1):  # the edge bytes before a text are not scored
        inside[begins - back] = False
    return keys[inside], np.repeat(np.arange(len(texts), dtype=np.uint64), sizes)


def word_keys(words: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join([blake2b(w, digest_size=8).digest() for w in words]), np.uint64)


def _runs(values: np.ndarray) -> np.ndarray:
    """Where each run of equal sorted values begins."""
    return np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1]))) if len(values) else np.zeros(0, np.int64)


def _parts(keys: np.ndarray, parts: int, words: bool) -> np.ndarray:
    near = keys if words else (keys >> np.uint64(8 * (DEPTH - 1))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(20)
    return (near % np.uint64(parts)).astype(np.int32)


def _lgamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for positive values, by Stirling's series."""
    x = x.astype(np.float64)
    shift = np.zeros_like(x)
    for k in range(8):
        shift += np.log(x + k)
    x = x + 8
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def _own(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """The logarithm of the probability that the Krichevsky-Trofimov estimator gives to such counts."""
    return _lgamma(zeros + 0.5) + _lgamma(ones + 0.5) - _lgamma(zeros + ones + 1) - np.log(np.pi)


class Levels:
    """The nodes of one of a byte's eight choices, on all levels from ``DEPTH`` up to ``top``.

    ``keys`` are sorted byte strings with their counts. Per level there are the counts, the weight of
    ending there and, for every node, its parent's place on the level above.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, choice: int, top: int) -> None:
        low = np.uint64(8 - choice)  # bits of the byte that this choice doesn't know yet
        self.bits = (keys >> (low - np.uint64(1)) & np.uint64(1)).astype(bool)
        nodes = keys >> low
        begins = _runs(nodes)
        self.place = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, len(nodes))))
        self.nodes = nodes[begins]
        ones, total = (np.add.reduceat(x, begins) if len(begins) else x for x in (np.where(self.bits, counts, 0.0), counts))
        self.levels, self.parents = [], []
        mixed = own = _own(total - ones, ones)
        self.levels.append((ones, total, np.ones(len(ones))))
        for level in range(DEPTH - 1, top - 1, -1):
            known = np.uint64(choice)  # bits of the byte that are known
            shift = known + np.uint64(8)
            upper = (self.nodes >> shift << known) | (self.nodes & ((np.uint64(1) << known) - np.uint64(1)))  # without the farthest byte
            self.nodes, parent = np.unique(upper, return_inverse=True)
            ones, total, below = (np.bincount(parent, x, len(self.nodes)) for x in (ones, total, mixed))
            own = _own(total - ones, ones)
            mixed = np.logaddexp(LOG_HALF + own, LOG_HALF + below)
            self.parents.append(parent)
            self.levels.append((ones, total, np.exp(LOG_HALF + own - mixed)))
        self.mixed = mixed

    def probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For every byte string: the mixed probability of its bit, the place of its topmost node, and whether training saw that."""
        place, mix, seen = self.place, None, None
        for parent, (ones, total, weight) in zip([None, *self.parents], self.levels, strict=True):
            place = place if parent is None else parent[place]
            mix = _mix(mix, seen, self.bits, ones[place], total[place], weight[place])
            seen = total[place] > 0
        return mix, place, seen


def _mix(below: np.ndarray | None, seen: np.ndarray | None, bits: np.ndarray, ones: np.ndarray, total: np.ndarray, weight: np.ndarray) -> np.ndarray:
    estimate = (np.where(bits, ones, total - ones) + 0.5) / (total + 1)
    return estimate if below is None else np.where(seen, weight * estimate + (1 - weight) * below, estimate)


def branch_sums(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """What a part adds to the nodes with one byte of context: a row for each such byte and known bits of the next."""
    out = []
    for choice in range(8):
        tree = Levels(keys, counts, choice, 2)
        ones, total, _ = tree.levels[-1]
        known = np.uint64(choice)
        near = (tree.nodes >> (np.uint64(8) + known) << np.uint64(8)) | (tree.nodes & ((np.uint64(1) << known) - np.uint64(1))) | np.uint64(1) << known
        node, place = np.unique(near, return_inverse=True)
        out.append((node.astype(np.int64), *(np.bincount(place, x, len(node)) for x in (ones, total, tree.mixed))))
    return dict(zip(("node", "ones", "total", "mixed"), map(np.concatenate, zip(*out, strict=True)), strict=True))


def top_levels(node: np.ndarray, ones: np.ndarray, total: np.ndarray, below: np.ndarray) -> list[np.ndarray]:
    """Counts and weights of all nodes with one byte of context, and of those with none, by their numbers."""
    out = []
    for size in (1 << 16, 1 << 8):
        ones, total, below = (np.bincount(node % size, x, size) for x in (ones, total, below))
        own = _own(total - ones, ones)
        mixed = np.logaddexp(LOG_HALF + own, LOG_HALF + below)
        out.append(np.stack([ones, total, np.exp(LOG_HALF + own - mixed)]))
        node, below = np.arange(size), mixed
    return out


def log_probabilities(keys: np.ndarray, counts: np.ndarray, top: list[np.ndarray]) -> np.ndarray:
    """The decimal logarithm of each byte's probability after the bytes before it."""
    out = np.zeros(len(keys))
    for choice in range(8):
        tree = Levels(keys, counts, choice, 2)
        mix, _, seen = tree.probabilities()
        known = (keys & np.uint64(255)) >> np.uint64(8 - choice) | np.uint64(1 << choice)
        node = (keys >> np.uint64(8 * DEPTH) << np.uint64(8) | known).astype(np.int64)
        for level in top:
            ones, total, weight = level[:, node % level.shape[1]]
            mix = _mix(mix, seen, tree.bits, ones, total, weight)
            seen = total > 0
        out += np.log10(mix)
    return out


def _add(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of packed rows in order, and the sums of their counts: whole numbers from chunks, doubles once added."""
    keys, counts = (b"".join(rows[c].to_pylist()) for c in ("keys", "counts"))
    found, place = np.unique(np.frombuffer(keys, np.uint64), return_inverse=True)
    return found, np.bincount(place, np.frombuffer(counts, np.uint32 if rows["chunk"][0].as_py() >= 0 else np.float64), len(found))


def _chunk(table: pa.Table) -> list[bytes]:
    return [(t or b"").lower() for t in table["text"].cast(pa.large_binary()).to_pylist()]


def score_documents(spark: SparkSession, docs: DataFrame, train: Column, work_dir: str, chunk_chars: int = CHUNK_CHARS, part_chars: int = PART_CHARS, wave: int = WAVE) -> DataFrame:
    """Per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Rows where ``train`` holds are learnt from, all are scored. A to Z are lower-cased. ``score`` is the decimal
    logarithm of the whole text's probability, its end included. ``base_score`` adds up those of
    its words and end by their frequency in training, one added to each count; ``n_known`` of the
    ``n_tokens`` occur there. A null text is an empty one, which consists of its end. Repeated rows
    have equal scores, other columns are ignored, an empty table gives an empty result, and without
    training rows all bytes are equally likely. Intermediate tables are written below ``work_dir``.
    """
    chars = docs.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    chunks, parts = -(-chars // chunk_chars) or 1, min(MAX_PARTS, -(-chars // part_chars) or 1)
    waves = -(-chunks // (wave * parts))
    where = F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(chunks)).cast("int")
    dealt = docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train"), where.alias("chunk"))

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    def ask(table: pa.Table) -> pa.Table:
        texts, train = _chunk(table), table["train"].to_numpy()
        keys, owner = byte_strings(texts)
        keys = np.sort(keys << np.uint64(1) | train[owner.astype(np.int64)].astype(np.uint64))
        begins = _runs(keys >> np.uint64(1))
        asked = [(False, keys[begins] >> np.uint64(1), np.add.reduceat(keys & np.uint64(1), begins))]
        words = Counter({b"": int(train.sum())})
        for text, learnt in zip(texts, train.tolist(), strict=True):
            own = WORD.findall(text)
            words.update(own if learnt else dict.fromkeys(own, 0))
        asked.append((True, word_keys([*words]), np.array([*words.values()])))
        rows = []
        for is_word, keys, counts in asked:
            part = _parts(keys, parts, is_word)
            order = np.lexsort((keys, part))
            cuts = np.append(_runs(part[order]), len(order))
            rows += [(is_word, int(part[order[a]]), table["chunk"][0].as_py(), keys[order[a:b]].tobytes(), counts[order[a:b]].astype(np.uint32).tobytes()) for a, b in zip(cuts, cuts[1:], strict=False)]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.bool_(), pa.int32(), pa.int32(), pa.binary(), pa.binary()), strict=True)], names=["words", "part", "chunk", "keys", "counts"])

    def add(rows: pa.Table) -> pa.Table:
        keys, counts = _add(rows)
        return pa.table({"words": rows["words"][:1], "part": rows["part"][:1], "chunk": pa.array([-1], pa.int32()), "keys": pa.array([keys.tobytes()]), "counts": pa.array([counts.tobytes()])})

    asked = stored(dealt.groupBy("chunk").applyInArrow(ask, ASKED), "asked").withColumn("wave", F.col("chunk") % waves)
    sums = asked.groupBy("words", "part", "wave").applyInArrow(add, ASKED).groupBy("words", "part").applyInArrow(add, ASKED)
    sums = stored(sums, "sums")

    def branches(rows: pa.Table) -> pa.Table:
        return pa.table(branch_sums(*_add(rows)))

    top = sums.where("not words").groupBy("part").applyInArrow(branches, "node long, ones double, total double, mixed double")
    top = top.groupBy("node").agg(*[F.sum(c).alias(c) for c in ("ones", "total", "mixed")]).toPandas()  # 65,280 rows at most
    top = top_levels(*[top[c].to_numpy() for c in ("node", "ones", "total", "mixed")])

    def tokens(rows: pa.Table) -> pa.Table:
        _, counts = _add(rows)
        return pa.table({"n": pa.array([int(counts.sum())]), "distinct": pa.array([int((counts > 0).sum())])})

    n, distinct = sums.where("words").groupBy("part").applyInArrow(tokens, "n long, distinct long").agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("distinct"), F.lit(0))).first()

    def value(rows: pa.Table) -> pa.Table:
        keys, values = _add(rows)
        if not rows["words"][0].as_py():
            values = log_probabilities(keys, values, top)
        return pa.table({"words": rows["words"], "part": rows["part"], "chunk": rows["chunk"], "keys": pa.array([keys.tobytes()]), "counts": pa.array([values.tobytes()])})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, values = (np.frombuffer(known[c][0].as_py(), t) for c, t in (("keys", np.uint64), ("counts", np.float64)))
        found = [values[np.searchsorted(keys, np.frombuffer(k, np.uint64))].astype(np.float32 if not known["words"][0].as_py() else np.float64).tobytes() for k in asked["keys"].to_pylist()]
        return pa.table({"words": asked["words"], "part": asked["part"], "chunk": asked["chunk"], "found": pa.array(found, pa.binary())})

    values = sums.groupBy("words", "part").applyInArrow(value, ASKED).withColumn("wave", F.explode(F.sequence(F.lit(0), F.lit(waves - 1))))
    answers = asked.groupBy("words", "part", "wave").cogroup(values.groupBy("words", "part", "wave")).applyInArrow(answer, "words boolean, part int, chunk int, found binary")

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        texts, answers = _chunk(table), answers.sort_by([("words", "ascending"), ("part", "ascending")])
        is_word = answers["words"].to_numpy()
        found = answers["found"].to_pylist()
        logs, counts = (np.frombuffer(b"".join([f for f, w in zip(found, is_word, strict=True) if w == kind]), t) for kind, t in ((False, np.float32), (True, np.float64)))
        keys, owner = byte_strings(texts)
        keys = np.sort(keys << np.uint64(24) | owner)  # texts of a chunk have places below 2**24
        owner, keys = (keys & np.uint64((1 << 24) - 1)).astype(np.int64), keys >> np.uint64(24)
        begins = _runs(keys)
        place = np.empty(len(begins), np.int64)
        place[np.lexsort((keys[begins], _parts(keys[begins], parts, False)))] = np.arange(len(begins))
        scores = np.bincount(owner, np.repeat(logs[place], np.diff(np.append(begins, len(keys)))), len(texts))

        own = [Counter([*WORD.findall(t), b""]) for t in texts]
        words = [*dict.fromkeys(w for c in own for w in c)]
        keys = word_keys(words)
        known = dict(zip([words[i] for i in np.lexsort((keys, _parts(keys, parts, True)))], counts.tolist(), strict=True))
        logs = {w: np.log10((c + 1) / (n + distinct + 1)) for w, c in known.items()}
        return pa.table({
            "doc_id": table["doc_id"], "n_tokens": pa.array([c.total() for c in own], pa.int64()), "n_known": pa.array([sum(k for w, k in c.items() if known[w]) for c in own], pa.int64()),
            "base_score": pa.array([float(sum(k * logs[w] for w, k in c.items())) for c in own], pa.float64()), "score": scores})

    scored = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", "n_tokens", "n_known", F.lit(n).cast("long").alias("train_tokens"), "base_score", "score")
