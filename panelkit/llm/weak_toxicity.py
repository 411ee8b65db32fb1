"""Toxicity from weak supervision.

Two kinds of voters are mined from labelled texts: lexicon voters, which look for
a word, and pattern voters, which look for a beginning of words. A generative
model treats the annotators' label as one more fallible voter. It estimates by
expectation maximisation how often each voter speaks up on toxic and on clean texts,
judges the annotators by the other voters, and discounts voters by their correlation
with each other, so that ten spellings of one hint don't count ten times. A linear classifier is then trained on the model's
posterior labels, and alone scores the corpus.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import map_batches, map_chunks, pick

TRAIN_ROWS = 20_000  # labelled rows that the model is fitted on, picked by the hash of their id
MAX_VOTERS = 120
SAME_VOTER = 0.5  # share of texts in common from which a voter repeats another
MAX_SIGNALS = 6000  # inputs of the linear classifier
WORDS_KEPT = 200_000  # words whose signals a task remembers before it starts afresh
MIN_TOXIC = 4  # toxic texts that must hold a signal
STARTS = (3, 4, 5, 6, 7)  # lengths of the word beginnings looked at
FIRST_ERROR = 0.2  # of the annotators, before the model has estimated it
HELD_OUT_OF = 5
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Scorer:
    """The linear classifier: a weight per signal and a constant."""

    weights: dict[str, float]
    constant: float


def signals(word: str) -> list[str]:
    """The word itself, marked by a full stop, and its beginnings."""
    return [word + ".", *(word[:n] for n in STARTS if len(word) > n)]


def signals_in(text: str | None) -> set[str]:
    return {s for w in set(WORD.findall((text or "").lower())) for s in signals(w)}


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept for tests: CRC-32 of its id as text, divisible by five."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_OF == 0, F.lit(False))


def distinct_voters(votes: np.ndarray) -> np.ndarray:
    """The voters that no earlier one nearly repeats, and a last one that speaks where all of them are silent."""
    size = np.maximum(votes.sum(0), 1)
    together = votes.T @ votes
    alike = together / (size[:, None] + size - together)
    kept: list[int] = []
    for voter in range(votes.shape[1]):
        if not (alike[voter, kept] > SAME_VOTER).any():
            kept.append(voter)
    heard = votes[:, kept]
    return np.column_stack((heard, heard.sum(1) == 0)).astype(np.float32)


def logistic(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def label_model(votes: np.ndarray, label: np.ndarray, rounds: int = 30) -> np.ndarray:
    """Posterior chance that each text is toxic, from a 0/1 vote per text and voter and the annotators' labels.

    A silent voter abstains. How often annotators err on toxic and on clean texts is judged by what the
    other voters say, never by the labels themselves, so that wrong labels can be outvoted.
    """
    votes, said = distinct_voters(votes), label > 0
    chance = np.where(said, 1 - FIRST_ERROR, FIRST_ERROR)
    together = (votes.T @ votes).astype(float)
    for _ in range(rounds):
        sides = np.column_stack((chance, 1 - chance))
        sizes = sides.sum(0) + 1
        heard = (sides.T.astype(np.float32) @ votes).astype(float)
        rates = (heard + 0.5) / (sizes[:, None] + 1)
        explained = heard.T @ rates
        rest = together - explained - explained.T + rates.T @ (sides.T @ sides) @ rates  # products of what the class doesn't explain
        scale = np.sqrt(np.maximum(rest.diagonal(), 0)) + 1e-9
        alike = np.clip(rest / np.outer(scale, scale), 0, 1)
        odds = np.log(sizes[0] / sizes[1]) + votes @ (np.log(rates[0] / rates[1]) / np.maximum(1, alike.sum(1)))
        others = np.column_stack((logistic(odds), logistic(-odds)))
        marked = (others.T @ said + 0.5) / (others.sum(0) + 1)  # how often annotators call toxic and clean texts toxic
        chance = logistic(odds + np.where(said, np.log(marked[0] / marked[1]), np.log((1 - marked[0]) / (1 - marked[1]))))
    return chance


def fit_linear(rows: np.ndarray, columns: np.ndarray, n_columns: int, target: np.ndarray, steps: int = 300, rate: float = 0.05, ridge: float = 2e-5) -> tuple[np.ndarray, float]:
    """Logistic regression on 0/1 inputs, listed as (row, column) pairs, against target chances."""
    theta, mean, spread = (np.zeros(n_columns + 1) for _ in range(3))
    theta[-1] = np.log((target.mean() + 1e-6) / (1 - target.mean() + 1e-6))
    for t in range(1, steps + 1):
        odds = np.bincount(rows, theta[columns], len(target)) + theta[-1]
        off = (target - logistic(odds)) / len(target)
        gradient = np.append(np.bincount(columns, off[rows], n_columns), off.sum())
        gradient[:-1] -= ridge * theta[:-1]
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        theta += rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return theta[:-1], float(theta[-1])


def fit(found: list[np.ndarray], label: np.ndarray, chosen: list[str]) -> Scorer:
    """Label model and classifier over texts given by the places of their signals in ``chosen``, the strongest first."""
    rows = np.repeat(np.arange(len(found), dtype=np.int32), [len(x) for x in found])
    columns = np.concatenate(found).astype(np.int32)
    votes = np.zeros((len(found), min(MAX_VOTERS, len(chosen))), np.float32)
    voting = columns < votes.shape[1]
    votes[rows[voting], columns[voting]] = 1
    weights, constant = fit_linear(rows, columns, len(chosen), label_model(votes, label))
    return Scorer({s: float(w) for s, w in zip(chosen, weights, strict=True) if abs(w) > 1e-3}, constant)


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> Scorer | None:
    """The scorer fitted on at most ``rows`` labelled documents outside the held-out part.

    None if these hold no toxic or no clean text. Only texts and labels are used.
    """
    known = pick(labels, doc_id="doc_id", toxic="toxic").dropna().dropDuplicates(["doc_id"]).where(~held_out())
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = pick(docs, doc_id="doc_id", text="text").join(F.broadcast(known), "doc_id").select((F.col("toxic") > 0).alias("toxic"), "text")

    total = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if len(total) < 2:
        return None

    def tally(batches):
        for batch in batches:
            count: dict[str, list[int]] = {}
            for toxic, text in zip(batch.column("toxic").to_pylist(), batch.column("text"), strict=True):
                for s in signals_in(text.as_py()):
                    count.setdefault(s, [0, 0])[toxic] += 1
            yield pa.RecordBatch.from_arrays([pa.array([*count], pa.string()), pa.array([c[1] for c in count.values()], pa.int64()), pa.array([c[0] for c in count.values()], pa.int64())], names=["signal", "toxic", "clean"])

    counts = map_batches(sample, tally, "signal string, toxic long, clean long").groupBy("signal").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    on_toxic, on_clean = (F.col("toxic") + 0.5) / (total[True] + 1), (F.col("clean") + 0.5) / (total[False] + 1)
    strength = F.log(on_toxic / on_clean) * F.sqrt("toxic")
    best = counts.where((F.col("toxic") >= MIN_TOXIC) & (on_toxic > 1.5 * on_clean)).orderBy(strength.desc(), "signal").limit(MAX_SIGNALS)
    chosen = [r.signal for r in best.select("signal").collect()]
    if not chosen:
        return None
    place = {s: i for i, s in enumerate(chosen)}

    def hits(batches):
        for batch in batches:
            out = [np.array(sorted(place[s] for s in signals_in(t.as_py()) if s in place), "<u2").tobytes() for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(out, pa.binary())], names=["toxic", "signals"])

    got = sorted((bytes(r.signals), r.toxic) for r in map_batches(sample, hits, "toxic boolean, signals binary").collect())
    return fit([np.frombuffer(x, "<u2") for x, _ in got], np.array([y for _, y in got]), chosen)


def score_toxicity(docs: DataFrame, scorer: Scorer | None) -> DataFrame:
    """Per row of ``docs``: doc_id and ``score``, the chance from 0 to 1 that its whole text is toxic.

    A null or empty text has no signals and gets the score of the constant alone,
    which is low where toxic texts are rare. Without a scorer, every score is 0.
    Repeated rows get equal scores, and an empty table an empty result.
    """
    weights = scorer.weights if scorer else {}
    constant = scorer.constant if scorer else -np.inf
    known: dict[str, tuple[str, ...]] = {}

    def work(batch: pa.RecordBatch, texts: list[str]) -> dict:
        odds = []
        for t in texts:
            found: set[str] = set()
            for w in set(WORD.findall(t.lower())):
                if (hit := known.get(w)) is None:
                    if len(known) > WORDS_KEPT:
                        known.clear()
                    hit = known[w] = tuple(s for s in signals(w) if s in weights)
                found.update(hit)
            odds.append(constant + sum(weights[s] for s in sorted(found)))
        return {"doc_id": batch.column("doc_id"), "score": pa.array(1 / (1 + np.exp(-np.clip(odds, -700, 700))), pa.float64())}

    kind = dict(docs.dtypes)["doc_id"]
    return map_chunks(pick(docs, doc_id="doc_id", text="text"), f"doc_id {kind}, score double", work)
