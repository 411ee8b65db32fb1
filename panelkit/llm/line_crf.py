"""Quality rules: a linear-chain random field labels each line of a text as content or boilerplate.

The field has one potential per label and line feature and one per pair of
neighbouring labels. Only whole documents come with labels, so a line's own label
stays hidden in training: its document's label is a hint that may be wrong, and
documents are spliced, so that the field meets changes within a run of lines. The best label
sequence of a new text comes from the Viterbi algorithm; the share of words
in content lines decides whether the text stays, after two plain rules on length
and repetition.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.frames import map_chunks, pick

TRAIN_ROWS = 1500  # labelled documents that the field is fitted on, picked by the hash of their id
TRAIN_LINES = 60  # lines that a training document gives at most, which bounds what the fit holds
LINE_ERROR = 0.1  # chance that a line of a labelled document is of the other kind
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_CONTENT_SHARE = 0.5
MARKS = "#*$%&|<>"
BLANKS = b" \t\n\v\f\r"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BOILERPLATE, CONTENT = 0, 1
FEATURES = 12


def repeated_words(words: list[bytes]) -> np.ndarray:
    """Which words lie in a window of three that the text holds twice or more, its first place included."""
    n = len(words)
    covered = np.zeros(n, bool)
    if n < 4:
        return covered
    known: dict[bytes, int] = {}
    ids = np.array([known.setdefault(w, len(known)) for w in words], np.int64)
    pairs = np.unique(ids[:-1] * len(known) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(known) + ids[2:], return_inverse=True, return_counts=True)
    twice = count[window] > 1
    for k in range(3):
        covered[k : n - 2 + k] |= twice
    return covered


def line_features(lines: list[bytes], counts: list[int], repeated: np.ndarray, again: list[bool]) -> np.ndarray:
    """A row of shares and flags, all from 0 to 1, for each line that has a word."""
    out = np.zeros((len(lines), FEATURES), np.float32)
    at = 0
    for i, (line, n) in enumerate(zip(lines, counts, strict=True)):
        size = len(line)
        upper, marks, code = (size - len(line.translate(None, chars)) for chars in (UPPER, b"#*$%&<>", b"0123456789/{}=;"))
        bars, shouts = line.count(b"|"), line.count(b"!!")
        out[i] = (1, min(1, marks / n), min(1, 3 * bars / n), min(1, shouts / n), upper / size, again[i], repeated[at : at + n].mean(),
                  n < 4, n > 30, line.rstrip(BLANKS)[-1:] in (b".", b"!", b"?", b":"), min(1, size / n / 20), code / size)
        at += n
    return out


def describe(text: str) -> tuple[dict, np.ndarray, np.ndarray]:
    """Counts of a text, the features of its lines that have words, and how many words each of them has."""
    raw = text.encode()
    words = raw.split()  # bytes split at the six ASCII white-space characters only
    repeated = repeated_words(words)
    lines, counts, again, seen = [], [], [], set()
    for line in raw.split(b"\n"):
        if n := len(line.split()):
            lines.append(line)
            counts.append(n)
            again.append(line in seen)
            seen.add(line)
    numbers = {"n_words": len(words), "word_chars": len(text) - sum(map(raw.count, (bytes([b]) for b in BLANKS))), "n_symbols": sum(map(text.count, MARKS)), "n_dup_lines": sum(again), "n_repeat_words": int(repeated.sum())}
    return numbers, line_features(lines, counts, repeated, again), np.array(counts, np.int64)


def viterbi(unary: np.ndarray, change: np.ndarray) -> np.ndarray:
    """The best label of each line, given its score per label and the score of each pair of neighbours."""
    n = len(unary)
    if n == 0:
        return np.zeros(0, np.int64)
    best, came = unary[0].tolist(), []
    (aa, ab), (ba, bb) = change.tolist()
    for u, v in unary[1:].tolist():
        x, y = best
        came.append((int(y + ba > x + aa), int(y + bb > x + ab)))
        best = [max(x + aa, y + ba) + u, max(x + ab, y + bb) + v]
    labels = [int(best[1] >= best[0])]
    for step in reversed(came):
        labels.append(step[labels[-1]])
    return np.array(labels[::-1])


def expectations(score: np.ndarray, change: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label per line, and of each pair of labels per two neighbours, by forward and backward sums.

    ``sizes`` are the lines of each run, the longest run first, so that the first ones are those still open at a line.
    """
    there = np.arange(score.shape[1]) < sizes[:, None]
    still = there.sum(0)
    forward, backward = score.copy(), np.zeros_like(score)
    for k in range(1, len(still)):
        before = forward[: still[k], k - 1]
        forward[: still[k], k] += np.logaddexp(before[:, :1] + change[0], before[:, 1:] + change[1])
    for k in range(len(still) - 1, 0, -1):
        after = (score[: still[k], k] + backward[: still[k], k])[:, None, :] + change
        backward[: still[k], k - 1] = np.logaddexp(after[..., 0], after[..., 1])
    total = np.logaddexp.reduce(forward[np.arange(len(sizes)), sizes - 1], axis=1)[:, None, None]
    line = np.exp(np.where(there[:, :, None], forward + backward - total, -np.inf))
    joint = forward[:, :-1, :, None] + change + (score + backward)[:, 1:, None, :] - total[..., None]
    return line, np.exp(np.where(there[:, 1:, None, None], joint, -np.inf))


def spliced(documents: list[tuple[np.ndarray, int]]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Every two documents as one run of lines with a label for each line, so that runs of both kinds meet."""
    runs = []
    for k in range(0, len(documents), 2):
        pair = documents[k : k + 2]
        runs.append((np.concatenate([x for x, _ in pair]), np.repeat([label for _, label in pair], [len(x) for x, _ in pair])))
    return runs


def fit(runs: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.2, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Line weights (features by label) and neighbour weights of greatest likelihood, found by Adam.

    The label given for a line is a hint that is wrong with chance LINE_ERROR; what the line is stays hidden.
    The likelihood is that of the hints. All runs are padded to one length and summed over at once.
    """
    runs = sorted(runs, key=lambda run: -len(run[0]))
    sizes = np.array([len(x) for x, _ in runs])
    x = np.zeros((len(runs), sizes[0], FEATURES))
    hint = np.zeros((len(runs), sizes[0], 2))
    for i, (rows, labels) in enumerate(runs):
        x[i, : len(rows)] = rows
        hint[i, np.arange(len(rows)), labels] = np.log((1 - LINE_ERROR) / LINE_ERROR)
    weight = 1 / sizes  # a long run counts as much as a short one
    theta = np.zeros((FEATURES + 2, 2))
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, steps + 1):
        score, change = x @ theta[:FEATURES], theta[FEATURES:]
        line, joint = expectations(score, change, sizes)
        hinted_line, hinted_joint = expectations(score + hint, change, sizes)
        gradient = np.zeros_like(theta)
        gradient[:FEATURES] = x.reshape(-1, FEATURES).T @ ((hinted_line - line) * weight[:, None, None]).reshape(-1, 2)
        gradient[FEATURES:] = np.einsum("dljk,d->jk", hinted_joint - joint, weight)
        gradient = gradient / len(runs) - ridge * theta
        mean, spread = 0.9 * mean + 0.1 * gradient, 0.999 * spread + 0.001 * gradient**2
        theta += rate * (mean / (1 - 0.9**t)) / (np.sqrt(spread / (1 - 0.999**t)) + 1e-8)
    return theta[:FEATURES], theta[FEATURES:]


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS, lines: int = TRAIN_LINES) -> tuple[np.ndarray, np.ndarray] | None:
    """The field fitted on at most ``rows`` labelled documents; None if either label is missing among them.

    Of a document with more than ``lines`` lines, as many from its middle are learned from.
    """
    known = pick(labels, doc_id="doc_id", quality="quality").dropna().dropDuplicates(["doc_id"])
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    sample = pick(docs, doc_id="doc_id", text="text").join(F.broadcast(known), "doc_id")  # ``rows`` bounds the broadcast

    def work(batch: pa.RecordBatch, texts: list[str]) -> dict:
        found = [describe(t)[1] for t in texts]
        middle = [x[max(0, len(x) - lines) // 2 :][:lines] for x in found]
        return {"order": batch.column("order"), "quality": batch.column("quality"), "lines": pa.array([x.tobytes() for x in middle], pa.binary())}

    got = map_chunks(sample.select(F.xxhash64("doc_id").alias("order"), "quality", "text"), f"order long, quality {dict(known.dtypes)['quality']}, lines binary", work).collect()
    documents = [(x, label) for _, x, label in sorted((r.order, bytes(r.lines), int(r.quality > 0)) for r in got if r.lines)]
    if len({label for _, label in documents}) < 2:
        return None
    return fit(spliced([(np.frombuffer(x, np.float32).reshape(-1, FEATURES), label) for x, label in documents]))


def judge_quality(docs: DataFrame, field: tuple[np.ndarray, np.ndarray] | None) -> DataFrame:
    """Per row of ``docs``: its counts, ``content_share`` and whether it is ``kept``.

    Words are runs of characters other than ASCII white space. ``base_failed`` marks
    texts of fewer than MIN_WORDS words, or with more than MAX_REPEATED_PERCENT of
    them in repeated windows of three; null and empty texts are among them.
    The others stay if at least half of their words lie in lines labelled content.
    Without a field, all lines count as content. Repeated rows get equal results,
    and an empty table an empty one.
    """

    def work(batch: pa.RecordBatch, texts: list[str]) -> dict:
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        out: dict = {k: [] for k in (*names, "base_failed", "content_share", "kept")}
        for t in texts:
            numbers, features, counts = describe(t)
            for k in names:
                out[k].append(numbers[k])
            n = numbers["n_words"]
            failed = n < MIN_WORDS or 100 * numbers["n_repeat_words"] > MAX_REPEATED_PERCENT * n
            content = counts[viterbi(features @ field[0], field[1]) == CONTENT].sum() if field is not None else n
            out["base_failed"].append(failed)
            out["content_share"].append(float(content / n) if n else 0.0)
            out["kept"].append(bool(not failed and content >= MIN_CONTENT_SHARE * n))
        return {"doc_id": batch.column("doc_id")} | out

    kind = dict(docs.dtypes)["doc_id"]
    return map_chunks(pick(docs, doc_id="doc_id", text="text"), f"doc_id {kind}, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, content_share double, kept boolean", work)
