"""Context-tree weighting, held against a plain recursive version on small texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.llm import context_tree


def steps(text):
    """Context (nearest byte first), known bits and next bit of every binary choice in a text and its end."""
    data = b"\xff" * 4 + text + b"\xff"
    for i in range(4, len(data)):
        bits = f"{data[i]:08b}"
        for k in range(8):
            yield data[i - 4 : i][::-1], bits[:k], bits[k]


def plain_scores(texts, train):
    counts, children = Counter(), defaultdict(set)
    for text in train:
        for context, known, bit in steps(text):
            for depth in range(5):
                counts[context[:depth], known, bit] += 1
                if depth:
                    children[context[: depth - 1], known].add(context[:depth])

    def own(context, known):
        a, b = (counts[context, known, x] for x in "01")
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def mixed(context, known):
        if len(context) == 4:
            return own(context, known)
        x, y = own(context, known), sum(mixed(c, known) for c in children[context, known])
        return math.log(0.5) + max(x, y) + math.log1p(math.exp(-abs(x - y)))

    def chance(context, known, bit, depth=0):
        node = context[:depth]
        a, b = counts[node, known, bit], counts[node, known, "10"[int(bit)]]
        estimate = (a + 0.5) / (a + b + 1)
        if depth == 4 or context[: depth + 1] not in children[node, known]:
            return estimate
        weight = math.exp(math.log(0.5) + own(node, known) - mixed(node, known))
        return weight * estimate + (1 - weight) * chance(context, known, bit, depth + 1)

    return [sum(math.log10(chance(*step)) for step in steps(t)) for t in texts]


@pytest.mark.parametrize("sizes", [{}, {"chunk_chars": 60, "part_chars": 150, "wave": 1}])
def test_scores_equal_a_plain_version(spark, tmp_dir, sizes):
    rng = random.Random(5)
    texts = [None, "", "  ", "É日本", *["".join(rng.choice("ab Ac\nd") for _ in range(rng.randrange(1, 60))) for _ in range(24)]]
    docs = [*enumerate(texts), (5, texts[5])]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("chunk", F.lit("x")).withColumn("train", F.lit(3)).repartition(3)
    rows = context_tree.score_documents(spark, frame, F.col("doc_id") % 3 > 0, tmp_dir, **sizes).collect()
    assert len(rows) == len(docs)
    raw = {i: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").encode() for i, t in docs}
    train = [raw[i] for i, _ in docs if i % 3]
    tokens = {i: [*re.findall(rb"[^\x20\x09-\x0D]+", t), b""] for i, t in raw.items()}
    counts = Counter(w for i, _ in docs if i % 3 for w in tokens[i])
    want = dict(zip(raw, plain_scores(raw.values(), train)))
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own), rel_tol=1e-9)
        assert math.isclose(r.score, want[r.doc_id], rel_tol=1e-5), r.doc_id


def test_nothing_to_learn_from_and_nothing_to_score(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "ab")], "doc_id long, text string")
    row = context_tree.score_documents(spark, docs, F.lit(False), f"{tmp_dir}/a").first()
    assert math.isclose(row.score, -3 * math.log10(256), rel_tol=1e-6) and (row.n_known, row.train_tokens, row.base_score) == (0, 0, 0)
    assert context_tree.score_documents(spark, docs.limit(0), F.lit(True), f"{tmp_dir}/b").collect() == []
