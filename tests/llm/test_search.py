"""Ranked search, held against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.llm import dual_tree


def plain_terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best(items, docs, k):
    counts = [(i, Counter(plain_terms(t))) for i, t in docs]
    held, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = total and 25 + 75 * c.total() * held // total
            score = 0
            for t in plain_terms(text):
                if t in c:
                    score += math.floor(1000 * math.log((2 * held + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_terms", [8192, 40])
def test_search_equals_brute_force(spark, tmp_dir, max_terms):
    rng = random.Random(max_terms)
    words = [f"{rng.choice('abÉZ日')}{i}" for i in range(150)]

    def text(n):
        return " ".join(words[min(int(rng.expovariate(0.05)), 149)] + rng.choice(["", ",", "-x"]) for _ in range(n))

    docs = [(i, text(rng.choice((1, 5, 40, 300)))) for i in range(400)] + [(500, None), (501, ""), (502, " . "), (None, text(9))]
    docs += [(i + 600, docs[i][1]) for i in range(60)]  # ties
    items = [(i, text(rng.choice((1, 4, 30)))) for i in range(30)] + [(90, None), (91, "nowhere"), (92, text(5) * 20)]
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit(1)).withColumn("n", F.lit("n")).repartition(3)
    got = dual_tree.search_documents(spark, spark.createDataFrame(items, "item_id long, text string"), frame, 7, tmp_dir, max_terms)
    assert sorted(tuple(r) for r in got.collect()) == best(items, docs, 7)


def test_scores_too_large_for_doubles_are_exact():
    import numpy as np

    wanted = np.array([[2**43, 3], [1, 2**42]], np.int64)
    search = dual_tree.Search(wanted, 1)
    search.add(np.array([4, 5]), np.array([[999_999, 1], [999_999, 2]], np.float32))
    assert sorted(map(tuple, zip(*search.result().to_pydict().values()))) == [(0, 5, 2**43 * 999_999 + 6), (1, 5, 999_999 + 2**43)]


def test_search_in_and_for_nothing(spark, tmp_dir):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert dual_tree.search_documents(spark, items.limit(0), docs, 3, f"{tmp_dir}/a").collect() == []
    assert dual_tree.search_documents(spark, items, docs.limit(0), 3, f"{tmp_dir}/b").collect() == []
