"""Operators that compare or order whole tables, held against brute force, and the pipeline."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import fair_mix, ngram_join, threshold_topk


def components(texts):
    sets = {}
    for i, text in texts:
        words = (text or "").lower().split()
        sets.setdefault(i, set()).update([tuple(words[k : k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else []))
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            new, old = sorted((group[a], group[b]))
            group = {i: new if g == old else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


def near_copies():
    """Chains of texts of which each differs a little more from the first, between unrelated ones."""
    rng = random.Random(4)
    texts = [None, "", "  ", "one two", "ONE two", "one two three four five"]
    for _ in range(12):
        words = [f"w{rng.randrange(10_000)}" for _ in range(rng.choice((20, 60, 300)))]
        for _ in range(rng.randrange(1, 9)):
            texts.append(" ".join(words))
            words[rng.randrange(len(words))] = f"x{rng.randrange(10_000)}"
    return [*enumerate(texts, 1), (2, ""), (7, texts[6])]


@pytest.mark.parametrize("block, common", [(2000, 8), (3, 1)])
def test_near_duplicates_equal_brute_force(spark, tmp_dir, monkeypatch, block, common):
    monkeypatch.setattr(ngram_join, "REGION_BLOCK", block)
    monkeypatch.setattr(ngram_join, "COMMON", common)
    texts = near_copies()
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("key", F.lit(1)).repartition(3)
    got = ngram_join.link_documents(spark, docs, tmp_dir).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == components(texts)


def test_words_longer_than_a_piece_stay_whole(monkeypatch):
    raws = [b"one " + b"x" * 23 + b" two three\n", b"x" * 8 + b" y\n", b"x" * 16 + b"\n", b" a bb ccc  ddddddddd \n"]
    whole = [[a.tolist() for a in ngram_join.word_hashes(raw)] for raw in raws]
    assert [len(starts) for starts, _ in whole] == [4, 2, 1, 4]
    for size in (1, 7, 8):
        monkeypatch.setattr(ngram_join, "PIECE", size)
        assert [[a.tolist() for a in ngram_join.word_hashes(raw)] for raw in raws] == whole


def test_near_duplicates_of_an_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.link_documents(spark, docs, tmp_dir).count() == 0


@pytest.mark.parametrize("size", [9, 2**29])
def test_top_k_equals_brute_force(spark, size):
    rng = random.Random(2)
    vectors = [(i, [rng.randrange(-size, size) for _ in range(4)]) for i in range(300)]
    rows = spark.createDataFrame([*vectors, vectors[0], (900, None), (901, [])], "vec_id long, vector array<long>")
    got = sorted(tuple(r) for r in threshold_topk.top_k(rows, rows.where("vec_id % 50 = 0"), 5).collect())
    want = []
    for i, q in vectors[::50]:
        best = sorted((-sum(a * b for a, b in zip(q, v)), j) for j, v in vectors if j != i)[:5]
        want += [(i, k, j, -s) for k, (s, j) in enumerate(best, 1)]
    assert got == want


def test_top_k_broadcasts_no_queries(spark, capsys):
    rows = spark.range(100).select(F.col("id").alias("vec_id"), F.array("id").alias("vector"))
    threshold_topk.top_k(rows, rows.where("vec_id % 50 = 0"), 5).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan


def test_mix_meets_targets(spark):
    rng = random.Random(1)
    docs = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.randrange(0, 40)) for i in range(3000)]
    queued = fair_mix.queue_documents(spark.createDataFrame(docs, "doc_id long, source string, size long"))
    rows = queued.collect()
    assert len(rows) == len(docs) and sorted(queued.collect(), key=str) == sorted(rows, key=str)
    total = sum(s for _, _, s in docs)
    assert abs(sum({r.source: r.target for r in rows}.values()) - total) < 1e-6 * total
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert abs(sum(r.copies * r.size for r in own) - own[0].target) <= 80 and max(r.copies for r in own) <= 3
        assert own[0].source_size == sum(r.size for r in own)


def test_one_of_several_near_copies_stays_under_a_shared_id(spark, tmp_dir):
    words = [f"w{i}" for i in range(200)]
    copies = [" ".join([*words[:-1], last]) for last in ("a", "b", "c")]
    rows = [*((1, t) for t in copies), (1, "another text of its own"), (2, copies[0]), (3, None), (3, None), (4, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.near_duplicates(spark, docs, tmp_dir).collect()
    assert sorted(r.doc_id for r in kept) == [1, 1, 3, 4]
    assert len({r.text for r in kept} & set(copies)) == 1


def test_mix_of_an_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert corpus_pipeline.source_mix(spark, docs, tmp_dir).count() == 0


def test_mix_shares_the_words_by_weight(spark, tmp_dir):
    docs = [(i, "w " * (i % 7 + 3), "aaaab"[i % 5]) for i in range(2000)]
    sized = fair_mix.store_sizes(spark, spark.createDataFrame(docs, "doc_id long, text string, source string"), tmp_dir)
    assert {r.doc_id: r.size for r in sized.collect()} == {i: len(t.split()) for i, t, _ in docs}
    size = {s: sum(len(t.split()) for _, t, x in docs if x == s) for s in "ab"}
    share = min(3 * size["b"], sum(size.values()) * 2 / 7)  # weights 5 and 2, and three copies at most
    want = {"a": sum(size.values()) - share, "b": share}
    rows = fair_mix.queue_documents(sized).select("source", "target").distinct().collect()
    assert {r.source: round(r.target, 3) for r in rows} == {s: round(t, 3) for s, t in want.items()}


def test_pipeline_stages_keep_the_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, odd).cache()
        assert docs.columns == columns and 0.5 * before < docs.count() < before, name
        before = docs.count()
    result = corpus_pipeline.run(spark, odd)
    assert 0 < result.count() and {"doc_id", "n_tokens", "ids"} <= set(result.columns)
