"""The Merkle manifest, held against a plain recursive version."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelkit.llm import jobs, merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(nodes):
    """The root over ``nodes`` and each one's siblings, a pair (before, after) per level."""
    proofs, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, at in zip(proofs, places):
            run = nodes[at // 3 * 3 : at // 3 * 3 + 3]
            proof.append((run[: at % 3], run[at % 3 + 1 :]))
        nodes, places = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in places]
    return nodes[0], proofs


def manifest(docs):
    sources = defaultdict(list)
    for doc in sorted(docs, key=lambda d: d[0]):
        sources[doc[1]].append(doc)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(*d) for d in sources[s]]) for s in names]
    root, above = tree([t[0] for t in trees])
    out = {}
    for name, (subroot, proofs), upper in zip(names, trees, above):
        for doc, proof in zip(sources[name], proofs):
            text = doc[4]
            folded = leaf(*doc[:4], text.replace("\n", "") if text and zlib.crc32(str(doc[0]).encode()) % 2 == 0 else text)
            for before, after in proof + upper:
                folded = digest(*before, folded, *after)
            siblings = digest(*[d for before, after in proof + upper for d in before + after])
            out[doc[0]] = (leaf(*doc), subroot, root, siblings, folded, folded == root)
    return out


@pytest.mark.parametrize("n, levels", [(1, 8), (2, 8), (700, 8), (700, 1), (700, 2)])
def test_manifest_equals_a_plain_one(spark, tmp_dir, monkeypatch, n, levels):
    monkeypatch.setitem(merkle.build_manifest.__kwdefaults__, "levels", levels)
    rng = random.Random(n)
    docs = [(i, rng.choice(["web", "web", "web", "é", "z", None, ""]), rng.choice(["en", None]), rng.choice([5, None]), rng.choice([None, "", "a\nb", "日本 \n", "x"])) for i in rng.sample(range(9999), n)]
    folder = f"{tmp_dir}/documents.parquet"
    frame = spark.createDataFrame(docs, "doc_id long, source string, lang string, n_chars int, text string")
    frame.withColumn("place", F.lit("x")).withColumn("tree", F.lit(0)).repartition(3).write.parquet(folder)
    rows = jobs.dataset_manifest(spark, tmp_dir).collect()
    assert len(rows) == n and {r[0]: tuple(r[1:]) for r in rows} == manifest(docs)
    assert n < 9 or {r.verified for r in rows} == {True, False}


def test_repeated_rows_and_an_empty_table(spark, tmp_dir):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, None)], "doc_id long, source string")
    rows = merkle.build_manifest(spark, docs, f"{tmp_dir}/a", merkle.leaf_digest("doc_id", "source")).collect()
    assert len(rows) == 3 and len({r.root for r in rows}) == 1 and [r.leaf for r in rows if r.doc_id] == [leaf(1, "a")] * 2
    assert merkle.build_manifest(spark, docs.limit(0), f"{tmp_dir}/b", merkle.leaf_digest("doc_id")).collect() == []
