"""Training corpus from raw documents: filter, de-duplicate, mix and encode, each stage stored before the next."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, fair_mix, jobs, line_crf, ngram_join, weak_toxicity
from panelkit.session import new_work_dir


def kept_rows(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The rows of ``docs`` for which the verdict of ``judge`` on their text meets the condition.

    Each row travels through the operator as its own id, so no join has to bring row and verdict together.
    """
    row = F.struct(*[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns)])
    verdicts = judge(docs.select(row.alias("doc_id"), "text")).where(condition)
    return verdicts.select(*[F.col(f"doc_id.c{i}").alias(c) for i, c in enumerate(docs.columns)])


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half, nulls and empty texts among them."""
    scorer = weak_toxicity.train(docs, jobs.read(spark, sf_dir, "labels"))
    return kept_rows(docs, lambda rows: weak_toxicity.score_toxicity(rows, scorer), "score < 0.5")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the length and repetition rules and consist mostly of content lines."""
    field = line_crf.train(docs, jobs.read(spark, sf_dir, "labels"))
    return kept_rows(docs, lambda rows: line_crf.judge_quality(rows, field), "kept")


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; repeated rows stay once."""
    linked = ngram_join.link_documents(spark, docs, new_work_dir(spark, "near-duplicates"))
    # Of near copies that share a doc_id, one text stays; other texts under the same doc_id are groups of their own.
    text = F.when(F.col("group_key").isNull(), F.col("text_hash"))
    row_id = F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("__id")
    firsts = linked.where("doc_id <=> component_id").groupBy(row_id, "group_key", text).agg(F.min("text_hash").alias("__hash")).select("__id", "__hash")
    rows = docs.select("*", row_id, F.xxhash64("text").alias("__hash"))
    return rows.join(firsts, ["__id", "__hash"], "left_semi").dropDuplicates(["__id", "__hash"]).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix; those of sources below their target come up to three times."""
    return fair_mix.mix(docs, fair_mix.queue_documents(fair_mix.store_sizes(spark, docs, new_work_dir(spark, "mix"))))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document with the offsets that decoding needs."""
    return bpe.encode_documents(docs, bpe.read_ranks(jobs.ranks_path()))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", toxicity),
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", near_duplicates),
    ("mixing sources to target weights", source_mix),
    ("byte-level BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The last stage's result over the documents of ``sf_dir``; all stages are stored in the shared work folder."""
    folder = new_work_dir(spark, "corpus")
    docs = jobs.read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, f"stage-{k}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
