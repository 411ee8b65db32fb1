"""Jobs over the tables of a corpus folder; each is ``job(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm import bpe, chat_format, context_tree, dual_tree, fair_mix, license_index, line_blocks, line_crf, merkle, ngram_join, threshold_topk, url_filter, weak_toxicity
from panelkit.session import new_work_dir
from panelkit.sources.tables import table_path

RANKS = "byte_bpe_50k.tiktoken"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def ranks_path(folder: str | None = None) -> str:
    """Path of the rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of each document with digests of its ids and of the text decoded from them."""
    ranks = bpe.read_ranks(ranks_path())
    decoded = bpe.decode_documents(bpe.encode_documents(read(spark, data_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of each page and its length."""
    return line_blocks.extract_pages(read(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document, whether it breaks a plain rule, and whether it is worth keeping."""
    docs = read(spark, data_dir, "documents")
    return line_crf.judge_quality(docs, line_crf.train(docs, read(spark, data_dir, "labels")))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in each document."""
    return license_index.scan_licenses(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    rows = read(spark, data_dir, "embeddings").select("vec_id", threshold_topk.grid(F.col("embedding")).alias("vector"))
    return threshold_topk.top_k(rows, rows.where("vec_id % 50 = 0"), 5)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations, reads them back, and digests their turns and the text under the loss mask."""
    back = chat_format.read_back(chat_format.format_conversations(turns))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of each document, in the order of the mix; documents left out come last."""
    queued = fair_mix.queue_documents(fair_mix.store_sizes(spark, read(spark, data_dir, "documents"), new_work_dir(spark, "mix")))
    order = F.when(F.col("copies") > 0, F.col("finish"))
    return queued.orderBy(order.asc_nulls_last(), "doc_id").select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "finish")


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to, named by its smallest doc_id."""
    return ngram_join.link_documents(spark, read(spark, data_dir, "documents"), new_work_dir(spark, "near-duplicates")).drop("group_key")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge_urls(read(spark, data_dir, "pages"), url_filter.train(url_filter.labelled_urls(spark)))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether it belongs to the part that no model has seen."""
    docs = read(spark, data_dir, "documents")
    scored = weak_toxicity.score_toxicity(docs, weak_toxicity.train(docs, read(spark, data_dir, "labels")))
    return scored.select("doc_id", weak_toxicity.held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle manifest of the documents, and how a copy that lost line ends in half of them fares against it.

    ``verified`` tells whether a document's copy still leads to the manifest's root.
    """
    docs = read(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    leaf = merkle.leaf_digest(*fields, "text")
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    received = F.when(changed, merkle.leaf_digest(*fields, F.replace("text", F.lit("\n"), F.lit("")))).otherwise(leaf)
    manifest = merkle.build_manifest(spark, docs, new_work_dir(spark, "manifest"), leaf, received=received)
    checked = manifest.withColumn("folded_root", merkle.fold(F.col("received"), F.col("proof")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.siblings("proof"), 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return dual_tree.search_documents(spark, read(spark, data_dir, "benchmark"), read(spark, data_dir, "documents"), 10, new_work_dir(spark, "benchmark-matches"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document's text is by the words and by the bytes of six sevenths of them, and whether it is one of the others."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = context_tree.score_documents(spark, read(spark, data_dir, "documents"), ~held_out, new_work_dir(spark, "likelihoods"))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
