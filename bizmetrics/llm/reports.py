"""Corpus reports: the text operators applied to a folder of tables.

Each function takes ``(spark, folder)``, reads whole tables and returns one
row for each document, page or piece.  Tokenizer files are looked up in
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..sources.tables import table_path
from . import alignment, decontaminate, licenses, ngram_lm, packing, pii, quality_rules, simhash, token_counts, token_store, url_filters, warc


def _table(spark: SparkSession, folder: str, name: str, *columns: str | Column) -> DataFrame:
    return spark.read.parquet(table_path(folder, name)).select(*columns)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of each document's text and whether it passes the quality rules."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    judged = documents.select("doc_id", quality_rules.judge(F.col("text")).alias("v"))
    stats = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *(f"v.stats.{c}" for c in stats), "v.base_failed", "v.kept", "v.broken")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    found = simhash.near_duplicates(_table(spark, folder, "documents", "doc_id", "text"), words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain a benchmark item, with the share of it they cover."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    return decontaminate.find_contamination(documents, _table(spark, folder, "benchmark", "item_id", "text"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, and a digest of the plainly written finds."""
    found = _table(spark, folder, "documents", "doc_id", "text").select("doc_id", pii.find_spans(F.col("text")).alias("f"))
    counts = [f"f.n_{kind}" for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2("f.plain", 256).alias("base_sha256"), "f.spans")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    return packing.pack(documents, tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it exceeds 512 tokens."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.token_counts(documents, tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


#: Hosts and paths that are settled without looking at their record.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, by URL rules and its host's record.

    A page counts as bad if the document of its id was labelled toxic or of low quality.
    """
    labels = _table(spark, folder, "labels", F.col("doc_id").alias("page_id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    # a page labelled more than once counts once, as bad if any label says so
    labels = labels.groupBy("page_id").agg(F.max("bad").alias("bad"))
    pages = _table(spark, folder, "pages", "page_id", "url").join(labels, "page_id", "left")
    judged = url_filters.judge_urls(pages, URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share", "lower_bound")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in binary token files, written in order of id and read back."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    manifest = token_store.write_tokens(documents, token_store.store_folder(documents), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read_tokens(manifest)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under a model of six sevenths of them."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    model = ngram_lm.train(documents.where(~ngram_lm.held_out(F.col("doc_id"))).select("text"))
    scored = ngram_lm.score(documents, model)
    return scored.withColumns({"held_out": ngram_lm.held_out(F.col("doc_id")), "train_tokens": F.lit(model.tokens).cast("long")})


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each page as it stands in a web archive, written to WARC files and read back."""
    warc.register(spark)
    archive = session.fresh_dir(spark, "warc")
    warc.page_records(_table(spark, folder, "pages", "page_id", "url", "html")).write.format("warc").mode("append").save(archive)
    return spark.read.format("warc").load(archive).select(
        warc.page_key(F.col("record_id")).alias("page_id"),
        F.coalesce(F.octet_length("payload").cast("long"), F.col("payload_length")).alias("payload_bytes"),
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        warc.page_key(F.col("refers_to")).alias("refers_to"),
        "target_uri",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices in each document.

    ``score`` is 1 for a document that names a license, else the largest share
    of a notice that one of its blocks holds, if that is enough for a match.
    """
    documents = _table(spark, folder, "documents", "doc_id", "text")
    rules = licenses.templates(documents.select("text"))
    found = documents.select("doc_id", licenses.find_licenses(F.col("text"), rules).alias("f"))
    starts, named = F.col("f.places.start"), F.col("f.places.label")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", "f.n_words", F.size("f.places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.concat(named, "f.blocks.label")).alias("labels"),
        F.when(F.size("f.places") > 0, 1.0).otherwise(F.coalesce(F.array_max("f.blocks.share"), F.lit(0.0))).alias("score"),
    )


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a piece tokenizer cut each document, and how usual its pairs of tokens are."""
    documents = _table(spark, folder, "documents", "doc_id", "text")
    return alignment.align_corpus(documents, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
