"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that the
stage before it kept.  ``run`` writes each stage's result to the shared work
folder and hands the next one the written table, so a failed stage never
repeats the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizmetrics.llm import decontaminate, packing, pii, quality_rules, reports, simhash
from bizmetrics.llm.common import written
from bizmetrics.sources.tables import table_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text passes every quality rule."""
    return quality_rules.keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, distance=4)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def redaction(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    clean = pii.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's place in the training sequences."""
    return packing.pack(docs, reports.tokenizer_file("byte_bpe_50k.json"), end_id=2, capacity=1024)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("personal data", redaction),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = written(stage(spark, docs, folder), "corpus")
    return docs
