"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents it keeps,
with the columns it was given; the last returns the packed pieces.  ``run`` writes
each stage's result as Parquet and hands what it reads back to the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import line_dedup, near_duplicates, packing, quality_classifier, quality_ratio
from fleetpulse.llm.queries import learning_labels, read
from fleetpulse.session import new_workspace


def keep_by_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ratios = quality_ratio.fit_ratios(docs, learning_labels(spark, data_dir).where("label = 1"))
    return quality_ratio.judge(docs, ratios).where("kept").select(docs.columns)


def keep_by_classifier(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the raw labelled ones."""
    sample = quality_classifier.bounded_sample(read(spark, data_dir, "documents"), learning_labels(spark, data_dir), 3000)
    scored = quality_classifier.score(docs, quality_classifier.fit(sample), output="_score")
    return scored.where("_score >= 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that repeat an earlier one; those left without a word go."""
    out = line_dedup.drop_repeats(docs, count="_removed")
    out = out.where((F.col("_removed") == 0) | F.col("text").rlike(quality_ratio.WORD))
    return out.withColumn("n_chars", F.when(F.col("_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
                          .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    groups = near_duplicates.group(docs)
    first = F.max(F.col("doc_id") == F.col("component_id"))
    gone = groups.groupBy("doc_id").agg(first.alias("first")).where("not first").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sequences of at most 4096 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_classifier),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed pieces of the whole corpus."""
    docs, folder = read(spark, data_dir, "documents"), new_workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
