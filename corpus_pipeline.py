"""Prepare a corpus for training: filter, deduplicate, decontaminate and tokenise documents.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and works on what the steps
before it kept. ``run`` applies them to the documents table; every step's result is written as Parquet under
the folder that ``spark.checkpoint.dir`` names and read again by the next one, so a lost executor costs no more
than the tasks it ran.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.batches import bound_batches
from paylens.llm.byte_pairs import decoder, encoder, read_vocabulary
from paylens.llm.decontamination import benchmark_items
from paylens.llm.near_duplicates import near_duplicate_groups
from paylens.llm.queries import TOXIC_FROM, learned_toxicity
from paylens.llm.repeated_lines import drop_repeated_lines
from paylens.llm.selection import split_by_ids
from paylens.operators.common import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity grammar, learned from the labels, doesn't reject."""
    bound_batches(spark, "1m")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    score = learned_toxicity(docs, labels)
    return docs.filter(score("text") < TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the lines they share with earlier ones; those with no text left go."""
    bound_batches(spark, "1m")
    kept = drop_repeated_lines(docs).filter("dropped_lines = 0 OR length(trim(text)) > 0")
    return kept.withColumn("n_chars", F.when(F.col("dropped_lines") > 0, F.length("text")).otherwise(F.col("n_chars"))
                           .cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of every group of near copies (similarity of at least 0.8)."""
    bound_batches(spark, "1m")
    copies = near_duplicate_groups(docs, percent=80).filter("doc_id != component_id").select("doc_id")
    maybe, others = split_by_ids(docs, "doc_id", copies := materialize(copies, "copies"))
    return maybe.join(copies, "doc_id", "left_anti").select(docs.columns).unionByName(others)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    bound_batches(spark, "1m")
    contained = benchmark_items(spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return docs.filter(F.size(contained("text")) == 0)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids and their number, and whether they decode to exactly its text."""
    bound_batches(spark, "1m")
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = docs.select("doc_id", "lang", "source", "text", encoder(vocabulary)("text").alias("ids"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids",
                          (decoder(vocabulary)("ids") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated_lines", drop_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tokenised corpus that the documents table leaves."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
