"""Corpus queries: each applies an operator of this package to the tables in a folder.

Every function takes (spark, tables_dir), where ``tables_dir`` holds ``documents.parquet`` and its
companions. Digests stand for long lists in the results so that two runs compare quickly.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.batches import bound_batches
from paylens.llm.byte_pairs import decoder, encoder, read_vocabulary
from paylens.llm.collocations import collocations
from paylens.llm.decontamination import benchmark_items
from paylens.llm.languages import language_identifier
from paylens.llm.licenses import license_notices
from paylens.llm.merkle_manifest import digest, field, folded, merkle_manifest, siblings
from paylens.llm.near_duplicates import near_duplicate_groups
from paylens.llm.neighbours import nearest_neighbours
from paylens.llm.personal_data import KINDS, personal_data
from paylens.llm.repeated_lines import drop_repeated_lines
from paylens.llm.shingle_join import similar_documents
from paylens.llm.toxicity import fit_toxicity, toxicity

TOXIC_FROM = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def learned_toxicity(documents: DataFrame, labels: DataFrame) -> Callable[[Column | str], Column]:
    """The toxicity of a text column, learned from the labels of the documents that aren't held out."""
    texts = documents.filter(~_held_out("doc_id")).select(F.col("doc_id").alias("id"), "text")
    return toxicity(fit_toxicity(texts, labels.select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors, by cosine, of every fiftieth embedding."""
    vectors = _table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's personal data: plain identifiers by kind, disguised ones, and where all of them are."""
    found = _table(spark, tables_dir, "documents").select("doc_id", personal_data()("text").alias("found"))
    plain = F.filter("found", lambda s: s["plain"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("found")).alias("spans"),
                        (F.size("found") - F.size(plain)).cast("long").alias("n_disguised"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near copies; the smallest id of a group is kept."""
    groups = near_duplicate_groups(_table(spark, tables_dir, "documents"), percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its predicted language, learned from two thirds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    identify = language_identifier(documents.filter(~_held_out("doc_id")).select(
        F.col("doc_id").alias("id"), "text", F.col("lang").alias("label")))
    return (documents.select("doc_id", _held_out("doc_id").alias("held_out"), identify("text").alias("found"))
            .select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice of every document, with its place and how its wording differs from the standard one."""
    return (_table(spark, tables_dir, "documents").select("doc_id", F.explode(license_notices()("text")).alias("found"))
            .select("doc_id", "found.*"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without the lines that it shares with earlier documents, and how many those were."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents")).select("doc_id", "dropped_lines", "text")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains, with their similarity."""
    contained = benchmark_items(_table(spark, tables_dir, "benchmark"))
    return (_table(spark, tables_dir, "documents").select("doc_id", F.explode(contained("text")).alias("found"))
            .select("doc_id", "found.*"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity, learned from two thirds of the labelled ones."""
    documents = _table(spark, tables_dir, "documents")
    score = learned_toxicity(documents, _table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", _held_out("doc_id").alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def document_token_ids(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's number of BPE tokens, with digests of its ids and of the text they decode to.

    ``vocabulary`` is a tokenizers JSON file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    table = read_vocabulary(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoded = _table(spark, tables_dir, "documents").select("doc_id", encoder(table)("text").alias("ids"))
    return (encoded.withColumn("decoded", decoder(table)("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def documents_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's leaf and proof in the Merkle manifest, and whether the proof still holds for a changed copy.

    One document in three, by a checksum of its id, is checked with its text lower-cased; its proof fails if
    that changes the text. All others are checked as they are.
    """
    documents = _table(spark, tables_dir, "documents")
    leaf = lambda text: digest(*map(field, ("doc_id", "source", "lang", "n_chars")), field(text))
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = documents.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf(F.col("text")).alias("leaf"),
                              F.when(changed, leaf(lowered)).alias("changed_leaf"))
    return (merkle_manifest(leaves).withColumn("folded_root", folded(F.coalesce("changed_leaf", "leaf"), "path"))
            .select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(siblings("path"), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of two to four words in every language of the documents."""
    return collocations(_table(spark, tables_dir, "documents"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share 85 % of their four-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"))
