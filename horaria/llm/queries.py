"""Corpus jobs over the tables ``documents``, ``pages``, ``labels``, ``benchmark`` and ``embeddings`` of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from horaria.llm import (archives, decontamination, main_text, near_duplicates, packing, quality, repeated_passages,
                         similar_texts, suffix_tree, toxicity, vector_codes)
from horaria.llm.tables import read, saved


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measurements and verdict of the quality rules for each document."""
    measured = quality.measure(read(spark, root, "documents").select("doc_id", "lang", "source", "text"))
    measured = saved(measured.select(F.col("doc").dropFields("text").alias("doc"), "measured"), "quality-measured")
    judged = quality.judge(measured)
    return judged.select("doc.doc_id", "measured.*")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    found = near_duplicates.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How many words each document loses as repeats of earlier documents, and a digest of the rest."""
    return repeated_passages.removal_counts(read(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the place and similarity of the passage."""
    return decontamination.find_items(read(spark, root, "documents"), read(spark, root, "benchmark"))


def main_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    return main_text.extract(read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, root: str, most_labelled: int = 1500) -> DataFrame:
    """The toxicity of each document, learned from at most ``most_labelled`` toxic and twice as many other texts.

    A third of the documents, by the checksum of their id, is never learned from.
    """
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = toxicity.train(*toxicity.labelled_texts(docs, read(spark, root, "labels"), ~held_out, most_labelled))
    return toxicity.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back."""
    pages = read(spark, root, "pages")
    kind = pages.schema["page_id"].dataType
    found = archives.read(archives.write(pages, archives.new_folder(pages)))
    return found.select(F.col("key").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast(kind).alias("refers_to"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document is, learned from four fifths of them by the checksum of their id."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    known = docs.where(~held_out)
    counted = saved(suffix_tree.counts(known), "language-counts")
    scores = suffix_tree.score(docs, suffix_tree.learn(known, counted), counted)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def similar_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of each document among those that share four fifths of their two-word shingles; the first of each is kept."""
    found = similar_texts.similar_groups(read(spark, root, "documents"), shingle=2)
    return found.select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                        F.coalesce(F.col("doc_id") == F.col("component"), F.lit(False)).alias("kept"))


def compressed_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The code of each vector, with its error and that of all vectors of its label."""
    vectors = vector_codes.usable(read(spark, root, "embeddings"))
    books = vector_codes.learn(vectors)
    coded = saved(vector_codes.encode(vectors, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(
        F.sum(F.col("error").cast("decimal(38,0)")).try_cast("long").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of")), "left").select(
        "vec_id", "code", "error", "label_error", F.lit(books.digest()).alias("codebooks_sha256"))
