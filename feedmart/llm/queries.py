"""The operators applied to a folder of tables with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedmart.llm.class_model import score_texts
from feedmart.llm.exact_duplicates import exact_duplicates
from feedmart.llm.filter_audit import basic_failures, filter_interactions
from feedmart.llm.html_text import extract_text, learn_weights, sample_pages
from feedmart.llm.languages import identify_languages, learn_texts
from feedmart.llm.licenses import license_notices
from feedmart.llm.mixing import plan_mix
from feedmart.llm.near_duplicates import near_duplicates
from feedmart.llm.neighbours import nearest_neighbours
from feedmart.llm.packing import pack, token_pieces
from feedmart.llm.quality import quality_verdicts
from feedmart.llm.secrets import secret_report
from feedmart.llm.words import word_count


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 85 % alike."""
    return near_duplicates(table(spark, folder, "documents"), shingle=3, percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document, its source being the host."""
    found = quality_verdicts(table(spark, folder, "documents"))
    return found.select("row.doc_id", "measures.*", "base_failed", "kept", "host_failed")


def rotating_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in the order of their names, null last."""
    sources = docs.select("source").distinct()
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.select("source", ((turn - 1) % 3 + 1).alias("weight"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken from every document so that sources meet rotating weights over all words."""
    docs = table(spark, folder, "documents")
    plan = plan_mix(docs.select("doc_id", "source", word_count("text").alias("size")), rotating_weights(docs))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies", "finish")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, the list of spans, and a digest of the fixed ones."""
    found = secret_report(table(spark, folder, "documents"))

    def listed(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    def count(kind: str) -> F.Column:
        return F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")

    return found.select(
        "row.doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(listed("filter(spans, s -> s.kind <> 'named')"), 256).alias("base_sha256"), listed("spans").alias("spans"), count("named"),
    )


def tokenizer_file() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces of up to 2048 tokens, packed into sequences, with token checksums."""
    pieces = token_pieces(table(spark, folder, "documents"), tokenizer_file())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Class-model score of every document, learned from about six sevenths of them."""
    return score_texts(table(spark, folder, "documents"), "crc32(cast(doc_id as string)) % 7 <> 2")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    return nearest_neighbours(table(spark, folder, "embeddings"), "id % 100 = 0")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by weights learned from pages that mark their article up."""
    pages = table(spark, folder, "pages")
    weights = learn_weights(sample_pages(pages, ["page_id", "url"]), text=None)
    pages = pages.select("page_id", "url", extract_text(F.col("html"), weights).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every page, by a text model learned from the documents."""
    model = learn_texts(table(spark, folder, "documents"), "text", "lang")
    return identify_languages(table(spark, folder, "pages"), model)


def licenses_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in every document."""
    return license_notices(table(spark, folder, "documents"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five plain filters removes from every source, in all orders."""
    verdicts = basic_failures(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return filter_interactions(verdicts, "ABCDE", ["good", "toxic"], separator="")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A-Z."""
    return exact_duplicates(table(spark, folder, "documents"))
