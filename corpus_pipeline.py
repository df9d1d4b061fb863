"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept and returns documents with the same
columns; the last returns pieces of token sequences. ``run`` writes every stage's result as Parquet
and reads it back, so a lost executor repeats no more than one stage.

    spark-submit corpus_pipeline.py <folder with documents.parquet>
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedmart.llm.mixing import mixed, plan_mix
from feedmart.llm.near_duplicates import near_duplicates
from feedmart.llm.packing import pack, token_pieces
from feedmart.llm.quality import quality_verdicts
from feedmart.llm.queries import rotating_weights, tokenizer_file
from feedmart.llm.secrets import redact_secrets
from feedmart.llm.words import word_count
from feedmart.session import run_dir, saved


KEY = "__key"


def told_apart(docs: DataFrame) -> DataFrame:
    """The documents with a key made of id and text, as ids alone may be missing or repeated."""
    parts = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("doc_id", "text"))
    return docs.withColumn(KEY, F.md5(F.concat_ws("\n", *parts)))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    return quality_verdicts(docs).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and one of equal rows."""
    rows = told_apart(docs)
    kept = saved(near_duplicates(rows, KEY).where("kept").select(KEY).distinct(), run_dir(spark, "pipeline"), "kept")
    return rows.join(kept, KEY, "left_semi").dropDuplicates([KEY]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text masked and ``n_chars`` brought up to date."""
    masked = redact_secrets(docs.withColumn("__before", F.length("text")))
    changed = F.length("text") != F.col("__before")
    return masked.withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the order of the mix; those of wanted sources can come up to three times."""
    rows = told_apart(docs)
    sized = rows.select(KEY, "source", word_count("text").alias("size")).dropDuplicates([KEY])
    return mixed(rows, plan_mix(sized, rotating_weights(docs), KEY), KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document in pieces, each with its sequence and its place there."""
    pieces = token_pieces(docs, tokenizer_file()).withColumn("row", F.monotonically_increasing_id())
    pieces = saved(pieces, run_dir(spark, "pipeline"), "pieces")
    placed = pack(pieces.select("row", "length")).select("row", "sequence_id", "offset")
    return pieces.join(placed, "row").drop("row")


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("mix", mix_by_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), folder, name.replace(" ", "-"))
    return docs


if __name__ == "__main__":
    if "TOKENIZER_DIR" not in os.environ or len(sys.argv) != 2:
        sys.exit(f"{__doc__}\nSet TOKENIZER_DIR to the folder with the tokenizer file.")
    run(SparkSession.builder.getOrCreate(), sys.argv[1])
