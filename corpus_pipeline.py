"""From raw documents to packed training sequences.

Each stage takes and returns a table of documents; the last returns pieces of
sequences.  Every stage's result is written before the next one starts, so a
lost machine costs one stage's work at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.language import identify_languages, train_language_model
from tillsight.llm.mixing import mix_domains
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.packing import pack
from tillsight.llm.repeated_passages import remove_repeats
from tillsight.session import checkpointed, work_dir


READ = ("doc_id", "text", "lang")      # columns that stages read


def _set_aside(docs: DataFrame) -> DataFrame:
    """Key, text and language of each document, and its other columns as one
    struct, so that the operators' own columns can't replace any of them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in READ]
    return docs.select(*[c for c in READ if c in docs.columns], F.struct(*others or [F.lit(0).alias("none")]).alias("others"))


def _restored(table: DataFrame, columns: list[str]) -> DataFrame:
    return table.select(*[F.col(c if c in READ else f"others.`{c}`") for c in columns])


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in none of the languages that the labelled ones have; fill in
    missing language labels.  Null and empty texts are in no language."""
    found = identify_languages(_set_aside(docs), train_language_model(docs)).filter(~F.col("rejected"))
    return _restored(found.withColumn("lang", F.coalesce("lang", "language")), docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the
    smallest id, and one row of those that occur repeatedly.  Different texts
    may share an id.  Texts without a word are near no other."""
    rows = _set_aside(docs).withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows, key="row_key", width=5, percent=80).groupBy(F.col("id").alias("row_key")).agg(
        F.min("component_id").alias("component_id"), F.count("*").alias("n_rows"))
    members = checkpointed(groups.join(rows.select("row_key", "doc_id").distinct(), "row_key"))
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first")).select("first.row_key")
    extra = members.select("row_key").join(first, "row_key", "left_anti")
    repeated = members.filter("n_rows > 1").select("row_key")
    single = rows.join(extra.union(repeated), "row_key", "left_anti")
    one_each = rows.join(repeated.join(first, "row_key", "left_semi"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return _restored(single.unionByName(one_each), docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; drop
    documents of which nothing is left.  Other texts stay as they are."""
    cut = remove_repeats(_set_aside(docs), n_words=50).filter("n_removed = 0 or n_removed < n_words")
    cut = cut.withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("others.n_chars"))
        cut = cut.withColumn("others", F.col("others").withField("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)))
    return _restored(cut, docs.columns)


def even_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of smaller languages; every document stays."""
    mixed = mix_domains(_set_aside(docs), docs, "lang", evenness=0.3, least=1)
    return _restored(mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of full sequences of 1,024 tokens."""
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024)
    return pieces.withColumnRenamed("id", "doc_id")


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("mixing", even_languages),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    folder = work_dir(spark, "corpus_pipeline")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
