"""The training-data operators applied to the tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.bit_slices import top_products
from tillsight.llm.fingerprints import as_text, resemblance, with_fingerprint, with_next
from tillsight.llm.importance import draw_like
from tillsight.llm.language import identify_languages, train_language_model
from tillsight.llm.mixing import mix_domains
from tillsight.llm.near_duplicates import near_duplicates
from tillsight.llm.packing import pack
from tillsight.llm.page_text import extract_main_text
from tillsight.llm.quality import score_quality, train_quality
from tillsight.llm.repeated_passages import remove_repeats
from tillsight.llm.rows import sampled
from tillsight.llm.sharding import shuffle_into_shards
from tillsight.llm.token_alignment import align_tokens, count_links
from tillsight.llm.toxicity import score_toxicity, train_toxicity


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has, removed."""
    cleaned = remove_repeats(_documents(spark, data_dir).select("doc_id", "text"), n_words=50)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    groups = near_duplicates(_documents(spark, data_dir), width=2, percent=80)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of full sequences of 1,024 tokens."""
    pieces = pack(_documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), length=1024)
    return pieces.select(F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def _remainder(divisor: int) -> Column:
    """Deals documents into folds by their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each text, learnt from two thirds of the documents."""
    docs = _documents(spark, data_dir)
    model = train_language_model(docs.filter(_remainder(3) != 1))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"), "rejected")


def _labelled(spark: SparkSession, data_dir: str, which: str, most: int) -> DataFrame:
    """Texts of about ``most`` such labelled documents outside the held-out fifth."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(_remainder(5) != 0).filter(which)
    # of bounded size, so that no text is shuffled
    return _documents(spark, data_dir).select("doc_id", "text").join(F.broadcast(sampled(labels, "doc_id", most)), "doc_id")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is toxic."""
    model = train_toxicity(_labelled(spark, data_dir, "toxic is not null", 12_000))
    return _folded_scores(score_toxicity(_documents(spark, data_dir).select("doc_id", "text"), model), 0.5)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each text is of good quality."""
    good = _labelled(spark, data_dir, "quality = 1", 6_000)
    docs = _documents(spark, data_dir).select("doc_id", "text")
    model = train_quality(good, docs)
    return _folded_scores(score_quality(docs, model), 0.3)


def _folded_scores(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often to repeat each document for a more even mix of languages."""
    docs = _documents(spark, data_dir)
    mixed = mix_domains(docs.select("doc_id", "text"), docs, "lang", evenness=0.3, least=1)
    return mixed.select("doc_id", "n_tokens", "membership", "rate", "copies")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings nearest to every twentieth one."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    found = top_products(vectors, vectors.filter("vec_id % 20 = 0"), k=20, scale=64)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in eight shards of equal row counts."""
    return shuffle_into_shards(_documents(spark, data_dir), 8).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all texts, compared with an edited copy (its second half
    replaced by the start of the next text) and with the next text."""
    docs = _documents(spark, data_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(with_fingerprint(docs, "text", "hashes"), "doc_id", ["text", "hashes"])
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = paired.withColumn("n_chars", F.char_length("text")).select(
        "doc_id", "n_chars", "hashes", "next_hashes",
        F.concat(F.col("text").substr(F.lit(1), F.col("n_chars") - half), F.col("next_text").substr(F.lit(1), half)).alias("edited"))
    return with_fingerprint(edited, "edited", "edited_hashes").select(
        "doc_id", F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_text(F.col("hashes")).alias("fingerprint"), as_text(F.col("edited_hashes")).alias("edited_fingerprint"),
        resemblance(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        resemblance(F.col("hashes"), F.col("next_hashes")).alias("near_next"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers cover each text, and how usual their links are."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(_documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    counted = count_links(aligned.withColumn("groups_sha256", digest).drop("groups"), vocabulary=32_000)
    return counted.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A twentieth of all documents, drawn by their likeness to the benchmark's texts."""
    drawn = draw_like(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"), percent=5)
    return drawn.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page."""
    texts = extract_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
