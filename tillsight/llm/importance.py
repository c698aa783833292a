"""Drawing the documents whose word runs are most like those of target texts."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import hand_over_few_texts, with_place
from tillsight.llm.words import each_text
from tillsight.session import checkpointed

BUCKETS = 10_000
LONGEST = 3
SEPARATORS = re.compile(rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+")     # of lower-cased UTF-8
RUNS = [regex.compile(rb" ([^ ]+(?: [^ ]+){%d})(?![^ ])" % more) for more in range(LONGEST)]


def feature_buckets(text: str) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of each run of 1 to 3 words.

    Separators become single spaces, also ahead of the text; each run is then
    one match of a pattern whose matches may overlap.
    """
    spaced = b" " + SEPARATORS.sub(b" ", text.encode("utf-8", "surrogatepass").lower()).strip(b" ")
    found = [np.fromiter((crc32(match[1]) for match in run.finditer(spaced, overlapped=True)), dtype=np.int64) for run in RUNS]
    return len(found[0]), np.concatenate(found) % BUCKETS


def _bucketed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [(n, buckets.astype("<u2").tobytes()) for n, buckets in map(feature_buckets, each_text(batch.column(1)))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([n for n, _ in found], pa.int64()), pa.array([b for _, b in found], pa.binary())],
            names=["id", "n_words", "buckets"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each bucket that the whole partition uses."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for batch in batches:
        for buckets in batch.column(0):
            counts += np.bincount(np.frombuffer(buckets.as_py(), "<u2"), minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])


def _bucket_counts(bucketed: DataFrame) -> list[int]:
    counts = [0] * BUCKETS
    for row in bucketed.select("buckets").mapInArrow(_counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]    # BUCKETS rows at most
    return counts


def bucket_gains(own: list[int], wanted: list[int]) -> list[int]:
    """For each bucket, a thousand times the logarithm of how much commoner it
    is in the target texts, rounded down; every bucket is seen once more than it is."""
    here, there = sum(own) + BUCKETS, sum(wanted) + BUCKETS
    return [math.floor(1000 * math.log((t + 1) * here / ((s + 1) * there))) for s, t in zip(own, wanted, strict=True)]


def draw_like(docs: DataFrame, target: DataFrame, percent: int, key: str = "doc_id", text: str = "text",
              target_text: str = "text", least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents, without replacement, by how much
    likelier their runs of 1 to 3 words are in the texts of ``target``.

    Returns ``id, n_features, weight, score, rank``, a row for each document.
    ``weight`` sums the gains of its runs (see ``bucket_gains``); ``score`` adds
    Gumbel noise fixed by ``seed`` and the key, so that the highest scores are a
    draw with chances in proportion to the weights.  ``rank`` counts from 1
    over the drawn; others, and those of fewer than ``least_words`` words, have none.

    Each text is read once: its buckets are stored in two bytes each, and
    counts, weights and ranks come from these.  Null and empty texts have no
    features and the weight 0.  Ties go to the smaller key.  Repeated rows are
    documents like any others; rows without a key share one noise.  Without
    target texts, every bucket counts by its rarity.
    """
    hand_over_few_texts(docs)
    stored = "id long, n_words long, buckets binary"
    own = checkpointed(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(_bucketed, stored))
    wanted = target.select(F.lit(0).cast("long").alias("id"), F.col(target_text).alias("text")).mapInArrow(_bucketed, stored)
    gains = np.array(bucket_gains(_bucket_counts(own), _bucket_counts(wanted)), dtype=np.int64)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(buckets.as_py(), "<u2") for buckets in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([len(x) for x in found], pa.int64()),
                 pa.array([int(gains[x].sum()) for x in found], pa.int64())], names=["id", "n_words", "n_features", "weight"])

    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8)
    chance = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296.0
    scored = (own.mapInArrow(weighed, "id long, n_words long, n_features long, weight long")
              .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance))))
              .withColumn("open", F.col("n_words") >= least_words))
    placed = with_place(scored, [F.desc("open"), F.desc("score"), F.asc("id")], "place")
    drawn = placed.agg(F.count_if("open")).first()[0] * percent // 100
    rank = F.when(F.col("place") < drawn, F.col("place") + 1)
    return placed.select("id", "n_features", "weight", "score", rank.alias("rank"))
