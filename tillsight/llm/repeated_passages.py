"""Removal of long passages that an earlier document has already."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.llm.rows import hand_over_few_texts
from tillsight.llm.words import Words, mix, slices
from tillsight.session import checkpointed

# Difference covers: any distance modulo the period is the difference of two
# of the positions, so two places in two texts always have a common step of
# less than a period that leads both to such a position.
COVERS = {1: (0,), 7: (1, 2, 4), 13: (0, 1, 3, 9), 21: (3, 6, 7, 12, 14), 31: (1, 5, 11, 24, 25, 27)}


def _cover(n_words: int) -> tuple[int, np.ndarray]:
    """Period and cover positions for passages of ``n_words``."""
    period = max(p for p in COVERS if p <= max(1, n_words * 2 // 3))
    return period, np.isin(np.arange(period), COVERS[period])


def _anchors(words: Words, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the short windows at cover positions."""
    period, covered = _cover(n_words)
    at, hashes = words.windows(n_words - period + 1)
    text = np.searchsorted(words.offsets, at, side="right") - 1
    chosen = covered[(at - words.offsets[text]) % period]
    return at[chosen], hashes[chosen]


def _anchor_ranges(n_words: int):
    """For each anchor of a slice, the lowest and highest id that has it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in slices(batch.column(1)):
                at, hashes = _anchors(words, n_words)
                owner = ids[words.first + np.searchsorted(words.offsets, at, side="right") - 1]
                order = np.argsort(hashes, kind="stable")
                hashes, owner = hashes[order], owner[order]
                first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[:len(hashes)])
                if len(first):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(hashes[first].view(np.int64)), pa.array(np.minimum.reduceat(owner, first)),
                         pa.array(np.maximum.reduceat(owner, first))], names=["anchor", "low", "high"])
    return run


def _cells(table: DataFrame, column: str, bits: int) -> DataFrame:
    """A bitmap that marks the top ``bits`` bits of each value, as rows of its
    64-bit cells: 2 ** (bits - 6) rows at most."""
    return (table.groupBy(F.shiftrightunsigned(column, 70 - bits).alias("cell"))
            .agg(F.bit_or(_mark(column, bits)).alias("marks")))


def _mark(column: str, bits: int) -> Column:
    """The bit of a value in its cell."""
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned({column}, {64 - bits}) & 63 as int))")


def _bitmap(table: DataFrame, column: str, bits: int) -> np.ndarray:
    """The same bitmap as one array, of fixed size."""
    cells = _cells(table, column, bits).toArrow()
    bitmap = np.zeros(1 << (bits - 6), dtype=np.uint64)
    bitmap[cells["cell"].to_numpy()] = cells["marks"].to_numpy().view(np.uint64)
    return bitmap


def _marked(bitmap: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Which values the bitmap marks: all that it was made from, and a few others."""
    position = values >> np.uint64(64 - int(np.log2(len(bitmap))) - 6)
    return (bitmap[position >> np.uint64(6)] >> (position & np.uint64(63))) & np.uint64(1) == 1


def _parted(docs: DataFrame, ids: DataFrame, bits: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: surely none of ``ids``, and all of them with a few
    others.  Only the second has to be shuffled to meet a table keyed by id."""
    cells = F.broadcast(_cells(ids.select(F.xxhash64("id").alias("hash")), "hash", bits))  # of bounded size
    hashed = docs.withColumns({"hash": F.xxhash64("id"), "cell": F.shiftrightunsigned(F.xxhash64("id"), 70 - bits)})
    looked_up = hashed.join(cells, "cell", "left")
    hit = F.coalesce(F.col("marks").bitwiseAND(_mark("hash", bits)) != 0, F.lit(False))
    return looked_up.filter(~hit).select(docs.columns), looked_up.filter(hit).select(docs.columns)


def _shared_windows(n_words: int, anchors, windows=None):
    """The windows with a marked anchor within a period of their start; only
    marked ones, if ``windows`` is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        period = _cover(n_words)[0]
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in slices(batch.column(1)):
                at, hashes = _anchors(words, n_words)
                hits = np.zeros(len(words.hash) + period + 1, dtype=np.int64)
                hits[at[_marked(anchors.value, hashes)] + 1] = 1
                hits = np.cumsum(hits)
                start, first = words.windows(n_words)
                chosen = hits[start + period] > hits[start]
                if windows is not None:
                    chosen[chosen] = _marked(windows.value, first[chosen])
                if not chosen.any():
                    continue
                second = words.windows(n_words, mix(words.hash ^ np.uint64(0xA5A5A5A5)))[1]
                start = start[chosen]
                text = np.searchsorted(words.offsets, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(first[chosen].view(np.int64)), pa.array(second[chosen].view(np.int64)),
                     pa.array(ids[words.first + text]), pa.array((start - words.offsets[text]).astype(np.int32))],
                    names=["hash_1", "hash_2", "id", "start"])
    return run


def _without(n_words: int):
    """Drop the words of the listed windows; the others, joined by one space."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, copies = batch.column(2), batch.column(3).to_numpy(zero_copy_only=False)
            for words in slices(batch.column(1)):
                n, count = len(words), len(words.hash)
                listed = starts.slice(words.first, n)
                lengths = np.array([0 if x is None else x for x in pa.compute.list_value_length(listed).to_pylist()], dtype=np.int64)
                first = listed.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(words.offsets[:-1], lengths)
                first = first[first + n_words <= np.repeat(words.offsets[1:], lengths)]     # rows may share a key
                change = np.zeros(count + n_words + 1, dtype=np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + n_words, -1)
                kept = np.cumsum(change)[:count] == 0
                kept &= ~np.repeat(copies[words.first:words.first + n] & (words.counts() >= n_words), words.counts())
                # bytes to keep: each kept word and the blank behind it, but for a text's last
                size = len(words.data)
                edge = np.zeros(size + 1, dtype=np.int8)
                edge[words.start[kept]] += 1
                edge[words.end[kept]] -= 1
                keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
                n_kept = np.add.reduceat(np.append(kept, False).astype(np.int64), words.offsets[:-1]) * (words.counts() > 0)
                kept_ends = words.end[kept]
                blank = np.ones(len(kept_ends), dtype=bool)
                blank[(np.cumsum(n_kept) - 1)[n_kept > 0]] = False
                data = np.frombuffer(words.data, dtype=np.uint8).copy()
                data[kept_ends[blank]] = 32
                keep[kept_ends[blank]] = True
                before = np.concatenate([[0], np.cumsum(keep)])
                # a text without words begins where the next one does
                begin = np.append(words.start, size)[words.offsets]
                begin[-1] = size
                text = pa.StringArray.from_buffers(n, pa.py_buffer(before[begin].astype(np.int32)), pa.py_buffer(data[keep]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, n), pa.array(words.counts()), pa.array(words.counts() - n_kept), text],
                    names=["row", "n_words", "n_removed", "kept_text"])
    return run


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   n_words: int = 50, filter_bits: int = 27) -> DataFrame:
    """Remove each word that lies in a window of ``n_words`` words which also
    starts in a document with a smaller ``key``.

    Returns the rows of ``docs`` with ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space), which replace columns
    of those names.  Windows are judged on the texts as given.

    1. Later copies of a whole text lose everything and are set aside.
    2. Shorter windows ("anchors") are hashed only at the positions of a
       difference cover.  Two equal long windows always share such an anchor,
       at less than a period from their starts.
    3. Anchors that several documents have go into a bitmap of fixed size
       (2 ** ``filter_bits`` bits), which every task receives.  A fuller
       bitmap lets more windows through to the next step, never fewer.
    4. Windows around those anchors are hashed whole, in 128 bits, and grouped
       to find the first document of each; later ones lose its words.

    Null and empty texts have no words.  Rows without a key lose nothing and
    take nothing from others.  Rows that repeat a key count as one document,
    and lose words at the same places.
    """
    hand_over_few_texts(docs)
    context = docs.sparkSession.sparkContext
    narrow = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text")).filter("id is not null and text is not null")
    digests = checkpointed(narrow.select("id", F.md5(F.col("text").cast("binary")).alias("digest")))
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).filter("first_id < last_id")
    copies = checkpointed(digests.join(firsts, "digest").filter("id > first_id").select("id").distinct())
    alone, perhaps = _parted(narrow, copies, filter_bits)
    texts = alone.unionByName(perhaps.join(copies, "id", "left_anti"))

    shared = (texts.mapInArrow(_anchor_ranges(n_words), "anchor long, low long, high long")
              .groupBy("anchor").agg(F.min("low").alias("low"), F.max("high").alias("high")).filter("low < high"))
    anchors = context.broadcast(_bitmap(shared, "anchor", filter_bits))
    windows = "hash_1 long, hash_2 long, id long, start int"
    seen = checkpointed(texts.mapInArrow(_shared_windows(n_words, anchors), windows)
                        .groupBy("hash_1", "hash_2").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                        .filter("low < high").drop("high"))
    found = context.broadcast(_bitmap(seen, "hash_1", filter_bits))
    repeats = checkpointed(texts.mapInArrow(_shared_windows(n_words, anchors, found), windows)
                           .join(seen, ["hash_1", "hash_2"]).filter("low < id")
                           .groupBy("id").agg(F.collect_set("start").alias("starts"), F.lit(False).alias("copy"))
                           .unionByName(copies.select("id", F.array().cast("array<int>").alias("starts"), F.lit(True).alias("copy")))
                           .groupBy("id").agg(F.flatten(F.collect_list("starts")).alias("starts"), F.max("copy").alias("copy")))

    whole = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), F.col(key).cast("long").alias("id"),
                        F.col(text).alias("text"))
    schema = T.StructType([T.StructField("row", whole.schema["row"].dataType), T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept_text", T.StringType())])
    added = ["n_words", "n_removed", "kept_text"]
    intact, touched = _parted(whole, repeats, filter_bits)
    joined = (intact.withColumns({"starts": F.lit(None).cast("array<int>"), "copy": F.lit(False)})
              .unionByName(touched.join(repeats, "id", "left").withColumn("copy", F.coalesce("copy", F.lit(False)))))
    return (joined.select("row", "text", "starts", "copy").mapInArrow(_without(n_words), schema)
            .select(*[F.col(f"row.`{c}`") for c in docs.columns if c not in added], *added))
