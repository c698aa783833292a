"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.rows import hand_over_few_texts
from tillsight.llm.words import each_text
from tillsight.session import checkpointed

PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_BLANKS = re.compile(f"(?<![{BLANK}])[{BLANK}]{{100000,}}(?=[^{BLANK}])")
CUT_BYTES = 16_000_000


def load_encoder(spec: str) -> tiktoken.Encoding:
    """The encoder of a byte-level BPE ``tokenizer.json``, given as its text.

    Such files write each byte as a letter: printable Latin-1 bytes stand for
    themselves, the others follow from U+0100 on.  An id is also the rank of
    its merge.
    """
    described = json.loads(spec)
    special = {x["content"]: x["id"] for x in described["added_tokens"]}
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(letters[c] for c in token): i for token, i in described["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("packing", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


def encode_plain(encoder: tiktoken.Encoding, text: str, special: tuple[str, ...] = ()) -> list[int]:
    """The ids of a text; only the ``special`` tokens' names are more than text.

    The encoder can't take a million blanks in a row that something follows.
    Its pattern leaves the last of them to what follows, so long runs are cut there.
    """
    special = tuple(name for name in special if name in text)
    parts, low = [], 0
    for run in LONG_BLANKS.finditer(text):
        if not text.startswith(special, run.end()):
            parts.append(text[low:run.end() - 1])
            low = run.end() - 1
    encode = partial(encoder.encode, allowed_special=set(special), disallowed_special=()) if special else encoder.encode_ordinary
    ids = encode(text[low:])
    return [i for part in parts for i in encode(part)] + ids if parts else ids


def _tokenise(spec: str, end_id: int, small: bool):
    kind = "<u2" if small else "<u4"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, place = load_encoder(spec), TaskContext.get().partitionId(), 0
        special = tuple(encoder.special_tokens_set)
        for batch in batches:
            encoded: list[bytes] = []
            for text in each_text(batch.column(1)):
                ids = encode_plain(encoder, text, special)
                ids.append(end_id)
                encoded.append(np.array(ids, dtype=kind).tobytes())
            counts = np.array([len(x) // int(kind[-1]) for x in encoded], dtype=np.int64)
            places = place + np.cumsum(counts) - counts
            place += int(counts.sum())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(counts), part, dtype=np.int32)), pa.array(places), batch.column(0), pa.array(counts), pa.array(encoded, pa.binary())],
                names=["part", "place", "id", "doc_tokens", "ids"])
    return run


def _cut(length: int, small: bool):
    kind = "<u2" if small else "<u4"

    def pieces(ids: pa.Array, begin: np.ndarray, count: np.ndarray, encoded: list[bytes]) -> pa.RecordBatch:
        first, last = begin // length, (begin + count - 1) // length
        n = last - first + 1
        owner = np.repeat(np.arange(len(begin)), n)
        sequence = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        low = np.maximum(begin[owner], sequence * length)
        high = np.minimum((begin + count)[owner], (sequence + 1) * length)
        data = np.frombuffer(b"".join(encoded), dtype=kind).astype("<u4")
        ends = np.concatenate([[0], np.cumsum(high - low)]) * 4
        cut = pa.Array.from_buffers(pa.binary(), len(owner), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data)])
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(owner)), pa.array(low - begin[owner]), pa.array(high - low), pa.array(count[owner]),
             pa.array(sequence), pa.array(low - sequence * length), cut],
            names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            begin, count = batch.column(1).to_numpy(), batch.column(2).to_numpy()
            share = np.cumsum(count) * 4 // CUT_BYTES
            for low, high in zip(at := np.flatnonzero(np.diff(share, prepend=-1)), [*at[1:], len(count)], strict=True):
                yield pieces(batch.column(0).slice(low, high - low), begin[low:high], count[low:high],
                             batch.column(3).slice(low, high - low).to_pylist())
    return run


def pack(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text",
         length: int = 1024, end_id: int = 0) -> DataFrame:
    """Lay all documents end to end and cut the line every ``length`` tokens.

    Returns a row for each piece: ``id``, ``start`` and ``length`` in its
    document, ``doc_tokens``, ``sequence_id`` and ``offset`` there, and ``ids``
    (little-endian unsigned 32-bit).  All sequences but the last are full.

    tokenizer: path of a byte-level BPE ``tokenizer.json``.  Each document
    ends with ``end_id``.

    Texts are tokenised once and stored.  A document's place on the line is
    the sum of the partitions before its own (one total each) and of the
    documents before it in its partition, so no task sees more than its share.

    Null and empty texts are just the end id.  Repeated rows and rows without
    a key are packed like any others.
    """
    hand_over_few_texts(docs)
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    small = load_encoder(spec).n_vocab <= 1 << 16 and end_id < 1 << 16
    tokens = checkpointed(docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
                          .mapInArrow(_tokenise(spec, end_id, small), "part int, place long, id long, doc_tokens long, ids binary")
                          .select("part", "place", "id", "doc_tokens", "ids"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (tokens.groupBy("part").agg(F.sum("doc_tokens").alias("total"))
              .select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("ahead")))
    placed = tokens.join(F.broadcast(totals), "part")  # a row for each partition
    return (placed.select("id", (F.col("ahead") + F.col("place")).alias("begin"), "doc_tokens", "ids")
            .mapInArrow(_cut(length, small),
                        "id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"))


def sequences(pieces: DataFrame) -> DataFrame:
    """``sequence_id, n_tokens, ids``: the pieces of each sequence, joined."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(ordered, F.lit(b""), lambda all_, piece: F.concat(all_, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), joined.alias("ids"))
