"""How the tokens of two tokenizers cover the same text.

The tokens of one text are cut into groups wherever a token of each tokenizer
ends.  Texts are handled in chunks, each giving a ``Fragment``: tokens up to
the first common end, whole groups, and tokens after the last one.  Fragments
of neighbouring chunks join into that of both, in any order of joining, so a
very long text is shared out among tasks and put together as a tree.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import lru_cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.packing import encode_plain, load_encoder
from tillsight.llm.rows import hand_over_few_texts
from tillsight.llm.words import each_text
from tillsight.session import checkpointed, work_dir

CHUNK_LETTERS = 50_000
BRANCHES = 8                # fragments that one task joins in a step
BLOCK_PAIRS = 1_000_000     # pairs of ids, one for each text that has them, in a block of texts
TASK_BLOCKS = 2             # blocks that one task weighs, about
CALM_SPACE = re.compile(r"(?<=\S) (?=\S)")


@dataclass(eq=False)
class Tokens:
    """Tokens of both tokenizers; ends are byte offsets in the chunk."""

    a: np.ndarray
    a_ends: np.ndarray
    b: np.ndarray
    b_ends: np.ndarray

    def then(self, other: Tokens, shift: int) -> Tokens:
        return Tokens(np.append(self.a, other.a), np.append(self.a_ends, other.a_ends + shift),
                      np.append(self.b, other.b), np.append(self.b_ends, other.b_ends + shift))

    def between(self, low: int, high: int) -> Tokens:
        """The tokens that end after low and not after high."""
        a, b = (slice(*np.searchsorted(ends, [low, high], side="right")) for ends in (self.a_ends, self.b_ends))
        return Tokens(self.a[a], self.a_ends[a], self.b[b], self.b_ends[b])


@dataclass(eq=False)
class Groups:
    """Closed groups: ``a1,a2|b1;`` for each, and the linked ids ``a, b``, a
    column for each pair of tokens that share a byte."""

    n: int
    text: bytes
    links: np.ndarray

    def __add__(self, other: Groups) -> Groups:
        return Groups(self.n + other.n, self.text + other.text, np.append(self.links, other.links, axis=1))


NO_GROUPS = Groups(0, b"", np.zeros((2, 0), dtype=np.int64))


@lru_cache(2)
def _ids_with_marks(size: int) -> np.ndarray:
    """Each id followed by a comma, a bar or a semicolon."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in ",|;"], dtype=object)


def closed(tokens: Tokens) -> Groups:
    """The groups of tokens whose first starts, and whose last ends, with one
    of the other tokenizer."""
    if not len(tokens.a):
        return NO_GROUPS
    base = min(tokens.a_ends[0], tokens.b_ends[0])
    a_ends, b_ends = tokens.a_ends - base, tokens.b_ends - base
    ends_a, ends_b = np.zeros((2, a_ends[-1] + 1), dtype=bool)
    ends_a[a_ends] = ends_b[b_ends] = True
    both = ends_a & ends_b
    # each stretch between two neighbouring ends lies in one token of each kind
    stretches = np.flatnonzero(ends_a | ends_b)
    links = np.stack([tokens.a[(np.cumsum(ends_a) - ends_a)[stretches]], tokens.b[(np.cumsum(ends_b) - ends_b)[stretches]]])
    group = np.cumsum(both) - both
    a_group, b_group = group[a_ends], group[b_ends]
    size = int(max(tokens.a.max(), tokens.b.max())) + 1
    written = np.empty(len(a_ends) + len(b_ends), dtype=object)
    texts = _ids_with_marks(1 << size.bit_length())
    written[np.arange(len(a_ends)) + np.searchsorted(b_group, a_group)] = texts[both[a_ends] * 1, tokens.a]
    written[np.arange(len(b_ends)) + np.searchsorted(a_group, b_group, side="right")] = texts[both[b_ends] * 2, tokens.b]
    return Groups(int(both.sum()), "".join(written.tolist()).encode(), links)


@dataclass(eq=False)
class Fragment:
    """A chunk of ``length`` bytes.  Without a common end in it, ``tail`` is
    None and all tokens are in ``head``."""

    length: int
    head: Tokens
    groups: Groups = NO_GROUPS
    tail: Tokens | None = None

    @classmethod
    def of(cls, tokens: Tokens, length: int) -> Fragment:
        """The fragment of all tokens that end in a chunk."""
        ends = np.intersect1d(tokens.a_ends, tokens.b_ends, assume_unique=True)
        if not len(ends):
            return cls(length, tokens)
        return cls(length, tokens.between(0, ends[0]), closed(tokens.between(ends[0], ends[-1])), tokens.between(ends[-1], length))

    def __add__(self, other: Fragment) -> Fragment:
        """The fragment of this chunk and the next one together."""
        length = self.length + other.length
        last = self.head if self.tail is None else self.tail
        middle = last.then(other.head, self.length)
        tail = None if other.tail is None else Tokens(other.tail.a, other.tail.a_ends + self.length, other.tail.b, other.tail.b_ends + self.length)
        if self.tail is None:
            return Fragment(length, middle, other.groups, tail)
        if tail is None:
            return Fragment(length, self.head, self.groups, middle)
        return Fragment(length, self.head, self.groups + closed(middle) + other.groups, tail)

    def whole(self) -> Groups:
        """All groups, for a fragment that covers a text from its start to its end."""
        return closed(self.head) + self.groups

    def to_bytes(self) -> bytes:
        return pickle.dumps(astuple(self))

    @classmethod
    def from_bytes(cls, raw: bytes) -> Fragment:
        length, head, groups, tail = pickle.loads(raw)
        return cls(length, Tokens(*head), Groups(*groups), tail and Tokens(*tail))


@dataclass(eq=False)
class Pair:
    """Two tokenizers, told by the text of a byte-level BPE ``tokenizer.json``
    and the bytes of a sentencepiece model."""

    spec: str
    model: bytes

    def __post_init__(self) -> None:
        self.first = load_encoder(self.spec)
        self.second = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        self.first_sizes = np.zeros(self.first.n_vocab, dtype=np.int64)
        for token in self.first.token_byte_values():
            self.first_sizes[self.first.encode_single_token(token)] = len(token)
        pieces = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        self.second_bytes = [bytes([int(piece[1:-1], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
                             for i, piece in enumerate(pieces)]
        self.second_sizes = np.array([len(x) for x in self.second_bytes])

    def tokens(self, text: str) -> tuple[Tokens, int] | None:
        """The tokens of a text after a space, and its bytes; None if those of
        either tokenizer don't spell it."""
        raw = b" " + text.encode("utf-8", "surrogatepass")
        a, b = encode_plain(self.first, " " + text), self.second.encode(text, num_threads=1)
        if self.first.decode_bytes(a) != raw or b"".join(map(self.second_bytes.__getitem__, b)) != raw:
            return None
        a, b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        return Tokens(a, np.cumsum(self.first_sizes[a]), b, np.cumsum(self.second_sizes[b])), len(raw)


_ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


def _record(first: list[pa.Array], names: list[str], found: list[tuple[int, int, Groups]], width: int) -> pa.RecordBatch:
    """Rows of ``_ALIGNED``; a pair of linked ids is ``a * width + b``."""
    distinct = [np.unique(g.links[0] * width + g.links[1], return_counts=True) for _, _, g in found]
    offsets = np.cumsum([0, *[len(pairs) for pairs, _ in distinct]]).astype(np.int32)
    lists = [pa.ListArray.from_arrays(offsets, np.concatenate([np.zeros(0, np.int64), *[d[k] for d in distinct]]).astype(kind))
             for k, kind in enumerate((np.int64, np.int32))]
    counts = [pa.array([n for n, _, _ in found], pa.int64()), pa.array([n for _, n, _ in found], pa.int64()), pa.array([g.n for _, _, g in found], pa.int64())]
    return pa.RecordBatch.from_arrays([*first, *counts, pa.array([g.text[:-1].decode() for _, _, g in found], pa.string()), *lists],
                                      names=[*names, "n_a", "n_b", "n_groups", "groups", "pairs", "times"])


def chunks(text: str, letters: int) -> list[str]:
    """Cut a text at single spaces between other letters, every
    ``letters`` or more; these spaces are left out.  Both tokenizers start
    a token with such a space, so the cut changes none."""
    cuts, low = [], 0
    while found := CALM_SPACE.search(text, low + letters):
        cuts.append(text[low:found.start()])
        low = found.end()
    return [*cuts, text[low:]]


def align_tokens(docs: DataFrame, byte_tokenizer: str, piece_tokenizer: str, key: str = "doc_id", text: str = "text",
                 chunk_letters: int = CHUNK_LETTERS) -> DataFrame:
    """Align the tokens of a byte-level BPE (A) and a sentencepiece model (B),
    given as paths, on a space followed by each text.

    Returns a row for each document: ``id``; ``n_a`` and ``n_b`` tokens;
    ``n_groups`` and the ``groups``, written ``a1,a2|b1;a3|b2,b3``; and the
    distinct ``pairs`` of linked ids with the ``times`` they are linked.  Tokens
    are linked if they share a byte; a pair is ``a`` times B's vocabulary size, plus ``b``.

    Texts longer than ``chunk_letters`` are cut into chunks that are tokenised
    in different tasks and joined in groups of ``BRANCHES``.  Null and empty texts, and
    those that either tokenizer changes, have no tokens.  The names of special
    tokens are plain text.  Repeated rows and rows without a key are aligned like any others.
    """
    hand_over_few_texts(docs)
    with open(byte_tokenizer, encoding="utf-8") as file, open(piece_tokenizer, "rb") as model:
        given = (file.read(), model.read())
    width = sentencepiece.SentencePieceProcessor(model_proto=given[1]).get_piece_size()
    shipped = docs.sparkSession.sparkContext.broadcast(given)
    kinds = [pa.int64(), pa.int64(), pa.binary()]

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Pair(*shipped.value)
        for batch in batches:
            for low in range(0, len(batch), 200):
                part = batch.slice(low, 200)
                found = []
                for one in each_text(part.column(1)):
                    read = tokenizers.tokens(one) if one else None
                    found.append((len(read[0].a), len(read[0].b), closed(read[0])) if read else (0, 0, NO_GROUPS))
                yield _record([part.column(0)], ["id"], found, width)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33
        for batch in batches:
            for own, one in zip(batch.column(0).to_pylist(), each_text(batch.column(1)), strict=True):
                parts = chunks(one, chunk_letters)
                for at in range(0, len(parts), 20):
                    some = parts[at:at + 20]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([number] * len(some), pa.int64()), pa.array([own] * len(some), pa.int64()),
                         pa.array(range(at, at + len(some)), pa.int64()), pa.array(some)], names=["row", "id", "at", "chunk"])
                number += 1

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Pair(*shipped.value)
        for batch in batches:
            for at, one in enumerate(each_text(batch.column(3))):
                tokens = tokenizers.tokens(one)
                found = [len(tokens[0].a), len(tokens[0].b), Fragment.of(*tokens).to_bytes()] if tokens else [None, None, None]
                yield pa.RecordBatch.from_arrays([*[c.slice(at, 1) for c in batch.columns[:3]], *map(pa.array, [[x] for x in found], kinds)],
                                                 names=["row", "id", "at", "n_a", "n_b", "fragment"])

    def joined(table: pa.Table) -> pa.Table:
        table = table.sort_by("at")
        n_a, n_b, parts = (table.column(name).to_pylist() for name in ("n_a", "n_b", "fragment"))
        total = None if None in parts else reduce(add, map(Fragment.from_bytes, parts)).to_bytes()
        found = [None, None, None] if total is None else [sum(n_a), sum(n_b), total]
        return pa.table([table.column("row")[:1], table.column("id")[:1], pa.array([table.column("at")[0].as_py() // BRANCHES]),
                         *map(pa.array, [[x] for x in found], kinds)], names=["row", "id", "at", "n_a", "n_b", "fragment"])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                n_a, n_b, total = (batch.column(c)[at].as_py() for c in (1, 2, 3))
                found = (n_a, n_b, Fragment.from_bytes(total).whole()) if total else (0, 0, NO_GROUPS)
                yield _record([batch.column(0).slice(at, 1)], ["id"], [found], width)

    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    long = F.coalesce(F.char_length("text") > chunk_letters, F.lit(False))
    pieces = checkpointed(docs.filter(long).mapInArrow(cut, "row long, id long, at long, chunk string"))
    last = pieces.agg(F.max("at")).first()[0]
    schema = "row long, id long, at long, n_a long, n_b long, fragment binary"
    fragments = pieces.repartition("row", "at").mapInArrow(read, schema)
    while last:
        fragments = fragments.groupBy("row", F.floor(F.col("at") / BRANCHES)).applyInArrow(joined, schema)
        last //= BRANCHES
    return (docs.filter(~long).mapInArrow(short, f"id long, {_ALIGNED}")
            .unionByName(fragments.select("id", "n_a", "n_b", "fragment").mapInArrow(finished, f"id long, {_ALIGNED}")))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gather rows into blocks: their own columns as one list, the distinct
    pairs of all, and where each row's pairs are among them."""
    number = TaskContext.get().partitionId() << 33
    kept: list[pa.RecordBatch] = []

    def block() -> pa.RecordBatch:
        rows = pa.concat_arrays([x.column(0) for x in kept])
        pairs, at, n_texts = np.unique(np.concatenate([x.column(1).flatten().to_numpy() for x in kept]), return_inverse=True, return_counts=True)
        sizes = np.concatenate([x.column(1).value_lengths().to_numpy() for x in kept])
        times = np.concatenate([x.column(2).flatten().to_numpy() for x in kept])
        one = lambda values: pa.ListArray.from_arrays(np.array([0, len(values)], dtype=np.int32), values)
        return pa.RecordBatch.from_arrays(
            [pa.array([number], pa.int64()), one(rows), one(pa.array(pairs)), one(pa.array(n_texts)), one(pa.array(sizes.astype(np.int32))),
             one(pa.array(at.astype(np.int32))), one(pa.array(times))], names=["block", "rows", "pairs", "n_texts", "sizes", "at", "times"])

    for batch in batches:
        kept.append(batch)
        if sum(len(x.column(1).flatten()) for x in kept) >= BLOCK_PAIRS:
            yield block()
            kept, number = [], number + 1
    if sum(map(len, kept)):
        yield block()


def _weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for n in range(len(batch)):
            rows, sizes, at, times, known = (batch.column(c).slice(n, 1).flatten() for c in range(5))
            own = np.repeat(np.arange(len(rows)), sizes.to_numpy())
            at, times = at.to_numpy(), times.to_numpy()
            # ``known`` is in the order of the block's pairs
            counts, best = known.field("n_texts").to_numpy(), known.field("best").to_numpy(zero_copy_only=False)
            sums = [np.zeros(len(rows), dtype=np.int64) for _ in range(3)]
            for into, values in zip(sums, (times, times * best[at], times * counts[at]), strict=True):
                np.add.at(into, own, values.astype(np.int64))
            yield pa.RecordBatch.from_arrays([rows, *map(pa.array, sums)], names=["row", "n_links", "n_best", "count_sum"])


def count_links(aligned: DataFrame, vocabulary: int) -> DataFrame:
    """``aligned`` (see ``align_tokens``) without its pairs, but with

    - ``n_links``: pairs of tokens that share a byte;
    - ``n_best``: those whose ids are linked in as many texts as A's id is with any other;
    - ``count_sum``: the texts that have each link's pair of ids, summed over links.

    vocabulary: B's vocabulary size.  They replace columns of those names.

    Texts are stored in blocks.  A block asks once for each distinct pair, so
    what is counted and joined is far smaller than the links, and a pair that
    every text has is no more than one row for each block.  A task holds a few
    blocks at a time, however many there are.
    """
    kept = [c for c in aligned.columns if c not in ("pairs", "times", "n_links", "n_best", "count_sum")]
    row = F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")
    source = aligned.select(row, "pairs", "times")
    kind = source.schema["row"].dataType.simpleString()
    spark, folder = aligned.sparkSession, work_dir(aligned.sparkSession, "token_links")
    source.mapInArrow(_blocks, f"block long, rows array<{kind}>, pairs array<long>, n_texts array<long>, sizes array<int>, at array<int>, times array<int>"
                      ).write.option("compression", "zstd").option("parquet.block.row.count.limit", 1).parquet(folder)     # blocks are read one by one
    blocks = spark.read.parquet(folder)
    tasks = 1 + blocks.count() // TASK_BLOCKS
    asked = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "n_texts")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = asked.groupBy(F.col("pairs").alias("pair")).agg(F.sum("n_texts").alias("n_texts"))
    of_one_id = Window.partitionBy(F.floor(F.col("pair") / vocabulary))      # a row for each id of B at most
    counts = counts.withColumn("best", F.col("n_texts") == F.max("n_texts").over(of_one_id))
    known = (asked.select("block", "place", F.col("pairs").alias("pair")).join(counts, "pair").repartition(tasks, "block")
             .groupBy("block").agg(F.array_sort(F.collect_list(F.struct("place", "n_texts", "best"))).alias("known")))
    none = F.array().cast("array<struct<place:int,n_texts:bigint,best:boolean>>")
    return (blocks.select("block", "rows", "sizes", "at", "times").repartition(tasks, "block").join(known, "block", "left")
            .select("rows", "sizes", "at", "times", F.coalesce("known", none).alias("known"))
            .mapInArrow(_weighed, f"row {kind}, n_links long, n_best long, count_sum long")
            .select("row.*", "n_links", "n_best", "count_sum"))
