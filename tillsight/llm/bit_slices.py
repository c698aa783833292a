"""Exact top-k search by inner product over a bit-sliced index.

A block of vectors keeps, for each component, one bitmap over its rows for
each binary digit.  A query adds the bitmaps up with bitwise full adders, which
gives the bitmaps of all rows' scores, and reads off the best rows from the
most significant digit down.  The index is a table of such blocks; a search
sends the queries round to them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpointed

BLOCK_ROWS = 8192
QUERY_ROWS = 256
NARROW = 1 << 30        # blocks of smaller components take four bytes for each
LARGEST = 1 << 53       # from here on, doubles don't hold every whole number


def quantise(vectors: DataFrame, key: str, vector: str, scale: int) -> DataFrame:
    """``id, size, values``: components times ``scale``, rounded down.

    Vectors that are null, empty, or hold a component that is null or not finite
    are left out, as are rows without a key.  Components that reach 2 ** 53
    once scaled raise an error.
    """
    too_large = F.raise_error(F.lit(f"a component of {vector} times {scale} reaches {LARGEST}; use a smaller scale"))
    scaled = F.transform(F.col(vector), lambda x: F.when(F.abs(x.cast("double") * scale) < LARGEST, F.floor(x.cast("double") * scale)).otherwise(too_large))
    usable = F.forall(F.col(vector), lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return (vectors.filter(F.col(key).isNotNull() & (F.size(vector) > 0) & usable)
            .select(F.col(key).cast("long").alias("id"), F.size(vector).alias("size"), scaled.cast("array<bigint>").alias("values")))


def _gathered(rows: int):
    """Blocks of up to ``rows`` vectors of one length, ordered by id."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def taken(size: int, least: int) -> Iterator[pa.RecordBatch]:
            ids, values = (np.concatenate(x) for x in zip(*held.pop(size), strict=True))
            while len(ids) >= least:
                part = np.argsort(ids[:rows], kind="stable")
                own = values[:rows][part]
                if np.abs(own).max() < NARROW:
                    own = own.astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([size], pa.int32()), pa.array([ids[part].tobytes()], pa.binary()), pa.array([own.tobytes()], pa.binary())],
                    names=["size", "ids", "vectors"])
                ids, values = ids[rows:], values[rows:]
            if len(ids):
                held[size] = [(ids, values)]

        for batch in batches:
            ids, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for size in np.unique(sizes, return_counts=True)[0].tolist():
                own = np.flatnonzero(sizes == size)
                values = batch.column(2).take(pa.array(own)).flatten().to_numpy().reshape(-1, size)
                held.setdefault(size, []).append((ids[own], values))
                if sum(len(x) for x, _ in held[size]) >= rows:
                    yield from taken(size, rows)
            if sum(len(x) for parts in held.values() for x, _ in parts) >= 2 * rows:    # vectors of very many lengths
                for size in list(held):
                    yield from taken(size, 1)
        for size in list(held):
            yield from taken(size, 1)
    return run


def slice_bits(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bitmaps ``[component, digit, word]`` over the rows of ``values``, which
    are taken from each component's minimum; and each component's digits."""
    kind = np.uint32 if values.itemsize == 4 else np.uint64
    shifted = (values - values.min(axis=0)).astype(kind)
    digits = np.array([max(1, int(x).bit_length()) for x in shifted.max(axis=0)])
    rows = -(-len(values) // 64) * 64
    wide = np.zeros((values.shape[1], rows), dtype=kind)
    wide[:, :len(values)] = shifted.T
    planes = [np.packbits(((wide >> kind(b)) & kind(1)).astype(np.uint8), axis=1, bitorder="little").view(np.uint64) for b in range(digits.max())]
    return np.stack(planes, axis=1), digits


def add_slices(slices: np.ndarray, digits: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """The binary digits, lowest first, of every row's weighted sum, up to a
    constant.  Negative weights add the complement of a component instead."""
    columns: dict[int, list[np.ndarray]] = {}
    for component in np.flatnonzero(weights):
        own = slices[component, :digits[component]]
        own = own if weights[component] > 0 else ~own
        weight = abs(int(weights[component]))
        for shift in range(weight.bit_length()):
            if weight >> shift & 1:
                for digit in range(len(own)):
                    columns.setdefault(digit + shift, []).append(own[digit])
    out: list[np.ndarray] = []
    place = 0
    carried = np.zeros((0, slices.shape[2]), dtype=np.uint64)
    while place <= max(columns, default=-1) or len(carried):
        stack = np.concatenate([carried, np.array(columns.get(place, np.zeros((0, slices.shape[2]))), dtype=np.uint64).reshape(-1, slices.shape[2])])
        carries = []
        while len(stack) > 1:   # a full adder turns three bitmaps into a sum and a carry
            if len(stack) == 2:
                carries.append((stack[0] & stack[1])[None])
                stack = (stack[0] ^ stack[1])[None]
                break
            n = len(stack) // 3
            a, b, c = stack[:n], stack[n:2 * n], stack[2 * n:3 * n]
            either = a ^ b
            carries.append((a & b) | (either & c))
            stack = np.concatenate([either ^ c, stack[3 * n:]])
        out.append(stack[0] if len(stack) else np.zeros(slices.shape[2], dtype=np.uint64))
        carried = np.concatenate(carries) if carries else carried[:0]
        place += 1
    return out


def best_rows(score: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """The k rows with the highest scores; at the boundary, the first rows."""
    surely, open_ = np.zeros_like(among), among
    for digit in reversed(score):
        more = surely | (open_ & digit)
        n = int(np.bitwise_count(more).sum())
        if n > k:
            open_ = open_ & digit
        else:
            surely, open_ = more, open_ & ~digit
            if n == k:
                break
    rows = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    chosen = rows(surely)
    return np.concatenate([chosen, rows(open_)[:k - len(chosen)]]) if len(chosen) < k else chosen


def _numbers(raw: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers of a block, of four or eight bytes each."""
    return np.frombuffer(raw, np.int32 if len(raw) == 4 * n else np.int64)


def _sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each block's bitmaps and their numbers of digits."""
    for batch in batches:
        for i, (size, ids, vectors) in enumerate(zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            slices, digits = slice_bits(_numbers(vectors, len(ids) // 8 * size).reshape(-1, size))
            yield pa.RecordBatch.from_arrays(
                [*(c.slice(i, 1) for c in batch.columns), pa.array([slices.tobytes()], pa.binary()), pa.array([digits.astype(np.int64).tobytes()], pa.binary())],
                names=["size", "ids", "vectors", "slices", "digits"])


def build_index(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The bit-sliced index of a table, stored in the shared checkpoint folder:
    a row for each block of up to ``BLOCK_ROWS`` vectors of one length.  See
    ``quantise`` for rows that take no part."""
    blocks = quantise(vectors, key, vector, scale).mapInArrow(_gathered(BLOCK_ROWS), "size int, ids binary, vectors binary")
    sliced = blocks.mapInArrow(_sliced, "size int, ids binary, vectors binary, slices binary, digits binary")
    return checkpointed(sliced.withColumn("block", F.monotonically_increasing_id()))


def _search(k: int):
    """Each block of the index comes first, and then all queries for it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = vectors = slices = digits = every = None
        for batch in batches:
            for row in range(len(batch)):
                size, own_ids, own, bitmaps, lengths = (batch.column(i)[row].as_py() for i in range(5))
                own_ids = np.frombuffer(own_ids, np.int64)
                own = _numbers(own, len(own_ids) * size).reshape(-1, size)
                if bitmaps is not None:
                    ids, vectors, digits = own_ids, own, np.frombuffer(lengths, np.int64)
                    slices = np.frombuffer(bitmaps, np.uint64).reshape(size, digits.max(), -1)
                    every = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                    continue
                found = []
                for query_id, query in zip(own_ids, own, strict=True):
                    among = every.copy()
                    for same in range(np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right")):
                        among[same // 64] &= ~(np.uint64(1) << np.uint64(same % 64))
                    rows = best_rows(add_slices(slices, digits, query), among, k)
                    found.append((np.full(len(rows), query_id), ids[rows], vectors[rows].astype(np.int64) @ query.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names=["query_id", "id", "score"])
    return run


def search_index(index: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` best rows of an index for each row of ``queries``; see ``top_products``."""
    asked = quantise(queries, key, vector, scale).mapInArrow(_gathered(QUERY_ROWS), "size int, ids binary, vectors binary")
    # twelve bytes for each block of thousands of vectors
    sent = asked.join(F.broadcast(index.select("block", "size")), "size")
    none = F.lit(None).cast("binary")
    columns = ["size", "ids", "vectors", "slices", "digits"]
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))     # the work is in the pairs, not in the bytes
    found = (index.select("block", *columns).unionByName(sent.select("block", "size", "ids", "vectors", none.alias("slices"), none.alias("digits")))
             .repartition(tasks, "block").sortWithinPartitions("block", F.col("slices").isNull())
             .select(*columns).mapInArrow(_search(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def top_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "embedding", scale: int = 64) -> DataFrame:
    """For each row of ``queries``, the ``k`` rows of ``vectors`` with the
    highest inner products of quantised components, but for rows of the query's
    own key: ``query_id, rank, id, score``; ties go to the smaller id.

    Every query visits every block of the index, which answers with its ``k``
    best rows; a block is sliced and moved once, whatever the number of queries.
    Vectors only meet queries of their own length; see ``quantise`` for rows
    that take no part.  Repeated rows are all returned.
    """
    return search_index(build_index(vectors, key, vector, scale), queries, k, key, vector, scale)
