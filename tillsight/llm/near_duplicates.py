"""Groups of documents with nearly the same words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.rows import hand_over_few_texts
from tillsight.llm.sketch import band_keys, similarity_sketches
from tillsight.llm.words import mix, shingle_sets, slices
from tillsight.session import checkpointed

BANDS = 32          # at 80 % similarity a pair misses all bands once in 20 million
ROWS = 4
BLOCK = 4_000       # texts that one task compares with as many others at a time
USUAL = 500         # shingles of a text; a longer one counts as several
LEADERS = 3         # texts drawn from each group of more than one block, to be compared with all its texts

_SIGNATURE = "id long, n_shingles long, sum_1 long, sum_2 long, bands array<long>"


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for words in slices(batch.column(1), lower=True):
                sets, offsets = shingle_sets(words, width)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(sets ^ np.uint64(salt)))]) for salt in (1, 2)]
                keys = band_keys(similarity_sketches(sets, offsets, BANDS * ROWS), ROWS).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    ids.slice(words.first, len(words)),
                    pa.array(np.diff(offsets)),
                    *[pa.array((s[offsets[1:]] - s[offsets[:-1]]).view(np.int64)) for s in sums],
                    pa.ListArray.from_arrays(np.arange(len(words) + 1, dtype=np.int32) * BANDS, keys.ravel()),
                ], names=["id", "n_shingles", "sum_1", "sum_2", "bands"])
    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in slices(batch.column(1), lower=True):
                sets, offsets = shingle_sets(words, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, len(words)),
                     pa.ListArray.from_arrays(offsets.astype(np.int32), sets.view(np.int64))], names=["id", "shingles"])
    return run


def _forest(ids: np.ndarray, group: np.ndarray, offsets: np.ndarray, values: np.ndarray,
            turns: Iterable[int], percent: int) -> pa.Table:
    """Links between the texts of ``turns`` and all texts of one block that join
    different components, so their number stays below the number of texts.

    ``group`` names each text's component and is kept up to date, so ``turns``
    may follow it."""
    sizes = np.diff(offsets)
    order = np.argsort(values, kind="stable")
    keys, owner = values[order], np.repeat(np.arange(len(ids)), sizes)[order]
    out: list[tuple[int, int]] = []
    for i in turns:
        own = values[offsets[i]:offsets[i + 1]]
        low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
        spans = high - low
        at = np.repeat(high - np.cumsum(spans), spans) + np.arange(spans.sum())
        common = np.bincount(owner[at], minlength=len(ids))
        for other in np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (group != group[i])):
            if group[other] != group[i]:
                out.append((int(ids[i]), int(ids[other])))
                group[group == group[other]] = group[i]
    return pa.table({"a": pa.array([x[0] for x in out], pa.int64()), "b": pa.array([x[1] for x in out], pa.int64())})


def _links_among_texts(width: int, percent: int):
    """Links among all texts of one block, as a forest.  Texts that are already
    joined to the leader aren't compared with each other."""
    def run(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        leader = int(np.flatnonzero(ids == table.column("leader")[0].as_py())[0])
        found = [shingle_sets(words, width) for chunk in table.column("text").chunks for words in slices(chunk, lower=True)]
        values = np.concatenate([sets for sets, _ in found])
        offsets = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(offsets) for _, offsets in found]))])
        group = np.arange(len(ids))
        apart = (i for i in range(len(ids)) if group[i] != group[leader])
        return _forest(ids, group, offsets, values, chain([leader], apart), percent)
    return run


def _links_in_block(percent: int):
    """Links between the stray and all texts of one block, as a forest."""
    def run(table: pa.Table) -> pa.Table:
        column = table.column("shingles").combine_chunks()
        column = column.chunk(0) if isinstance(column, pa.ChunkedArray) else column
        offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
        stray = table.column("stray").to_numpy(zero_copy_only=False)
        return _forest(table.column("id").to_numpy(), table.column("component_id").to_numpy().copy(),
                       offsets - offsets[0], values[offsets[0]:offsets[-1]], np.flatnonzero(stray), percent)
    return run


def _room(n_shingles: Column) -> Column:
    """What a text takes of a block."""
    return F.ceil(n_shingles / USUAL)


def _links_of_strays(pairs: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` between components among the texts that share a leader.

    In each leader's group, texts outside the group's largest component are
    compared with all others, ``BLOCK`` with ``BLOCK`` at a time."""
    members = pairs.join(components, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    groups = (members.join(sets.select("id", _room(F.size("shingles")).alias("room")), "id")
              .groupBy("leader", "component_id").agg(F.sum("room").alias("room"))
              .groupBy("leader").agg(F.sum("room").alias("n"), F.max(F.struct("room", "component_id")).alias("main"))
              .filter("n > main.room")
              .select("leader", F.col("main.component_id").alias("main"), F.ceil(F.col("n") / BLOCK).alias("parts"),
                      F.ceil((F.col("n") - F.col("main.room")) / BLOCK).alias("stray_parts")))
    numbers = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    members = members.join(groups, "leader").withColumn("stray", F.col("component_id") != F.col("main"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n))
    columns = ["leader", "id", "component_id", "stray", "part", "stray_part"]
    # where one block holds the whole group, its strays needn't come twice
    others = (members.filter("not stray or parts > 1").withColumn("stray", F.lit(False))
              .withColumn("part", own("parts")).withColumn("stray_part", numbers("stray_parts")))
    strays = members.filter("stray").withColumn("stray_part", own("stray_parts")).withColumn("part", numbers("parts"))
    return (others.select(*columns).unionByName(strays.select(*columns)).join(sets, "id")
            .groupBy("leader", "part", "stray_part").applyInArrow(_links_in_block(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles, ignoring the
    case of A to Z, have a Jaccard similarity of at least ``percent`` / 100.

    Returns ``id, n_shingles, component_id, kept``, a row for each row of
    ``docs``: the component is the smallest id reachable over links, and
    ``kept`` marks the document that stands for it.

    1. Each text gets a fast similarity sketch, cut into bands.  Texts with
       equal shingle sets become one text, so copies cost nothing further.
    2. The leader of a band is the text whose bands are the most common, which
       is mostly the one that the others are edits of.  Texts that share a band
       with others form a group with its leader.
    3. Each group goes to one task, which compares its texts on their full sets
       until only those joined to the leader are left.
    4. Groups too large for one task are dealt into blocks, each with the leader
       and ``LEADERS`` drawn texts.  Then all texts outside the group's largest
       component are compared with all others, block by block.

    So no link between texts that share a band is lost, whatever the size of a
    group.  Work grows with a group's size times the number of texts that stay
    outside its largest component.

    Null or empty texts are linked with nothing.  A text of fewer words than
    ``width`` is one shingle.  Rows without an id are kept and name no
    component.  Ids should be unique; rows that repeat one are grouped by their
    own texts.
    """
    hand_over_few_texts(docs)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = checkpointed(docs.mapInArrow(_signatures(width), _SIGNATURE))
    same = ["sum_1", "sum_2", "n_shingles"]
    texts = checkpointed(signed.filter("n_shingles > 0").groupBy(*same).agg(F.min("id").alias("first_id")))

    # dealt by band once, for both the counts and the join with them
    banded = (signed.join(texts.filter("first_id is not null").select(*same, F.col("first_id").alias("id")), [*same, "id"], "left_semi")
              .select("id", F.explode("bands").alias("band")).repartition("band"))
    common = (banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count("id").alias("n"))
              .filter("low < high").select("band", "n"))
    shared = checkpointed(banded.join(common, "band"))
    weights = shared.groupBy("id").agg(F.sum("n").alias("weight"))
    leaders = shared.join(weights, "id").groupBy("band").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader"))
    pairs = checkpointed(shared.join(leaders, "band").select("leader", "id").distinct())

    rooms = texts.groupBy(F.col("first_id").alias("id")).agg(F.sum(_room(F.col("n_shingles"))).alias("room"))
    drawn = F.array("leader", *[F.min_by("id", F.xxhash64("id", F.lit(turn))) for turn in range(LEADERS)])
    groups = checkpointed(pairs.join(rooms, "id").groupBy("leader").agg(F.ceil(F.sum("room") / BLOCK).alias("parts"), drawn.alias("drawn")))
    large = groups.filter("parts > 1")
    in_all = (large.select("leader", "parts", F.explode("drawn").alias("id"))
              .select("leader", "id", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    placed = (pairs.join(groups, "leader").select("leader", "id", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"))
              .unionByName(in_all).distinct())
    links = docs.join(placed, "id").groupBy("leader", "part").applyInArrow(_links_among_texts(width, percent), "a long, b long")
    components = connected_components(links)

    if not large.isEmpty():
        pairs = pairs.join(large, "leader", "left_semi")
        sets = checkpointed(docs.join(pairs.select("id").distinct(), "id", "left_semi").mapInArrow(_sets(width), "id long, shingles array<long>"))
        found = _links_of_strays(pairs, components, sets, percent)
        components = connected_components(components.select(F.col("id").alias("a"), F.col("component_id").alias("b")).unionByName(found))
    joined = (signed.drop("bands").join(texts, same, "left")
              .join(components.select(F.col("id").alias("first_id"), "component_id"), "first_id", "left"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "first_id", "id"))
    return joined.select("id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
