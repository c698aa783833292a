"""A uniform shuffle of all rows into shards of exactly equal size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.session import checkpointed

ROWS_PER_TASK = 10_000


def _drawn(random: np.random.Generator, good: int, bad: int, n: int) -> int:
    """How many of n rows drawn without replacement are good."""
    if good + bad < 10 ** 9:    # what numpy's own generator takes
        return int(random.hypergeometric(good, bad, n)) if n else 0
    # take each row by the toss of a coin that yields slightly over n, then put the surplus back
    chance = min(1.0, (n + 8 * np.sqrt(n) + 20) / (good + bad))
    while True:
        taken, others = int(random.binomial(good, chance)), int(random.binomial(bad, chance))
        if taken + others >= n:
            return taken - _drawn(random, taken, others, taken + others - n)


def communication_matrix(rows: list[int], n_shards: int, seed: int) -> list[list[int]]:
    """How many of each partition's rows go to each shard.

    This is the distribution that a uniform shuffle of all rows has, given
    shard sizes that differ by one at most.
    """
    random = np.random.default_rng(seed)
    total = sum(rows)
    room = [total // n_shards + (shard < total % n_shards) for shard in range(n_shards)]
    matrix = []
    for left in rows:
        line = []
        for shard in range(n_shards):
            behind = sum(room[shard + 1:])
            line.append(_drawn(random, room[shard], behind, left))
            left -= line[-1]
        room = [r - x for r, x in zip(room, line, strict=True)]
        matrix.append(line)
    return matrix


def shuffle_into_shards(table: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """The rows of ``table`` with ``shard`` (from 0) and ``slot`` (their place
    in the shard, from 0 without gaps), which replace columns of those names.

    Every assignment of rows to places is equally likely, and shard sizes
    differ by one row at most, whatever the rows hold: nulls, repeated rows and
    repeated keys are rows like any others.

    1. Each partition puts its rows in random order, without a shuffle.
    2. Exact counts of the rows that each partition sends to each shard are
       drawn from the hypergeometric distribution; only the partitions' sizes
       reach the driver.  A partition sends its first rows to the first shard,
       the next ones to the second, and so on.
    3. Each shard is put in random order again, in ranges of about
       ``ROWS_PER_TASK`` rows, so that no task holds a whole shard.
    """
    spark = table.sparkSession
    row = F.struct(*[table[f"`{c}`"] for c in table.columns]) if table.columns else F.struct(F.lit(0).alias("none"))
    local = (table.select(row.alias("row"), F.rand(seed).alias("first"), F.rand(seed + 1).alias("second"))
             .sortWithinPartitions("first").drop("first")
             .withColumn("number", F.monotonically_increasing_id()))    # partition in the top bits, place below
    local = checkpointed(local.select("row", "second", F.shiftright("number", 33).alias("part"),
                                      F.col("number").bitwiseAND((1 << 33) - 1).alias("place")))
    sizes = local.groupBy("part").count().orderBy("part").collect()
    matrix = communication_matrix([r["count"] for r in sizes], n_shards, seed)
    ends = spark.createDataFrame([(r["part"], [sum(line[:k + 1]) for k in range(n_shards)]) for r, line in zip(sizes, matrix, strict=True)],
                                 "part long, ends array<long>")
    ranges = max(1, -(-sum(r["count"] for r in sizes) // (n_shards * ROWS_PER_TASK)))
    sent = (local.join(F.broadcast(ends), "part")       # a row for each partition
            .select("row", "second", "part", "place",
                    F.size(F.filter("ends", lambda end: end <= F.col("place"))).alias("shard"),
                    F.floor(F.col("second") * ranges).alias("range")))
    before = Window.partitionBy("shard").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (sent.groupBy("shard", "range").count()
             .select("shard", "range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    order = Window.partitionBy("shard", "range").orderBy("second", "part", "place")
    kept = [F.col(f"row.`{c}`") for c in table.columns if c not in ("shard", "slot")]
    return (sent.withColumn("within", F.row_number().over(order) - 1).join(ahead, ["shard", "range"])
            .select(*kept, "shard", (F.col("ahead") + F.col("within")).alias("slot")))
