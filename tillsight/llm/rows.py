"""Added columns computed in Python while a table's own columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.session import checkpointed

Compute = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]

BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1_000


def hand_over_few_texts(table: DataFrame) -> None:
    """Lower the session's Arrow batch size, if it is larger, to a number of
    rows whose whole texts fit in memory several times over: Spark and its
    Python worker both hold a batch, and its result, at once."""
    conf = table.sparkSession.conf
    if not 0 < int(conf.get(BATCH_ROWS)) <= TEXTS_PER_BATCH:
        conf.set(BATCH_ROWS, TEXTS_PER_BATCH)


def with_computed(table: DataFrame, inputs: list, added: str, compute: Compute) -> DataFrame:
    """``table`` with the columns of the schema text ``added``.

    ``compute`` gets batches of a first column, to be handed on unread, and
    the ``inputs``; it yields that column and the added ones.  Added columns
    replace columns of the same names.
    """
    hand_over_few_texts(table)
    whole = table.select(F.struct(*[table[f"`{c}`"] for c in table.columns]).alias("row"), *inputs)
    fields = T.StructType.fromDDL(added)
    schema = T.StructType([T.StructField("row", whole.schema["row"].dataType), *fields])
    return (whole.mapInArrow(compute, schema)
            .select(*[F.col(f"row.`{c}`") for c in table.columns if c not in fields.names], *fields.names))


def sampled(table: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows, chosen by a hash of ``key``; all, if there are fewer."""
    total = table.count()
    if total <= most:
        return table
    return table.filter(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(1e6 * most / total))


def with_place(table: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``table`` with its rows' places, from 0, in the given order of all rows.

    Rows are sorted in ranges and stored; a range begins where the sum of those
    before it ends, so no task sees more than its share.
    """
    ranges = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = checkpointed(table.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                          .withColumn(name, F.monotonically_increasing_id()))     # range in the top bits, place below
    part = F.shiftright(name, 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (ranged.groupBy(part.alias("part")).count()
             .select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("ahead")))
    return (ranged.join(F.broadcast(ahead), part == F.col("part"))      # a row for each range
            .withColumn(name, F.col("ahead") + F.col(name).bitwiseAND((1 << 33) - 1)).drop("part", "ahead"))
