"""Bottom-k fingerprints of texts, in Spark's own functions.

A fingerprint holds the ``k`` smallest hashes of a text's word shingles.
Fingerprints of parts merge into that of the whole, and two of them estimate
how much the texts share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

K = 128
ROWS_PER_RANGE = 5_000
MOST_RANGES = 2_000


def with_fingerprint(docs: DataFrame, text: str, name: str, k: int = K, width: int = 5) -> DataFrame:
    """``docs`` with the column ``name``: the ``k`` smallest hashes of distinct
    runs of ``width`` words, in order.  A text with fewer words is one run;
    null texts and those without words have an empty fingerprint."""
    words = F.array_remove(F.split(F.translate(F.coalesce(F.col(text), F.lit("")), "\t\n\x0b\x0c\r", "     "), " "), "")
    hashed = docs.withColumn(name, F.transform(words, lambda word: F.xxhash64(word)))
    own = F.col(name)
    runs = F.transform(F.sequence(F.lit(0), F.size(own) - width), lambda i: F.xxhash64(*[F.get(own, i + step) for step in range(width)]))
    shingles = F.when(F.size(own) >= width, runs).when(F.size(own) > 0, F.array(F.xxhash64(own))).otherwise(F.array().cast("array<bigint>"))
    return hashed.withColumn(name, F.slice(F.sort_array(F.array_distinct(shingles)), 1, k))


def merged(a: Column, b: Column, k: int = K) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """Estimated Jaccard similarity; 1 for two empty fingerprints."""
    both = merged(a, b, k)
    return F.when(F.size(both) == 0, 1.0).otherwise(F.size(F.array_intersect(F.array_intersect(a, b), both)) / F.size(both))


def distinct_shingles(a: Column, k: int = K) -> Column:
    """Estimated number of distinct shingles; exact below ``k``."""
    largest = (F.element_at(a, k).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise((k - 1) / largest)


def containment(a: Column, b: Column, k: int = K) -> Column:
    """Estimated share of a's shingles that b has; 1 if a has none."""
    shared = resemblance(a, b, k) * distinct_shingles(merged(a, b, k), k)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, k)))


def as_text(a: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(a, lambda x: F.lpad(F.hex(x), 16, "0")), ""))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>``: the value in the row with the next
    greater ``key``; the last row is followed by the first.

    Rows are dealt into ranges of the key, and each range also gets the first
    row of the next one, so that no task sees more than its range.  A row for
    each range (``MOST_RANGES`` at most) is broadcast.  Rows without a key
    come first.
    """
    total = docs.count()
    ranges = min(MOST_RANGES, max(1, total // ROWS_PER_RANGE))
    cuts = docs.agg(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10 * ranges)).first()[0] if ranges > 1 else []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts or []))]).cast("array<bigint>")
    dealt = docs.withColumn("range", F.when(F.col(key).isNull(), 0).otherwise(F.size(F.filter(cuts, lambda c: c <= F.col(key)))))
    firsts = dealt.groupBy("range").agg(F.min(F.coalesce(key, F.lit(-(1 << 63)))).alias("first"))
    everywhere = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)  # a row for each range
    ahead = firsts.select("first", F.coalesce(F.lag("range").over(Window.orderBy("range")), F.max("range").over(everywhere)).alias("before"))
    borrowed = (dealt.join(F.broadcast(ahead), F.coalesce(dealt[key], F.lit(-(1 << 63))) == ahead["first"])
                .select(*docs.columns, F.col("before").alias("range"), F.lit(True).alias("borrowed")))
    order = Window.partitionBy("range").orderBy("borrowed", key)
    return (dealt.withColumn("borrowed", F.lit(False)).unionByName(borrowed)
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in columns])
            .filter(~F.col("borrowed")).drop("range", "borrowed"))
