"""Till lines: from delivered versions to current lines.

The till export delivers a line more than once: exact copies, and later
corrected versions with the same ``purchase_id`` and a later ``loaded_at``.
A *current line* is the version of a purchase with the greatest
``loaded_at``; copies share that pair and are identical, so one survives.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions import utc_month

KEY = "purchase_id"
VERSION = "loaded_at"


def current_lines(purchases: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest version of every purchase.

    Only ``columns`` (default: all) travel through the shuffle on
    ``purchase_id``; the row_number-equals-one filter lets Spark keep just
    the top row per key inside each partition before and after the shuffle.
    """
    wanted = list(columns) if columns is not None else list(purchases.columns)
    cols = [KEY, VERSION] + [c for c in wanted if c not in (KEY, VERSION)]
    newest_first = Window.partitionBy(KEY).orderBy(F.col(VERSION).desc())
    return (purchases.select(*cols)
            .withColumn("_version_rank", F.row_number().over(newest_first))
            .where(F.col("_version_rank") == 1)
            .drop("_version_rank"))


def with_period(lines: DataFrame, ts: str = "sold_at", name: str = "period") -> DataFrame:
    """Add the UTC calendar month of ``ts`` as 'yyyy-MM' (null when ``ts`` is)."""
    return lines.withColumn(name, utc_month(ts))


def versions_with_validity(purchases: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Every distinct delivered version with the time it stopped being current.

    ``valid_until`` is the ``loaded_at`` of the next version of the same
    purchase (null for the current one), so a version counts as current at
    time ``t`` when ``loaded_at <= t < valid_until``.
    """
    cols = [KEY, VERSION] + [c for c in columns if c not in (KEY, VERSION)]
    # Copies share (purchase_id, loaded_at) and are identical; dropping them
    # is an aggregate with a map-side phase, so a purchase delivered many
    # times is collapsed before the shuffle.
    distinct_versions = purchases.select(*cols).dropDuplicates([KEY, VERSION])
    by_key = Window.partitionBy(KEY).orderBy(VERSION)
    return distinct_versions.withColumn("valid_until", F.lead(VERSION).over(by_key))
