"""Analysing any table: pick the measure, category and time columns (or
take them from the caller) and build the sales cells every model uses.

Roles can be guessed from the data with :func:`detect_roles`, or set by
hand with :class:`Roles`, which large tables need (an id column is
numeric, so it would otherwise become the primary measure).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import month_number, utc_month
from tillsight.operators.cells import sales_cells
from tillsight.operators.profile import column_roles, primary_roles


@dataclass(frozen=True)
class Roles:
    """Primary and secondary measure (m1, m2), primary and secondary
    category (c1, c2) and the time column (t); any may be None."""
    m1: str | None = None
    m2: str | None = None
    c1: str | None = None
    c2: str | None = None
    t: str | None = None


def detect_roles(df: DataFrame) -> Roles:
    """Roles by the column rules (one statistics row per column is read)."""
    slots = {r["slot"]: r["column"] for r in primary_roles(column_roles(df)).collect()}
    return Roles(**slots)


def period_key(df: DataFrame, t: str | None) -> F.Column:
    """The period of each row: the UTC month of a date or timestamp, the
    calendar month of an English month label ('01'..'12'), or the text of
    any other time column."""
    if t is None:
        return F.lit(None).cast("string")
    dt = df.schema[t].dataType
    if isinstance(dt, (T.TimestampType, T.TimestampNTZType)):
        return utc_month(F.col(t))
    if isinstance(dt, T.DateType):
        return F.date_format(F.col(t), "yyyy-MM")
    label = month_number(F.col(t))
    return F.when(label.isNotNull(), F.lpad(label.cast("string"), 2, "0")).otherwise(F.col(t).cast("string"))


def analysis_cells(df: DataFrame, roles: Roles, by: Sequence[str] = (),
                   amount_type: str = "decimal(19,6)") -> DataFrame:
    """Sales cells of any table: m1 plays ``total_amount``, m2 ``quantity``
    and c1 ``category``, so every model applies unchanged with ``by`` as the
    segment.  Without ``by`` the whole table is one segment, in a column
    named ``segment``.  Both
    measures are summed exactly as ``amount_type``."""
    if not by:
        df, by = df.withColumn("segment", F.lit("all")), ["segment"]
    m1 = F.col(roles.m1) if roles.m1 else F.lit(None).cast("double")
    m2 = F.col(roles.m2) if roles.m2 else F.lit(None).cast("double")
    c1 = F.col(roles.c1).cast("string") if roles.c1 else F.lit(None).cast("string")
    staged = df.select(*by, m1.alias("total_amount"), m2.alias("quantity"), c1.alias("category"),
                       period_key(df, roles.t).alias("_period"))
    return sales_cells(staged, by, ("category",), period=F.col("_period"),
                       amount_type=amount_type).drop("_period")
