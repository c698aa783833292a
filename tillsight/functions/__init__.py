"""Column expressions shared by the jobs.

Everything here returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money is stored as doubles holding whole cents.  Sums go through this
# decimal type so that they are exact and do not depend on partitioning.
MONEY = "decimal(20,2)"
MONEY_SQ = "decimal(38,4)"
COUNT_DEC = "decimal(38,0)"

MICROS_PER_DAY = 86_400_000_000

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug",
                       "sep", "oct", "nov", "dec"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """A money double as an exact decimal (null stays null)."""
    return col(c).try_cast(MONEY)


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    days = F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts: str | Column) -> Column:
    """UTC calendar month of a timestamp as 'yyyy-MM'."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def next_month_key(period: str | Column) -> Column:
    """The 'yyyy-MM' key of the month after ``period``."""
    first = F.to_date(F.concat(col(period), F.lit("-01")), "yyyy-MM-dd")
    return F.date_format(F.add_months(first, 1), "yyyy-MM")


def pct_of(part: str | Column, whole: str | Column) -> Column:
    """``part / whole * 100`` when ``whole > 0``, otherwise 0."""
    part, whole = col(part), col(whole)
    return F.when(whole > 0, F.try_divide(part, whole) * F.lit(100.0)).otherwise(F.lit(0.0))


def change_pct(cur: str | Column, prev: str | Column) -> Column:
    """``(cur - prev) / prev * 100`` when ``prev > 0``, otherwise 0."""
    cur, prev = col(cur), col(prev)
    return F.when(prev > 0, F.try_divide(cur - prev, prev) * F.lit(100.0)).otherwise(F.lit(0.0))


def sample_std_from_moments(n: str | Column, s: str | Column, sq: str | Column) -> Column:
    """Sample standard deviation from a count, exact sum and exact sum of squares.

    Computed as ``sqrt((n * sq - s^2) / (n * (n - 1)))`` in decimals, so the
    variance is exact before the final square root.  0 when ``n < 2``.
    """
    n, s, sq = col(n), col(s), col(sq)
    nd = n.cast(COUNT_DEC)
    num = nd * sq.cast("decimal(38,4)") - s * s
    var = F.try_divide(num.cast("double"), (nd * (nd - F.lit(1))).cast("double"))
    return F.when(n < 2, F.lit(0.0)).otherwise(F.sqrt(F.greatest(var, F.lit(0.0))))


def std_of_fine_moments(n: str | Column, s: str | Column, sq: str | Column) -> Column:
    """As :func:`sample_std_from_moments`, for sums with too many decimals to
    be multiplied exactly: in doubles, where what is left of equal values by
    rounding counts as no deviation."""
    n, s, sq = (col(c).cast("double") for c in (n, s, sq))
    around = n * sq - s * s
    return F.when((n >= 2) & (around > 1e-14 * n * sq), F.sqrt(F.try_divide(around, n * (n - 1)))).otherwise(F.lit(0.0))


def month_number(label: str | Column) -> Column:
    """Calendar month 1-12 named by an English month label, else null.

    The label is trimmed of white space and lower-cased; full names and
    three-letter abbreviations both count, so 'May' is never ambiguous.
    """
    key = F.lower(F.regexp_replace(col(label), r"^\s+|\s+$", ""))
    names = F.array(*[F.lit(m) for m in MONTH_NAMES])
    abbrevs = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    by_name = F.array_position(names, key)
    by_abbrev = F.array_position(abbrevs, key)
    pos = F.when(by_name > 0, by_name).when(by_abbrev > 0, by_abbrev)
    return pos.cast("int")


def month_abbreviation(month_no: str | Column) -> Column:
    """'Jan' .. 'Dec' for a month number."""
    abbrevs = F.array(*[F.lit(m.capitalize()) for m in MONTH_ABBREVIATIONS])
    return F.element_at(abbrevs, col(month_no))


def fixed(x: str | Column, decimals: int = 1, plus: bool = False) -> Column:
    """``x`` printed with ``decimals`` decimals, rounded the way C's printf
    rounds: the exact binary value of the double, ties to even.

    Java's formatter rounds the shortest decimal form half up instead, so
    1681.25 would print as 1681.3 rather than 1681.2.  The exact value of
    ``x * 10^decimals`` is recovered as ``p + err`` with Veltkamp's split
    (the product by a small integer is then exact in two parts), which
    decides ties and near-ties exactly.  ``plus`` adds a leading '+' to
    values that are not negative."""
    x = col(x)
    scale = float(10 ** decimals)
    p = x * F.lit(scale)
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    f = F.floor(p)
    s = (p - f) - F.lit(0.5)
    up = (F.when(s > 0, True).when(s < 0, False)
          .when(err > 0, True).when(err < 0, False)
          .otherwise(F.pmod(f, F.lit(2)) == 1))
    n = F.when(up, f + 1).otherwise(f).cast("long")
    mag = F.abs(n)
    unit = F.lit(10 ** decimals)
    body = F.concat((mag / unit).cast("long").cast("string"), F.lit("."),
                    F.lpad(F.pmod(mag, unit).cast("string"), decimals, "0"))
    # A value that rounds to zero keeps its sign ('-0.0'), negative zero too.
    negative = (n < 0) | ((n == 0) & x.cast("string").startswith("-"))
    sign = F.when(negative, F.lit("-")).otherwise(F.lit("+" if plus else ""))
    return F.when(x.isNotNull(), F.concat(sign, body))


def fixed1(x: str | Column) -> Column:
    """A number printed with one decimal (see :func:`fixed`)."""
    return fixed(x, 1)


def subject_slug(subject: str | Column) -> Column:
    """File-name slug of a subject: keep ASCII letters, digits, '_', '-' and
    space, trim spaces, then turn each space into '_'."""
    kept = F.regexp_replace(col(subject), r"[^A-Za-z0-9_\- ]", "")
    return F.regexp_replace(F.trim(kept), " ", "_")


def document_file_name(subject: str | Column) -> Column:
    return F.concat(F.lit("email_"), subject_slug(subject), F.lit(".html"))


# Bytes the query encoder keeps as they are, besides ASCII letters and
# digits.
_URL_SAFE_MARKS = "_.-~/"


def percent_encode(text: str | Column) -> Column:
    """Percent-encode UTF-8 text: letters, digits and ``_ . - ~ /`` stay,
    every other byte becomes ``%XX`` with upper-case hex digits."""
    hexed = F.hex(F.encode(col(text), "UTF-8"))
    n_bytes = (F.length(hexed) / 2).cast("int")
    return F.array_join(
        F.transform(F.sequence(F.lit(0), n_bytes - 1), lambda i: _encode_byte(hexed, i)),
        "",
    )


def _encode_byte(hexed: Column, i: Column) -> Column:
    pair = F.substr(hexed, i * 2 + 1, F.lit(2))
    code = F.conv(pair, 16, 10).cast("int")
    marks = F.array(*[F.lit(ord(c)) for c in _URL_SAFE_MARKS])
    safe = (((code >= 48) & (code <= 57)) | ((code >= 65) & (code <= 90))
            | ((code >= 97) & (code <= 122)) | F.array_contains(marks, code))
    return F.when(safe, F.chr(code)).otherwise(F.concat(F.lit("%"), pair))
