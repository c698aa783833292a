"""Report documents: file names, the latest write per name, plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions import document_file_name

TEXT_HEADER = "--- SYSTEM AUTO-GENERATED REPORT ---"
TEXT_FOOTER = "--- END OF REPORT ---"
TRUNCATION_MARK = "...[REPORT TRUNCATED DUE TO URL LENGTH LIMITS]..."
MAX_BODY_CHARS = 1700


def html_text(html: Column) -> Column:
    """Plain text of an HTML body.

    Style blocks go; closing ``tr``, ``h3`` and ``li`` tags become one line
    break and ``h1`` two; other tags become a space; runs of spaces and tabs
    collapse; lines are trimmed and empty ones dropped.  Script text and
    entities stay as they are.
    """
    t = F.regexp_replace(html, r"(?s)<style.*?</style>", "")
    t = F.regexp_replace(t, "</tr>", "\n")
    t = F.regexp_replace(t, "</h1>", "\n\n")
    t = F.regexp_replace(t, "</h3>", "\n")
    t = F.regexp_replace(t, "</li>", "\n")
    t = F.regexp_replace(t, "<[^>]*>", " ")
    t = F.regexp_replace(t, "[ \t]+", " ")
    lines = F.transform(F.split(t, "\n"), lambda s: F.regexp_replace(s, r"^\s+|\s+$", ""))
    return F.array_join(F.filter(lines, lambda s: F.length(s) > 0), "\n")


def mail_body(text: Column, file_name: Column, limit: int = MAX_BODY_CHARS) -> tuple[Column, Column]:
    """The plain-text mail body around ``text`` and whether it was cut."""
    body = F.concat(F.lit(TEXT_HEADER + "\n\n"), text, F.lit("\n\n" + TEXT_FOOTER + "\n"),
                    F.lit("(Rich HTML version safely compiled to: "), file_name, F.lit(")"))
    cut = F.length(body) > limit
    return (F.when(cut, F.concat(F.substring(body, 1, limit), F.lit("\n\n" + TRUNCATION_MARK)))
            .otherwise(body), cut)


def html_to_text(docs: DataFrame) -> DataFrame:
    text = html_text(F.col("body"))
    body, cut = mail_body(F.col("text"), document_file_name(F.col("subject")))
    return (docs.select("doc_id", "subject", text.alias("text"))
            .select("doc_id", "text", body.alias("body_text"), cut.alias("truncated")))


def with_mail_text(docs: DataFrame) -> DataFrame:
    """Stored documents with ``text``, the plain text of their HTML body, and
    ``body_text``, the mail body around it."""
    body, cut = mail_body(F.col("text"), F.col("file_name"))
    return docs.withColumn("text", html_text(F.col("body"))).withColumns({"body_text": body, "truncated": cut})


def latest_documents(docs: DataFrame, order: list[str] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """One row per file name: the write with the greatest ``order`` key
    wins; ``writes`` counts every write of that name."""
    order = order or ["seq"]
    keep = keep or ["subject", "body", "doc_id", "seq"]
    named = docs.withColumn("file_name", document_file_name(F.col("subject")))
    win = F.max_by(F.struct(*keep), F.struct(*order))
    return (named.groupBy("file_name")
            .agg(win.alias("_w"), F.count(F.lit(1)).alias("writes"))
            .select("file_name", *[F.col("_w")[k].alias(k) for k in keep], "writes"))


def json_records(df: DataFrame, key: str) -> DataFrame:
    """Each row as one JSON object (nulls kept as JSON null)."""
    return df.select(key, F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
                     .alias("json"))
