"""Reference SQL for the jobs, written for DuckDB over the same
tables (registered as views under their table names).

Each file states in plain SQL what the Spark job of the same name returns;
the test suite runs both and compares them.  Money sums go through
DECIMAL(20,2) like the jobs do, so totals agree exactly.
"""

from __future__ import annotations

import re
from importlib import resources

CURRENT_LINES = """
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY loaded_at DESC) AS rn
    FROM purchases) WHERE rn = 1
)"""


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    """The SQL of ``name``; ``-- include other --`` stands for the whole
    query ``other`` as a subquery."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    text = text.replace("-- current lines --", CURRENT_LINES)
    return re.sub(r"-- include (\w+) --", lambda m: "(" + load(m.group(1)) + ")", text)
