"""Repeating documents so that domains reach target shares of all tokens."""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import with_computed
from tillsight.llm.text_features import Linear, Sample, linear_scores, sigmoid
from tillsight.llm.words import slices
from tillsight.session import checkpointed

GRAIN = 100     # posteriors are told apart to a hundredth


def train_domains(labelled: DataFrame, domain: str, key: str = "doc_id", text: str = "text",
                  rows: int = 8_000, least_rows: int = 100) -> tuple[list[str], Linear]:
    """The values of ``domain`` and a classifier with a class for each.

    It is fitted on about ``rows`` texts, and on about ``least_rows`` of each
    domain, or all that it has; the constants make up for the uneven draw.
    Rows without a domain, or without a word, are ignored; if no other is left,
    there are no domains.
    """
    labelled = labelled.filter(F.col(domain).isNotNull() & F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    sizes = {r["domain"]: r["count"] for r in labelled.groupBy(F.col(domain).alias("domain")).count().collect()}
    domains, total = sorted(sizes), sum(sizes.values())
    if not domains:
        return [], Linear(np.zeros(0, dtype=np.int64), np.zeros((1, 0)))
    drawn = F.lit(min(1.0, rows / total))
    small = {name: min(1.0, least_rows / n) for name, n in sizes.items() if least_rows / n > rows / total}
    if small:
        shares = F.create_map(*[F.lit(x) for pair in small.items() for x in pair])
        drawn = F.coalesce(F.try_element_at(shares, F.col(domain)), drawn)
    luck = F.pmod(F.xxhash64(F.lit("sample"), F.col(key), F.col(text)), F.lit(1_000_000))
    sample = Sample(labelled.filter(luck < drawn * 1_000_000), domain, text)
    told = np.zeros(len(sample.ids), dtype=bool)
    for name in domains:
        told |= sample.telling(sample.targets == name, sample.targets != name, least=6)
    sample.keep(told)
    columns = [sample.fit(lambda scores, own=(sample.targets == name): sigmoid(scores) - own, steps=60, rate=0.1, decay=0.1) for name in domains]
    weights = np.stack(columns, axis=1)
    for k, name in enumerate(domains):
        own = np.count_nonzero(sample.targets == name)
        if 0 < own < len(sample):
            weights[-1, k] += np.log(sizes[name] / (total - sizes[name]) * (len(sample) - own) / own)
    return domains, Linear(sample.ids, weights)


def _posteriors(shipped, expected: bool = False):
    """Words and membership of each text; with ``expected``, also the words
    that each domain can expect of it, by chances that aren't rounded."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = linear_scores(shipped.value)
        for batch in batches:
            for words in slices(batch.column(1), lower=True):
                chance = sigmoid(scores(words)) + 1e-9
                chance /= chance.sum(axis=1, keepdims=True)
                n, k = chance.shape
                offsets = np.arange(n + 1, dtype=np.int32) * k
                columns = {"row": batch.column(0).slice(words.first, n), "n_tokens": pa.array(words.counts()),
                           "membership": pa.ListArray.from_arrays(offsets, np.rint(GRAIN * chance).astype(np.int32).ravel())}
                if expected:
                    columns["expected"] = pa.ListArray.from_arrays(offsets, (chance * words.counts()[:, None]).ravel())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))
    return run


def _moved(membership: str, steps: list[list[float]], least: float):
    """The rate of a membership after all steps, each kept at ``least`` or more."""
    rate = F.lit(float(max(1.0, least)))
    for step in steps:
        move = sum((F.col(membership)[k] * F.lit(x / GRAIN) for k, x in enumerate(step)), F.lit(0.0))
        rate = F.greatest(F.lit(float(least)), rate - move)
    return rate


def fit_rates(groups: DataFrame, targets: list[float], least: float = 0.0, steps: int = 25,
              close: float = 1e-3) -> list[list[float]]:
    """Steps of projected gradient descent towards the targets.

    groups: the tokens ``expected`` for each domain, by ``membership``.  Minimises the squared differences
    between the expected tokens of each domain and its target, in units of the
    domain's own size, over document rates of ``least`` or more.  Documents of
    equal membership move alike, so each step is one sum over that table.
    """
    taken: list[list[float]] = []
    size: np.ndarray | None = None
    while len(taken) < steps:
        rated = groups.withColumn("rate", _moved("membership", taken, least))
        row = rated.agg(*[F.sum(F.col("rate") * F.col("expected")[k]) for k in range(len(targets))]).first()
        sums = np.array([x or 0.0 for x in row])
        if size is None:
            present = sums / max(1.0, least)
            size, total = np.maximum(present, 1.0), present.sum()
            if least > 0:   # the smallest total at which no domain has to shrink
                total = max((s * least / t for s, t in zip(present, targets, strict=True) if t > 0 and s >= 1), default=total)
            goal = total * np.array(targets)
        gap = (sums - goal) / size
        if np.abs(sums - goal).max() <= close * max(total, 1.0):
            break
        taken.append(gap.tolist())
    else:
        warnings.warn(f"after {steps} steps, a domain is still {np.abs(gap).max():.1%} of its size off its target", stacklevel=2)
    return taken


def mix_domains(docs: DataFrame, labelled: DataFrame, domain: str, targets: dict[str, float] | None = None, evenness: float = 0.3,
                least: float = 0.0, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``n_tokens`` (words), ``membership`` (the
    chances of the domains, in alphabetical order, in hundredths), ``rate`` and
    ``copies``, which replace columns of those names.

    A classifier fitted on ``labelled`` (columns ``key``, ``text`` and
    ``domain``) tells how far each document belongs to each domain.  Rates are
    fitted so that the domains' expected tokens reach ``targets``, shares that
    sum to 1; by default their present shares to the power 1 - ``evenness``,
    rescaled, and none for domains that expect less than one token.  ``copies`` is the rate rounded up or down by a hash of the key.

    least: smallest rate of any document; with 1, none is lost, and small
    domains are repeated instead.  Null and empty texts weigh nothing.  Without
    any labelled text, every rate is 1, or ``least`` if that is more.
    """
    domains, model = train_domains(labelled, domain, key, text)
    if targets and set(targets) - set(domains):
        raise ValueError(f"no labelled text with a word has the domains {sorted(set(targets) - set(domains))}")
    shipped = docs.sparkSession.sparkContext.broadcast(tuple(model))
    members = with_computed(docs, [F.col(text).alias("text")], "n_tokens long, membership array<int>", _posteriors(shipped))
    luck = F.pmod(F.xxhash64(F.lit("copies"), F.col(key)), F.lit(1_000_000)) / 1e6
    copies = F.floor(F.col("rate") + luck).cast("int")
    if not domains:
        return members.withColumn("rate", _moved("membership", [], least)).withColumn("copies", copies)
    each = range(len(domains))
    groups = checkpointed(
        docs.select(F.lit(0).alias("row"), F.col(text).alias("text"))
        .mapInArrow(_posteriors(shipped, expected=True), "row int, n_tokens long, membership array<int>, expected array<double>")
        .groupBy("membership").agg(F.array(*[F.sum(F.col("expected")[k]) for k in each]).alias("expected")))
    if targets is None:
        row = groups.agg(*[F.sum(F.col("expected")[k]) for k in each]).first()
        present = np.array([x or 0.0 for x in row])
        shares = np.where(present >= 1, present ** (1 - evenness), 0.0)
        targets = dict(zip(domains, shares / max(shares.sum(), 1e-9), strict=True))
    steps = fit_rates(groups, [targets.get(x, 0.0) for x in domains], least)
    rate = _moved("membership", steps, least)
    return members.withColumn("rate", rate).withColumn("copies", copies)
