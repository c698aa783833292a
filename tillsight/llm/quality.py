"""Text quality, learnt from trusted good texts and unlabelled ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import sampled
from tillsight.llm.text_features import SHAPE, Linear, Sample, sigmoid, with_score


def estimated_prior(sample: Sample, positive: np.ndarray, common: float = 0.3) -> float:
    """The share of good texts among the unlabelled ones.

    Good texts alone give each feature at least this share of its frequency
    among positives, so no feature's ratio of frequencies can be lower; the
    lowest ratio among features that many good texts have is the estimate.
    """
    good = sample.presence(positive) / max(1, positive.sum())
    mixed = sample.presence(~positive) / max(1, (~positive).sum())
    usual = good >= common
    return float(np.clip((mixed[usual] / good[usual]).min(initial=1.0), 0.01, 0.99))


def train_quality(positives: DataFrame, unlabelled: DataFrame, key: str = "doc_id",
                  text: str = "text", rows: int = 6_000) -> Linear:
    """A linear classifier for good texts.

    Minimises the non-negative unbiased risk: unlabelled texts count as bad,
    less what the estimated share of good ones among them adds; when that
    difference falls below zero, the classifier has begun to memorise, and the
    step goes back up.  Only the words' shapes and their variety are looked
    at, not the words, so that no subject counts as bad.  Fitted on about ``rows`` texts of either table.
    """
    kinds = sampled(positives, key, rows).select(text, F.lit(1).alias("positive")).unionByName(
        sampled(unlabelled, key, rows).select(text, F.lit(0).alias("positive")))
    sample = Sample(kinds, "positive", text)
    positive = sample.targets == 1
    prior = estimated_prior(sample, positive)
    sample.keep((sample.kinds() >= SHAPE) & sample.telling(positive, ~positive, least=2))
    share = np.where(positive, 1 / max(1, positive.sum()), 1 / max(1, (~positive).sum()))

    def slopes(scores: np.ndarray) -> np.ndarray:
        chance = sigmoid(scores)
        loss = np.logaddexp(0, scores)                      # of calling a text bad
        bad = np.sum(share * loss * np.where(positive, -prior, 1))
        as_bad = share * chance * np.where(positive, -prior, 1)
        as_good = prior * share * (chance - 1) * positive
        return as_good + as_bad if bad >= 0 else -as_bad

    return Linear(sample.ids, sample.fit(slopes, steps=200, rate=0.2, decay=1e-5)[:, None])


def score_quality(docs: DataFrame, model: Linear, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``score``: the chance, from 0 to 1, that the
    text is good.  It replaces a column of that name.  Null texts count as empty."""
    return with_score(docs, model, text)
