"""Toxic texts, found by many weak voters and a classifier taught by them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillsight.llm.rows import sampled
from tillsight.llm.text_features import Linear, Sample, sigmoid, with_score

VOTERS = 12


def lexicon_votes(sample: Sample, toxic: np.ndarray) -> np.ndarray:
    """A column of votes (0 or 1) for each voter.

    The lexicon is what labelled toxic texts have and others hardly ever have:
    words, word beginnings and word shapes.  Its entries are dealt out to the
    voters by rank, and a voter speaks up if a text has any of its entries.
    """
    hits, misses = sample.presence(toxic), sample.presence(~toxic)
    by_chance = toxic.mean() ** hits * len(sample.ids)      # that all texts of a feature are toxic
    chosen = np.flatnonzero((hits > 9 * misses) & (by_chance < 0.1))
    chosen = chosen[np.argsort(-hits[chosen], kind="stable")]
    voter = np.full(len(sample.ids), -1)
    voter[chosen] = np.arange(len(chosen)) % VOTERS
    votes = np.zeros((len(sample), VOTERS))
    speaks = voter[sample.feature] >= 0
    votes[sample.text[speaks], voter[sample.feature[speaks]]] = 1
    return votes


def label_model(votes: np.ndarray, turns: int = 20) -> np.ndarray:
    """The chance that each text is toxic, given only the votes.

    Expectation maximisation over a hidden class fits how often each voter
    speaks up in toxic and in other texts, which is its accuracy, and how its
    errors go with those of other voters.  A voter's word is divided by the
    sum of its correlations, so that echoes don't count as more evidence.
    """
    chance = np.clip((votes.sum(axis=1) >= 2).astype(float), 0.01, 0.99)
    for _ in range(turns):
        toxic = (chance @ votes + 0.1) / (chance.sum() + 0.2)
        other = ((1 - chance) @ votes + 0.1) / ((1 - chance).sum() + 0.2)
        errors = votes - np.outer(chance, toxic) - np.outer(1 - chance, other)
        together = errors.T @ errors / len(votes)
        deviation = np.sqrt(np.diag(together)) + 1e-9
        echoes = np.maximum(np.maximum(together / np.outer(deviation, deviation), 0).sum(axis=1), 1)
        spoken, silent = np.log(toxic / other) / echoes, np.log((1 - toxic) / (1 - other)) / echoes
        share = np.clip(chance.mean(), 1e-4, 1 - 1e-4)
        chance = sigmoid(votes @ (spoken - silent) + silent.sum() + np.log(share / (1 - share)))
    return chance


def train_toxicity(labelled: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   rows: int = 12_000) -> Linear:
    """A linear classifier, fitted on about ``rows`` labelled texts.

    The labels only choose the voters' lexicon; the classifier learns from the
    labels that the label model infers from the votes.  Without labelled rows,
    no text will count as more toxic than another.
    """
    sample = Sample(sampled(labelled.filter(F.col(toxic).isNotNull()), key, rows), toxic, text)
    toxic_texts = sample.targets == 1
    inferred = label_model(lexicon_votes(sample, toxic_texts)) if len(sample) else np.zeros(0)
    sample.keep(sample.telling(inferred > 0.5, inferred <= 0.5))
    return Linear(sample.ids, sample.fit(lambda scores: sigmoid(scores) - inferred, rate=0.1, decay=0.1)[:, None])


def score_toxicity(docs: DataFrame, model: Linear, text: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``score``: the chance, from 0 to 1, that the
    text is toxic.  It replaces a column of that name.  Null texts count as empty."""
    return with_score(docs, model, text)
