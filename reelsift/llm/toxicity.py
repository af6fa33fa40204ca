"""Toxicity by weak supervision.

Many simple voters each look for one term or one word beginning. They are
proposed from labelled documents. A generative label model then estimates, by
expectation maximisation over all votes, how often each voter fires on toxic
and on clean text and how strongly voters repeat each other, and turns the
votes into posterior labels. A linear classifier learned on those posteriors
scores every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from reelsift.llm.labelled import labelled_features, scored
from reelsift.llm.linear import LinearModel, fit_ftrl
from reelsift.llm.wordarrays import BYTE_CLASS, Block

BITS = 22
#: Most labelled documents that training uses.
TRAINING_ROWS = 12000
#: Most voters.
VOTERS = 256
#: Lengths in bytes of the word beginnings looked at.
BEGINNINGS = (5, 7)


def term_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case words, and the beginnings of longer ones."""
    block = block.lower()
    owner, starts, ends = block.spans(BYTE_CLASS)
    words = block.hashes(starts, ends)
    owners, found = [owner], [words]
    for size in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > size)
        owners.append(owner[longer])
        # Another salt than whole words have, so `over` and `over...` differ.
        found.append(block.hashes(starts[longer], starts[longer] + size) * np.uint64(0x9E3779B97F4A7C15))
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


@dataclass
class LabelModel:
    """What votes say: each voter's log-odds, its weight after its overlap with other voters, and the log-odds of text on which none fires."""

    evidence: np.ndarray
    weight: np.ndarray
    prior: float
    silence: float

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        margin = self.prior + votes @ (self.evidence * self.weight)
        margin[~votes.any(1)] = self.silence
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def propose_voters(features: list[np.ndarray], toxic: np.ndarray, most: int = VOTERS) -> np.ndarray:
    """Buckets found far more often in toxic than in clean documents, strongest first."""
    if not features or not 0 < toxic.sum() < len(toxic):
        return np.zeros(0, np.int64)
    counts = [
        np.bincount(np.concatenate([f for f, t in zip(features, toxic > 0.5, strict=True) if t == side] or [np.zeros(0, int)]), minlength=1 << BITS)
        for side in (True, False)
    ]
    hits, misses = counts
    share = toxic.mean()
    # One-sided evidence that the feature prefers toxic text, in standard deviations, for features that rarely miss.
    expected = (hits + misses) * share
    evidence = (hits - expected) / np.sqrt(expected * (1 - share) + 1e-9)
    fit = np.flatnonzero((hits >= 3) & (hits >= 9 * misses))
    return fit[np.argsort(-evidence[fit], kind="stable")][:most]


def fit_label_model(votes: np.ndarray, start: np.ndarray, rounds: int = 10) -> LabelModel:
    """Expectation maximisation from first guesses of the labels, whose mean is kept as the share of toxic text.

    A voter that doesn't fire says nothing by itself: toxic text comes in
    kinds, each with voters of its own. Voters that fire together beyond what
    the label explains share their weight, so that ten beginnings of one word
    don't count as ten witnesses.
    """
    share = float(np.clip(start.mean(), 0.001, 0.999))
    prior = np.log(share / (1 - share))
    posterior = np.clip(start, 0.02, 0.98)
    votes = votes.astype(np.float64)
    silent = ~votes.any(1)
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        a = (posterior @ votes + 0.05) / (toxic + 1)
        b = ((1 - posterior) @ votes + 0.005) / (clean + 1)
        rest = votes - np.outer(posterior, a) - np.outer(1 - posterior, b)
        spread = np.sqrt((rest * rest).sum(0)) + 1e-9
        overlap = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        overlap[overlap < 0.7] = 0
        np.fill_diagonal(overlap, 1)
        quiet = np.log((posterior @ silent + 0.5) / (toxic + 1)) - np.log(((1 - posterior) @ silent + 0.5) / (clean + 1))
        model = LabelModel(np.log(a / b), 1 / overlap.sum(0), prior, prior + quiet)
        posterior = model.posterior(votes)
    return model


def fit_classifier(features: list[np.ndarray], toxic: np.ndarray) -> LinearModel:
    """A linear classifier of the label model's posteriors.

    Where no term speaks for toxic text, for want of labels of both kinds or of
    terms that set them apart, nothing can be held against a document, and all
    score 0.
    """
    voters = propose_voters(features, toxic)
    if not len(voters):
        return LinearModel.constant(0.0, BITS)
    votes = np.array([np.isin(voters, f) for f in features])
    posterior = fit_label_model(votes, toxic).posterior(votes.astype(float))
    return fit_ftrl(features, posterior, BITS, l1=2.0, epochs=8)


def fit_toxicity(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LinearModel:
    """Learn `labels.toxic` from at most `rows` documents outside the held-out quarter."""
    return fit_classifier(*labelled_features(documents, labels, "toxic", term_features, rows))


def toxicity_scores(documents: DataFrame, model: LinearModel, threshold: float = 0.3) -> DataFrame:
    """Score every document from 0 to 1, higher for more toxic text; `predicted` is 1 from `threshold` on.

    A NULL or empty text gets the score of the model's bias. Repeated rows are
    scored each. Columns other than doc_id and text are not read.
    """
    return scored(documents, term_features, model, threshold)
