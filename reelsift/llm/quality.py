"""Text quality: logistic regression on hashed word n-grams.

Words and runs of punctuation are tokens. Features are tokens and runs of two
or three tokens; a run of one token repeated is the same feature whatever the
token is, so text that stutters is known by its shape. Training follows the
regularised leader; a text's score is a sparse dot product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from reelsift.llm.labelled import labelled_features, scored
from reelsift.llm.linear import LinearModel, fit_ftrl
from reelsift.llm.wordarrays import BYTE_CLASS, Block, ngrams

BITS = 20
#: Most labelled documents that training uses.
TRAINING_ROWS = 8000


def ngram_features(block: Block) -> tuple[np.ndarray, np.ndarray]:
    owner, starts, ends = block.spans(BYTE_CLASS)
    words = block.hashes(starts, ends)
    owners, found = [owner], [words]
    same = words[1:] == words[:-1]
    for n in (2, 3):
        at, grams = ngrams(words, owner, n)
        if len(at):
            repeated = same[at] if n == 2 else same[at] & same[at + 1]
            grams[repeated] = n
        owners.append(owner[at])
        found.append(grams)
    return np.concatenate(owners), (np.concatenate(found) >> np.uint64(64 - BITS)).astype(np.int64)


def fit_quality(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> LinearModel:
    """Learn `labels.quality` from at most `rows` documents outside the held-out quarter.

    Without labels of both kinds nothing tells poor text from good, and every
    document scores 1, so that none is dropped.
    """
    features, targets = labelled_features(documents, labels, "quality", ngram_features, rows)
    if not len(targets) or targets.min() == targets.max():
        return LinearModel.constant(1.0, BITS)
    return fit_ftrl(features, targets, BITS)


def quality_scores(documents: DataFrame, model: LinearModel, threshold: float = 0.7) -> DataFrame:
    """Score every document from 0 to 1, higher for better text; `predicted` is 1 from `threshold` on.

    A NULL or empty text gets the score of the model's bias. Repeated rows are
    scored each. Columns other than doc_id and text are not read.
    """
    return scored(documents, ngram_features, model, threshold)
