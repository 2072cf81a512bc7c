"""Toxicity from character n-grams scaled by naive Bayes log-count ratios.

The ratio of an n-gram says how much more often toxic texts have it than others.
Those that tell most become features, each scaled by its ratio, of a logistic
regression.  A text counts each of its distinct words once, so a long text is not
toxic by length, and each word has one score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.shared import labelled_sample, with_scores
from delaycast.llm.subwords import FIT_BYTES, count_words, grams
from delaycast.llm.text import text_slices

#: Labelled texts that a model is fitted on, at most about so many.
SAMPLE = 6_000
SIZES, BUCKETS = (3, 4, 5), 1 << 20
#: N-grams that become features, counts added to each, and the penalty on weights.
FEATURES, SMOOTHING, PENALTY = 600, 4.0, 1.0


@dataclass
class ToxicityModel:
    """Weight of each bucket, times its ratio, and the intercept."""

    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(cls, texts: list[pa.Array], labels: list[np.ndarray]) -> ToxicityModel:
        """Learn from runs of texts with labels 0 and 1."""
        label = np.concatenate([*labels, np.zeros(0)])
        if len(np.unique(label)) < 2:
            return cls(np.zeros(BUCKETS), 10.0 if label.any() else -10.0)
        counts = np.zeros((2, BUCKETS))
        for run, marks in zip(texts, labels):
            counted = count_words(run)
            bucket, word = grams(counted.words, SIZES, BUCKETS)
            for k in (0, 1):
                has = np.bincount(counted.word, marks[counted.text] == k, len(counted.words))
                counts[k] += np.bincount(bucket, has[word], BUCKETS)
        expected = counts.sum(0) * (counts.sum(1) / counts.sum())[:, None]
        scaled = np.log((counts + SMOOTHING) / (expected + SMOOTHING))
        ratio = scaled[1] - scaled[0]
        chosen = np.argsort(-np.abs(ratio), kind="stable")[:FEATURES]
        place = np.full(BUCKETS, -1)
        place[chosen] = np.arange(FEATURES)
        rows = []
        for run in texts:  # counted again, as the n-grams of all runs don't fit in memory
            counted = count_words(run)
            bucket, word = grams(counted.words, SIZES, BUCKETS)
            used = place[bucket] >= 0
            rows.append(counted.table(place[bucket[used]], word[used], FEATURES, once=True))
        inputs = np.concatenate(rows) * ratio[chosen]
        inputs = np.hstack([inputs, np.ones((len(inputs), 1))])
        weights, penalty = np.zeros(FEATURES + 1), np.append(np.full(FEATURES, PENALTY), 1e-3)
        for _ in range(25):
            chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
            slope = inputs.T @ (chance - label) + penalty * weights
            bend = (inputs.T * (chance * (1 - chance))) @ inputs + np.diag(penalty)
            step = np.linalg.solve(bend, slope)
            weights -= step * min(1, 5 / np.abs(step).max())
            if np.abs(step).max() < 1e-4:
                break
        out = np.zeros(BUCKETS)
        out[chosen] = weights[:-1] * ratio[chosen]
        return cls(out, float(weights[-1]))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        counted = count_words(texts)
        bucket, word = grams(counted.words, SIZES, BUCKETS)
        score = np.bincount(word, self.weights[bucket], len(counted.words))
        found = counted.add_up(score[:, None], once=True)[:, 0] + self.intercept
        return 1 / (1 + np.exp(-np.clip(found, -30, 30)))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", size: int = SAMPLE
) -> ToxicityModel:
    """Fit on about ``size`` of the labelled rows, chosen by a hash of ``key``.

    Null labels and texts are left out.  If all labels are equal, or there are none,
    every text gets the same score: that label's, or 0.
    """
    known = labels.select(key, label).filter(F.col(label).isNotNull())
    chosen = F.broadcast(labelled_sample(known, key, size))  # at most about ``size`` narrow rows
    sample = docs.select(key, text).filter(F.col(text).isNotNull()).join(chosen, key).select(text, label).toArrow()
    runs = list(text_slices(sample.to_batches(), text, FIT_BYTES))
    return ToxicityModel.fit([x.column(text) for x in runs], [x.column(label).to_numpy(zero_copy_only=False) for x in runs])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None, prefix: str = ""
) -> DataFrame:
    """Each row with ``score``, the probability that its text is toxic, which ``prefix`` may precede.

    ``keep`` names the columns to return beside it (all, if not given).  A null or
    empty text gets the score of a text without any telling word.
    """
    return with_scores(docs, text, lambda texts: [pa.array(model.predict(texts))], {prefix + "score": 0.0}, keep)
