"""Language identification from averaged subword embeddings.

A text is the mean of the embeddings of its words' hashed n-grams, and a linear
softmax turns it into a probability for each language.  Both are learned together by
stochastic gradient descent.  On texts set aside from training, a temperature makes
the probabilities honest, and a limit is set below which a text is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.shared import labelled_sample, with_scores
from delaycast.llm.subwords import FIT_BYTES, count_words, grams
from delaycast.llm.text import text_slices

#: Language of a text without letters.
UNDETERMINED = "und"
#: Labelled texts that a model is fitted on, at most about so many.
SAMPLE = 3_000
SIZES, BUCKETS, DIMENSIONS = (1, 2, 3), 1 << 12, 16
EPOCHS, BATCH, RATE = 12, 32, 40.0


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(1, keepdims=True))
    return scores / scores.sum(1, keepdims=True)


def _shares(texts: pa.Array) -> np.ndarray:
    """Share of each bucket among the n-grams of each text."""
    counted = count_words(texts)
    found = counted.table(*grams(counted.words, SIZES, BUCKETS), BUCKETS)
    return found / np.maximum(found.sum(1, keepdims=True), 1)


@dataclass
class LanguageModel:
    """Logits of each bucket and language (embeddings times softmax weights), and the calibration."""

    languages: list[str]
    logits: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    @classmethod
    def fit(cls, texts: list[pa.Array], languages: list[str], seed: int = 11) -> LanguageModel:
        """Learn from runs of texts and the language of each text; a fifth of them calibrates."""
        names = sorted(set(languages))
        label = np.searchsorted(names, languages)
        inputs = np.concatenate([_shares(x) for x in texts])
        random = np.random.default_rng(seed)
        rows = random.permutation(len(label))
        held, rows = np.split(rows, [len(rows) // 5])
        embedding = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
        weights = random.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
        bias = np.zeros(len(names), np.float32)
        wanted = np.eye(len(names), dtype=np.float32)[label]
        for epoch in range(EPOCHS):
            rate = RATE * (1 - epoch / EPOCHS)
            for batch in np.array_split(random.permutation(rows), max(1, len(rows) // BATCH)):
                mean = inputs[batch] @ embedding
                error = (_softmax(mean @ weights + bias) - wanted[batch]) / max(len(batch), 1)
                step = inputs[batch].T @ (error @ weights.T)
                weights -= 0.02 * rate * mean.T @ error
                bias -= 0.02 * rate * error.sum(0)
                embedding -= rate * step
        model = cls(names, embedding @ weights, bias)
        if len(held):
            model._calibrate(inputs[held] @ model.logits + bias, label[held])
        return model

    def _calibrate(self, scores: np.ndarray, label: np.ndarray) -> None:
        """Pick the temperature of the least log loss, and a limit that hardly any right answer falls below."""
        row = np.arange(len(label))
        loss = {t: -np.log(_softmax(scores / t)[row, label] + 1e-9).mean() for t in np.geomspace(0.02, 5, 45)}
        self.temperature = float(min(loss, key=loss.get))
        sure = _softmax(scores / self.temperature)
        right = sure.argmax(1) == label
        if right.any():
            self.least = float(min(0.4, 0.9 * sure[right].max(1).min()))

    def predict(self, texts: pa.Array) -> np.ndarray:
        """Calibrated probability of each language for each text."""
        counted = count_words(texts)
        bucket, word = grams(counted.words, SIZES, BUCKETS)
        sums = [np.bincount(word, self.logits[bucket, k], len(counted.words)) for k in range(len(self.languages))]
        found = counted.add_up(np.stack([*sums, np.bincount(word, minlength=len(counted.words))], 1))
        return _softmax((found[:, :-1] / np.maximum(found[:, -1:], 1) + self.bias) / self.temperature)


def fit_language_model(
    docs: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", size: int = SAMPLE
) -> LanguageModel:
    """Fit on about ``size`` of the rows that have a text and a language, chosen by a hash of ``key``.

    Without such rows the model knows no language, and every text gets ``und``.
    """
    known = docs.filter(F.col(text).isNotNull() & F.col(language).isNotNull())
    sample = labelled_sample(known, key, size).select(text, language).toArrow()
    if not sample.num_rows:
        return LanguageModel([UNDETERMINED], np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32))
    runs = [part.column(text) for part in text_slices(sample.to_batches(), text, FIT_BYTES)]
    return LanguageModel.fit(runs, sample[language].to_pylist())


def identify_language(
    docs: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None, prefix: str = ""
) -> DataFrame:
    """Each row with ``lang_pred``, ``score`` (its probability) and ``accepted``, which ``prefix`` may precede.

    ``keep`` names the columns to return beside them (all, if not given).  A text that
    is null or has no letter is ``und`` with score 0 and not accepted.
    """

    def identify(texts: pa.Array) -> list[pa.Array]:
        letters = np.array(pc.match_substring_regex(pc.fill_null(texts, ""), r"\pL"), bool)
        chance = model.predict(texts)
        score = np.where(letters, chance.max(1), 0.0)
        found = np.where(letters, np.array(model.languages, object)[chance.argmax(1)], UNDETERMINED)
        return [pa.array(found, pa.string()), pa.array(score), pa.array(letters & (score >= model.least))]

    return with_scores(docs, text, identify, {prefix + "lang_pred": "", prefix + "score": 0.0, prefix + "accepted": True}, keep)
