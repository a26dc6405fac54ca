"""Toxicity by multiple-instance learning.

Only whole documents are labelled, yet one sentence can make a document toxic.  A
sentence's score is logistic in the words it holds and how they begin; the
document's score is the noisy-or of its sentences, the chance that at least one is
toxic.  Sentences without telling words share one small chance per document, so length
alone makes no text toxic.  Training fits sentence weights to document labels through the noisy-or, so
the model can also point at the offending sentences.
"""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeatlas.llm.common import RecentMemo, WorkerObject, read_corpus

# The labelled sample that reaches the driver: documents per label, longest text.
SAMPLE_PER_LABEL = 3000
SAMPLE_CHARS = 20_000
# A feature needs this many toxic sample documents and this ratio of toxic to clean rates.
LEAST_DOCS = 8
LEAST_RATIO = 4.0
PREFIXES = range(4, 9)
# Logit of a sentence without telling words; a sentence adds only what it has beyond that.
PLAIN_SENTENCE = -11.0
PLAIN_STRENGTH = math.log1p(math.exp(PLAIN_SENTENCE))
# What all that is not telling adds to a document, however long: some 60 plain sentences.
BACKGROUND = 0.001

_SENTENCE = re.compile(r"[^.!?\n]+[.!?\n]*|[.!?\n]+")
_WORD = re.compile(r"\w+")


def word_features(word: str) -> set[str]:
    """The word itself and its beginnings (marked by a hyphen)."""
    return {word, *(word[:n] + "-" for n in PREFIXES if len(word) > n)}


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    word_scores: RecentMemo = field(init=False, repr=False)

    def __post_init__(self):
        self.word_scores = RecentMemo(self._word_score)

    def _word_score(self, word: str) -> float:
        return sum(self.weights.get(f, 0.0) for f in word_features(word))

    def score(self, text: str | None) -> tuple[float, list[tuple[int, int]]]:
        """The document's score, and the sentences (as ranges) likelier toxic than not."""
        text = text or ""
        # Sentences without telling words add nothing, so only others are read.
        telling = {w for w in set(_WORD.findall(text.lower())) if self.word_scores[w]}
        if not telling:
            return -math.expm1(-BACKGROUND) if text else 0.0, []
        # 1 - product(1 - sigmoid(z)) = 1 - exp(-sum(log(1 + exp(z))))
        strength, found = BACKGROUND, []
        for sentence in _SENTENCE.finditer(text):
            words = telling.intersection(_WORD.findall(sentence.group().lower()))
            logit = PLAIN_SENTENCE + sum(map(self.word_scores.__getitem__, words))
            strength += max(0.0, math.log1p(math.exp(min(logit, 30.0))) - PLAIN_STRENGTH)
            if logit >= 0:
                found.append(sentence.span())
        return -math.expm1(-strength), found


def train(texts: list[str], toxic: list[int], steps: int = 300, rate: float = 0.1,
          shrink: float = 1e-3) -> ToxicityModel:
    """Fit sentence weights to document labels by gradient descent through the noisy-or."""
    seen = {0: Counter(), 1: Counter()}
    for text, label in zip(texts, toxic):
        seen[label].update(set().union(*map(word_features, set(_WORD.findall(text.lower())))))
    n_toxic, n_clean = max(1, sum(toxic)), max(1, len(toxic) - sum(toxic))
    names = sorted(f for f, n in seen[1].items() if n >= LEAST_DOCS
                   and n / n_toxic >= LEAST_RATIO * (seen[0][f] + 0.5) / n_clean)
    seen.clear()
    index = {f: i for i, f in enumerate(names)}
    columns = RecentMemo(lambda word: [index[f] for f in word_features(word) if f in index])
    docs, rows, cols = array("l"), array("l"), array("l")
    for number, text in enumerate(texts):
        for sentence in _SENTENCE.findall(text):
            for column in {c for w in set(_WORD.findall(sentence.lower())) for c in columns[w]}:
                rows.append(len(docs))
                cols.append(column)
            docs.append(number)
    doc_of, rows, cols = (np.array(x, int) for x in (docs, rows, cols))
    labels = np.array(toxic, float)
    params = np.zeros(len(names))
    mean, square = np.zeros_like(params), np.zeros_like(params)
    balance = np.where(labels == 1, 0.5 / n_toxic, 0.5 / n_clean)
    for step in range(1, steps + 1):
        logits = PLAIN_SENTENCE + np.bincount(rows, params[cols], len(doc_of))
        beyond = np.maximum(np.logaddexp(0, logits) - PLAIN_STRENGTH, 0)
        strength = BACKGROUND + np.bincount(doc_of, beyond, len(labels))
        # Loss: strength for clean documents, -log(1 - exp(-strength)) for toxic ones.
        slope = np.where(labels == 1, -1 / np.expm1(np.clip(strength, 1e-9, 50)), 1.0) * balance
        by_sentence = np.where(logits >= PLAIN_SENTENCE, slope[doc_of] / (1 + np.exp(-logits)), 0)
        gradient = np.bincount(cols, by_sentence[rows], len(names)) + shrink * params
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        params -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel({f: float(w) for f, w in zip(names, params) if w})


def held_out() -> F.Column:
    """A fifth of all documents, by a hash of their id, never used for training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0


def fit_model(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> ToxicityModel:
    """Train on up to ``per_label`` documents of either label, chosen by a hash of their id.

    Texts longer than ``SAMPLE_CHARS`` characters are not sampled.  Without labelled
    documents the model finds nothing toxic.
    """
    known = labels.filter(~held_out()).select("doc_id", "toxic")
    chosen = [known.filter(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id")
              .limit(per_label) for label in (0, 1)]
    rows = (docs.select("doc_id", "text").filter(F.length("text") <= SAMPLE_CHARS)
            .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").orderBy("doc_id", "text")
            .select("text", "toxic").collect())
    return train([r.text for r in rows], [int(r.toxic) for r in rows])


def score_documents(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``score`` and the toxic ``sentences`` as ranges of code points.

    Null and empty texts have no sentences and score 0.
    """
    shared = WorkerObject(docs.sparkSession, ToxicityModel, model.weights)
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches):
        for batch in batches:
            scored = [shared.get().score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array([s for s, _ in scored], pa.float64()),
                pa.array([[{"start": a, "end": b} for a, b in found] for _, found in scored], span)],
                ["doc_id", "score", "sentences"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, score double, sentences array<struct<start:int, end:int>>")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, by a model learnt from the label table."""
    docs = read_corpus(spark, data_dir, "documents")
    scored = score_documents(docs, fit_model(docs, read_corpus(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "sentences")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` without the documents that ``model`` finds toxic."""
    toxic = score_documents(docs, model).filter("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)
