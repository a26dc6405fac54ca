"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes in either direction.  At every
byte their states together give a probability for each language; a document's
probabilities are the mean over all its bytes.  The network is trained with numpy by
backpropagation through time on short windows of a labelled sample.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeatlas.llm.common import read_corpus

HIDDEN = 8
# The labelled sample that reaches the driver: documents per language, and windows of
# so many bytes from anywhere in each.
SAMPLE_PER_LANGUAGE = 400
WINDOWS_PER_DOC = 6
TRAIN_BYTES = 48
# A text is read in windows of this length, so that many advance at once.
READ_BYTES = 256
WINDOWS_AT_ONCE = 4096

UNDETERMINED = "und"


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|), in place: between -1 and 1 like the hyperbolic tangent, but cheap."""
    x /= 1 + np.abs(x)
    return x


class GatedLayer:
    """One direction: the state moves towards a candidate as far as the update gate says."""

    def __init__(self, rng: np.random.Generator, hidden: int):
        scale = hidden ** -0.5
        self.of_byte = rng.normal(0, 0.3, (256, 3 * hidden)).astype("f4")
        self.gates = rng.normal(0, scale, (hidden, 2 * hidden)).astype("f4")
        self.candidate = rng.normal(0, scale, (hidden, hidden)).astype("f4")

    def states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each byte of ``data`` (time, batch); ``keep`` gets what training needs."""
        size = len(self.candidate)
        state = np.zeros((data.shape[1], size), "f4")
        out = np.empty((*data.shape, size), "f4")
        for t, byte in enumerate(data):
            given = self.of_byte[byte]
            gates = _squash(given[:, :2 * size] + state @ self.gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates[:, :size], gates[:, size:]
            new = _squash(given[:, 2 * size:] + (reset * state) @ self.candidate)
            if keep is not None:
                keep.append((state, update, reset, new))
            state = state + update * (new - state)
            out[t] = state
        return out

    def gradients(self, data: np.ndarray, keep: list, by_state: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time, from the loss's slope by every state."""
        of_byte, gates, candidate = map(np.zeros_like, self.parameters())
        later = np.zeros_like(keep[0][0])
        for t in range(len(data) - 1, -1, -1):
            state, update, reset, new = keep[t]
            slope = by_state[t] + later
            by_new = slope * update * (1 - np.abs(new)) ** 2
            by_held = by_new @ self.candidate.T
            by_gates = np.concatenate([
                slope * (new - state) * 0.5 * (1 - np.abs(2 * update - 1)) ** 2,
                by_held * state * 0.5 * (1 - np.abs(2 * reset - 1)) ** 2], 1)
            candidate += (reset * state).T @ by_new
            gates += state.T @ by_gates
            np.add.at(of_byte, data[t], np.concatenate([by_gates, by_new], 1))
            later = slope * (1 - update) + by_held * reset + by_gates @ self.gates.T
        return [of_byte, gates, candidate]

    def parameters(self) -> list[np.ndarray]:
        return [self.of_byte, self.gates, self.candidate]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: GatedLayer
    backward: GatedLayer
    output: np.ndarray

    def label(self, data: np.ndarray) -> np.ndarray:
        """Probabilities of every language at every byte of ``data`` (time, batch)."""
        logits = self.forward.states(data) @ self.output[:HIDDEN]
        logits += self.backward.states(data[::-1])[::-1] @ self.output[HIDDEN:]
        odds = np.exp(logits - logits.max(2, keepdims=True))
        return odds / odds.sum(2, keepdims=True)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and probability of each text; texts without letters are undetermined."""
        known = [bool(t) and any(map(str.isalpha, t)) for t in texts]
        if not self.languages:
            return [(UNDETERMINED, 0.0)] * len(texts)
        totals = np.zeros((len(texts), len(self.languages)))
        waiting, owners, lengths = [], [], []

        def read() -> None:
            # Short windows are read with others of their length, so padding stays small.
            order = np.argsort(lengths, kind="stable")
            for some in np.array_split(order, -(-len(order) // 1024)):
                longest = lengths[some[-1]]
                data = np.zeros((longest, len(some)), "u1")
                for column, i in enumerate(some):
                    data[:lengths[i], column] = waiting[i]
                inside = np.arange(longest)[:, None] < np.array(lengths)[some]
                sums = np.einsum("tbl,tb->bl", self.label(data), inside)
                np.add.at(totals, np.array(owners)[some], sums)
            waiting.clear(), owners.clear(), lengths.clear()

        for number, text in enumerate(texts):
            data = np.frombuffer(text.encode("utf-8", "replace"), "u1") if known[number] else ()
            for start in range(0, len(data), READ_BYTES):
                waiting.append(data[start:start + READ_BYTES])
                owners.append(number)
                lengths.append(len(waiting[-1]))
                if len(waiting) == WINDOWS_AT_ONCE:
                    read()
        if waiting:
            read()
        means = totals / np.maximum(totals.sum(1, keepdims=True), 1e-9)
        return [(self.languages[m.argmax()], min(1.0, float(m.max()))) if k else (UNDETERMINED, 0.0)
                for m, k in zip(means, known)]


def train(windows: list[bytes], languages: list[str], steps: int = 500, batch: int = 128,
          rate: float = 0.01, seed: int = 7) -> LanguageModel:
    """Fit a model to windows of equal length; every byte is an example of its language."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    layers = GatedLayer(rng, HIDDEN), GatedLayer(rng, HIDDEN)
    model = LanguageModel(names, *layers, rng.normal(0, 0.1, (2 * HIDDEN, len(names))).astype("f4"))
    if len(names) < 2:
        return model
    data = np.frombuffer(b"".join(windows), "u1").reshape(len(windows), -1).T
    truth = np.array([names.index(x) for x in languages])
    by_language = [np.flatnonzero(truth == i) for i in range(len(names))]
    parameters = [*layers[0].parameters(), *layers[1].parameters(), model.output]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        some = np.concatenate([rng.choice(group, -(-batch // len(names))) for group in by_language])
        x, ahead, back = data[:, some], [], []
        states = np.concatenate([layers[0].states(x, ahead),
                                 layers[1].states(x[::-1], back)[::-1]], 2)
        logits = states @ model.output
        slope = np.exp(logits - logits.max(2, keepdims=True))
        slope /= slope.sum(2, keepdims=True)
        slope[:, np.arange(len(some)), truth[some]] -= 1
        slope /= slope.shape[0] * slope.shape[1]
        by_state = slope @ model.output.T
        gradients = [*layers[0].gradients(x, ahead, by_state[:, :, :HIDDEN]),
                     *layers[1].gradients(x[::-1], back, by_state[::-1, :, HIDDEN:]),
                     np.einsum("tbh,tbl->hl", states, slope)]
        for p, g, mean, square in zip(parameters, gradients, means, squares):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g ** 2 - square)
            p -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def held_out() -> F.Column:
    """A quarter of all documents, by a hash of their id, never used for training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2


def sample_windows(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> list[tuple[str, bytes]]:
    """Labelled windows from ``per_language`` documents of each language, by a hash of their id."""
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (docs.filter(~held_out() & F.col("lang").isNotNull() & (F.length("text") > 0))
              .select("doc_id", "lang").withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= per_language).select("doc_id"))

    def cut(batches):
        for batch in batches:
            rows = []
            for doc_id, lang, text in zip(*(batch.column(c) for c in ("doc_id", "lang", "text"))):
                data = text.as_py().encode("utf-8", "replace")
                places = random.Random(str(doc_id))
                for _ in range(WINDOWS_PER_DOC):
                    start = places.randint(0, max(0, len(data) - TRAIN_BYTES))
                    rows.append((lang.as_py(), data[start:start + TRAIN_BYTES].ljust(TRAIN_BYTES)))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column) for column in zip(*rows)], ["lang", "window"])

    return sorted(map(tuple, docs.select("doc_id", "lang", "text").filter("lang is not null")
                      .join(F.broadcast(chosen), "doc_id")
                      .mapInArrow(cut, "lang string, window binary").collect()))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its text alone.

    Null and empty texts are ``und``; rows that share an id get a row each.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            found = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x for x, _ in found], pa.string()),
                 pa.array([p for _, p in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a network trained on the labelled ones.

    Texts without letters, and all texts when no document has a language, are ``und``.
    """
    docs = read_corpus(spark, data_dir, "documents")
    sample = sample_windows(docs)
    found = identify_languages(docs, train([bytes(w) for _, w in sample], [lang for lang, _ in sample]))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
