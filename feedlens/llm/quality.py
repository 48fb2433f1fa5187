"""Text quality scores from random-indexing word vectors and a small neural network.

Random indexing gives every word a sparse random index vector and sums the index
vectors of its neighbours over the whole corpus, so that words used alike get
similar vectors without any matrix factorisation. A document is described by
three pools over its words' vectors: their mean, their spread, and the mean step
from one word to the next (runs of one word have no step). A network of two
layers, trained in NumPy on a bounded sample of labelled rows, turns the pools
into a probability, whose temperature is fitted on rows that training left out.

Words are rows of a table of fixed size by their hash, so the vectors cover all
words of a corpus of any size in the same memory.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from feedlens.llm.tables import (MAX_LABELLED_ROWS, add_columns, free_name, id_remainder,
                                 labelled_sample, read_table, share)

TOKEN = re.compile(r"\w+|[^\w\s]")
TABLE_BITS = 15       # rows of the word table, as a power of two
DIMENSIONS = 32
NONZERO = 2           # entries of an index vector that are not zero
WINDOW = 2            # neighbours on either side
SLICE_ROWS = 1024     # rows of the table that are summed as one piece
FLUSH_WORDS = 500_000
POOL_WORDS = 100_000  # words whose vectors are held at once


class WordRows(dict):
    """Word to row of the hashed table, remembering a bounded number of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 300_000:
            self.clear()
        row = self[word] = zlib.crc32(word.encode()) & ((1 << TABLE_BITS) - 1)
        return row

    def of(self, text: str | None) -> np.ndarray:
        words = TOKEN.findall(text) if text else []
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def index_vectors(seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and signs of the entries of every row's index vector; the last row is padding."""
    rng = np.random.default_rng(seed)
    rows = (1 << TABLE_BITS) + 1
    positions = rng.integers(0, DIMENSIONS, (rows, NONZERO))
    signs = rng.choice([-1.0, 1.0], (rows, NONZERO))
    signs[-1] = 0
    return positions, signs


def context_sums(rows: np.ndarray, positions: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Sum of the neighbours' index vectors for every table row."""
    size = len(positions) * DIMENSIONS
    total = np.zeros(size)
    for gap in range(1, WINDOW + 1):
        for word, other in ((rows[:-gap], rows[gap:]), (rows[gap:], rows[:-gap])):
            for k in range(NONZERO):
                total += np.bincount(word * DIMENSIONS + positions[other, k], signs[other, k], size)
    return total.reshape(-1, DIMENSIONS)


def word_vectors(documents: DataFrame, seed: int = 7) -> np.ndarray:
    """Unit vectors of all table rows, from the contexts of all words of all documents.

    The result has a fixed size (4 MB), so it may be collected. Partial tables
    are summed in two steps, in pieces, so that no task holds many of them.
    """
    def partial(batches):
        positions, signs = index_vectors(seed)
        total, words, pending, count = 0, WordRows(), [], 0
        padding = np.full(WINDOW, 1 << TABLE_BITS, np.int32)
        for batch in batches:
            for text in batch["text"]:
                rows = words.of(text)
                pending += [rows, padding]
                count += len(rows)
                if count >= FLUSH_WORDS:
                    total = total + context_sums(np.concatenate(pending), positions, signs)
                    pending, count = [], 0
        if count:
            total = total + context_sums(np.concatenate(pending), positions, signs)
        if np.ndim(total):
            table = total[:-1].astype(np.float32)
            salt = TaskContext.get().partitionId() % 64  # the same if the task runs again
            yield pd.DataFrame([(i, salt, table[i:i + SLICE_ROWS].tobytes())
                                for i in range(0, len(table), SLICE_ROWS)],
                               columns=["first_row", "salt", "sums"])

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(SLICE_ROWS * DIMENSIONS)
        for sums in parts["sums"]:
            total += np.frombuffer(sums, np.float32)
        return pd.DataFrame({"first_row": parts["first_row"][:1], "salt": 0,
                             "sums": [total.astype(np.float32).tobytes()]})

    schema = "first_row int, salt int, sums binary"
    pieces = (documents.select("text").mapInPandas(partial, schema)
              .groupBy("first_row", "salt").applyInPandas(add, schema)
              .groupBy("first_row").applyInPandas(add, schema).collect())
    vectors = np.zeros((1 << TABLE_BITS, DIMENSIONS), np.float32)
    for piece in pieces:
        part = np.frombuffer(piece["sums"], np.float32).reshape(-1, DIMENSIONS)
        vectors[piece["first_row"]:piece["first_row"] + SLICE_ROWS] = part
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    vectors -= vectors.mean(axis=0)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pooled(texts: list, words: WordRows, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean step of each text's word vectors; zeros for a text without words."""
    each = [words.of(t) for t in texts]
    lengths = np.array([len(x) for x in each], np.int64)
    rows = np.concatenate(each) if each else np.zeros(0, np.int32)
    owner = np.repeat(np.arange(len(each)), lengths)
    sums = np.zeros((len(each), 3, DIMENSIONS))
    for a in range(0, len(rows), POOL_WORDS):
        here, own = vectors[rows[a:a + POOL_WORDS]], owner[a:a + POOL_WORDS]
        before = np.vstack([vectors[rows[max(a - 1, 0)]][None], here[:-1]])
        first = np.flatnonzero(np.r_[a == 0 or owner[a - 1] != own[0], own[1:] != own[:-1]])
        step = np.abs(here - before)
        step[first] = 0
        cuts = np.union1d([0], first)
        for k, values in enumerate((here, here * here, step)):
            sums[own[cuts], k] += np.add.reduceat(values, cuts, axis=0)
    sums /= np.maximum(lengths, 1)[:, None, None]
    sums[:, 1] = np.sqrt(np.maximum(sums[:, 1] - sums[:, 0] ** 2, 0))
    return sums.reshape(len(each), -1)


class Network:
    """Two layers (tanh, then one logit) on standardised inputs, with a fitted temperature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 24, epochs: int = 60,
                 seed: int = 7):
        rng = np.random.default_rng(seed)
        self.mean, self.scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.weights = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
        self.temperature = 1.0
        order = rng.permutation(len(x))
        held, used = order[:len(x) // 5], order[len(x) // 5:]
        self._fit((x - self.mean) / self.scale, y, used, epochs, rng)
        if len(held):
            logits = self.logits(x[held])
            grid = np.geomspace(1, 8, 40)
            losses = [np.mean(np.logaddexp(0, np.where(y[held] > 0, -logits, logits) / t))
                      for t in grid]
            self.temperature = float(grid[int(np.argmin(losses))])

    def _fit(self, x, y, used, epochs, rng) -> None:
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(used)
            for a in range(0, len(order), 128):
                rows = order[a:a + 128]
                w1, b1, w2, b2 = self.weights
                h = np.tanh(x[rows] @ w1 + b1)
                error = (1 / (1 + np.exp(-np.clip(h @ w2 + b2, -30, 30))) - y[rows]) / len(rows)
                back = np.outer(error, w2) * (1 - h * h)
                gradients = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0),
                             h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
                step += 1
                for w, g, (m, v) in zip(self.weights, gradients, moments):
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)

    def logits(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((x - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x) / self.temperature, -30, 30)))


def train(documents: DataFrame, sample: DataFrame) -> tuple[np.ndarray, Network | None]:
    """Word vectors of the corpus and the network fitted on the labelled ``sample``.

    Without a labelled row there is no network, and every text scores 0.5.
    """
    vectors = word_vectors(documents)
    shared = share(documents.sparkSession, vectors)

    def features(batches):
        words, table = WordRows(), shared()
        for batch in batches:
            pools = pooled(list(batch["text"]), words, table).astype(np.float32)
            yield pd.DataFrame({"label": batch["label"], "pools": [p.tobytes() for p in pools]})

    rows = sample.select("text", "label").mapInPandas(features, "label int, pools binary").collect()
    if not rows:
        return vectors, None
    rows.sort(key=lambda r: (r["pools"], r["label"]))  # the order in which tasks end has no effect
    x = np.array([np.frombuffer(r["pools"], np.float32) for r in rows], float)
    return vectors, Network(x, np.array([r["label"] for r in rows], float))


def with_quality(df: DataFrame, model: tuple[np.ndarray, Network | None], text: str = "text",
                 output: str = "score") -> DataFrame:
    """``df`` with the probability that each whole text is of good quality.

    Null and empty texts are scored as texts without words. A column named
    ``output`` is replaced; all other columns and repeated rows are kept.
    """
    shared = share(df.sparkSession, model)

    def kernel():
        (vectors, network), words = shared(), WordRows()

        def scores(texts: list) -> list:
            if network is None or not texts:
                return [np.full(len(texts), 0.5)]
            return [network.probability(pooled(texts, words, vectors))]
        return scores

    return add_columns(df, text, [StructField(output, DoubleType())], kernel)


def keep_good_texts(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents whose quality probability reaches ``threshold``, with their columns."""
    name = free_name(documents, "quality_score")
    model = train(documents, labelled_sample(documents, labels, "quality", F.lit(True)))
    scored = with_quality(documents, model, output=name)
    return scored.filter(F.col(name) >= threshold).select(*documents.columns)


def quality_scores(spark: SparkSession, folder: str,
                   max_labelled_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """Quality probability of every document, with a third of the labels held out.

    Returns doc_id, held_out, score and predicted (1 from a score of 0.5).
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, read_table(spark, folder, "labels"), "quality",
                             id_remainder("doc_id", 3) != 1, max_labelled_rows)
    return with_quality(documents, train(documents, sample)).select(
        "doc_id", (id_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
