"""Language identification with error-correcting output codes.

Every language gets a codeword, and each bit of the code has its own binary
classifier over hashed byte n-grams (naive Bayes log odds between the languages
whose bit is 1 and those whose bit is 0). A text gets the language whose codeword
loses least against the bits' margins, each bit weighted by how well it does on the
labelled sample; a close second codeword marks the text as ambiguous.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from feedlens.llm.tables import (MAX_LABELLED_ROWS, add_columns, id_remainder, read_table, share)

NOT_LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))
GRAMS = (2, 3, 4)
TABLE_BITS = 15
SLICE_BYTES = 1_000_000  # bytes of a text whose n-grams are held at once
AMBIGUOUS_BELOW = 0.7
UNDETERMINED = "und"


def gram_rows(text: str):
    """Table rows of all byte n-grams of the lower-cased letters, in slices of bounded size."""
    data = np.frombuffer(b" %b " % b" ".join(text.lower().encode().translate(NOT_LETTERS).split()),
                         np.uint8)
    overlap = max(GRAMS) - 1
    for a in range(0, len(data), SLICE_BYTES):
        part = data[max(a - overlap, 0):a + SLICE_BYTES].astype(np.uint32)
        new = a - max(a - overlap, 0)  # bytes that the slice before has covered
        for n in GRAMS:
            size = len(part) - n + 1
            if size > 0:
                key = np.full(size, n, np.uint32)
                for k in range(n):
                    key = key * np.uint32(0x01000193) ^ part[k:k + size]
                key = (key * np.uint32(0x9E3779B1)) >> np.uint32(32 - TABLE_BITS)
                yield key[max(new - n + 1, 0):]


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 for each language.

    Up to five languages get every split into two groups; more get the random code
    with the largest smallest distance of 200 draws.
    """
    if languages <= 5:
        splits = np.arange(1, max(2 ** (languages - 1), 2))
        return np.array([(splits >> k & 1) * 2 - 1 for k in range(languages)])
    rng = np.random.default_rng(seed)
    bits = int(np.ceil(10 * np.log2(languages)))
    draws = (rng.choice([-1, 1], (languages, bits)) for _ in range(200))
    return max(draws, key=lambda c: -(c @ c.T - 2 * bits * np.eye(languages)).max())


def margins(texts: list, weights: np.ndarray) -> np.ndarray:
    """Mean log odds of every bit over each text's n-grams."""
    out = np.zeros((len(texts), weights.shape[1]))
    for i, text in enumerate(texts):
        count = 0
        for rows in gram_rows(text or ""):
            out[i] += weights[rows].sum(axis=0)
            count += len(rows)
        out[i] /= max(count, 1)
    return out


def losses(margin: np.ndarray, code: np.ndarray, bit_weights: np.ndarray,
           scale: float) -> np.ndarray:
    """Weighted logistic loss of every codeword against every row of margins."""
    return np.stack([np.logaddexp(0, -scale * margin * word) @ bit_weights for word in code], axis=1)


def train(documents: DataFrame, learn, max_rows: int = MAX_LABELLED_ROWS) -> dict | None:
    """Fit the bits on at most ``max_rows`` documents with a language, picked in hash order.

    Returns None when there is no such document.
    """
    ids = (documents.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & learn)
           .select("doc_id", "lang").orderBy(F.xxhash64("doc_id"), "doc_id", "lang").limit(max_rows)
           .groupBy("doc_id").agg(F.min("lang").alias("label")))
    sample = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                own = counts.setdefault(label, np.zeros(1 << TABLE_BITS))
                for rows in gram_rows(text or ""):
                    own += np.bincount(rows, minlength=1 << TABLE_BITS)
        if counts:
            yield pd.DataFrame({"label": list(counts), "counts": [c.tobytes() for c in counts.values()]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c) for c in parts["counts"])
        return pd.DataFrame({"label": parts["label"][:1], "counts": [total.tobytes()]})

    schema = "label string, counts binary"
    found = sorted(sample.mapInPandas(count, schema).groupBy("label").applyInPandas(add, schema).collect())
    if not found:
        return None
    counts = np.array([np.frombuffer(r["counts"]) for r in found])
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    code = codewords(len(found))
    weights = np.stack([np.log(shares[bit > 0].mean(axis=0)) - np.log(shares[bit < 0].mean(axis=0))
                        if len(set(bit)) == 2 else np.full(shares.shape[1], float(bit[0]))
                        for bit in code.T], axis=1).astype(np.float32)
    table = share(documents.sparkSession, weights)

    def measure(batches):
        own = table()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"],
                                "margins": [m.tobytes() for m in margins(list(batch["text"]), own)]})

    rows = sample.mapInPandas(measure, "label string, margins binary").collect()
    names = [r["label"] for r in found]
    truth = np.array([names.index(r["label"]) for r in rows])
    margin = np.array([np.frombuffer(r["margins"]) for r in rows])
    errors = (margin * code[truth] <= 0).mean(axis=0)
    bit_weights = np.maximum(np.log((1 - errors + 1e-3) / (errors + 1e-3)), 0) + 1e-3
    bit_weights /= bit_weights.sum()
    # the scale at which the codewords' losses, read as log probabilities, fit the sample best
    def misfit(scale: float) -> float:
        z = -len(bit_weights) * losses(margin, code, bit_weights, scale)
        return float(np.mean(np.logaddexp.reduce(z, axis=1) - z[np.arange(len(z)), truth]))
    return {"names": names, "code": code, "weights": weights, "bit_weights": bit_weights,
            "scale": min(np.geomspace(1, 50, 25), key=misfit)}


def with_language(df: DataFrame, model: dict | None, text: str = "text") -> DataFrame:
    """``df`` with lang_pred, score (0 to 1) and ambiguous for each whole text.

    A text that is null or has no letter gets ``und`` and score 0, as every text does
    when there was nothing to learn from. Columns of these names are replaced.
    """
    shared = share(df.sparkSession, model)

    def kernel():
        own = shared()

        def predict(texts: list) -> list:
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if own and t and any(map(str.isalpha, t))]
            if known:
                loss = losses(margins([texts[i] for i in known], own["weights"]), own["code"],
                              own["bit_weights"], own["scale"])
                chance = np.exp(-len(own["bit_weights"]) * (loss - loss.min(axis=1, keepdims=True)))
                best = loss.argmin(axis=1)
                scores[known] = 1 / chance.sum(axis=1)
                for i, k in zip(known, best):
                    names[i] = own["names"][k]
            return [names, scores, scores < AMBIGUOUS_BELOW]
        return predict

    return add_columns(df, text, [StructField("lang_pred", StringType()),
                                  StructField("score", DoubleType()),
                                  StructField("ambiguous", BooleanType())], kernel)


def document_languages(spark: SparkSession, folder: str,
                       max_labelled_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """Predicted language of every document, with a quarter of the documents held out.

    Returns doc_id, held_out, lang_pred, score and ambiguous.
    """
    documents = read_table(spark, folder, "documents")
    fold = id_remainder("doc_id", 4)
    model = train(documents, fold != 2, max_labelled_rows)
    return with_language(documents.select("doc_id", "text"), model).select(
        "doc_id", (fold == 2).alias("held_out"), "lang_pred", "score", "ambiguous")
