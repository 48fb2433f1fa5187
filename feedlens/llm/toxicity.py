"""Toxicity scores from the nearest labelled examples, with those examples as evidence.

Texts are compared by the exact cosine of their TF-IDF vectors over all words of a bounded
labelled sample (document frequencies come from the whole corpus). Words that tell toxic from
other examples apart, by a chi-squared test, weigh more. The examples stand in a block-max inverted
index: similar ones share a block, and a block is skipped if the highest weights of its words show that none of
its examples can be among the nearest. The neighbours' labels, weighted by closeness, are calibrated on the examples themselves,
each searched without its own entry.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField

from feedlens.llm.tables import (MAX_LABELLED_ROWS, add_columns, free_name, id_remainder,
                                 labelled_sample, read_table)
from feedlens.sources.stages import materialize

WORD = re.compile(r"\w+")
CHANCE = 8.0           # chi-squared up to which a word has its plain weight; above, it grows in proportion
NEIGHBOURS = 15
COMMON = 512           # words with a dense row in the index
BLOCK = 128            # examples that are skipped or compared together
SLACK = 1e-5           # rounding of sums in single precision
GROUP = 64             # texts in a matrix product
CLOSE = 0.05           # added to a distance before it weighs a vote


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text.lower()) if text else []


def example_words(sample: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """All words of the examples, most common first, with their numbers of other and toxic examples."""
    def presence(batches):
        counts = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, label in zip(batch["text"], batch["label"]):
                counts[int(label)].update(set(split_words(text)))
        words = list(counts[0] | counts[1])
        yield pd.DataFrame({"word": words, "other": [counts[0][w] for w in words],
                            "toxic": [counts[1][w] for w in words]})

    found = (sample.select("text", "label").mapInPandas(presence, "word string, other long, toxic long")
             .groupBy("word").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
             .withColumn("examples", F.col("other") + F.col("toxic"))
             .toArrow().sort_by([("examples", "descending"), ("word", "ascending")]))
    return found["word"].to_pylist(), found["other"].to_numpy().astype(float), found["toxic"].to_numpy().astype(float)


def telling_factors(other: np.ndarray, toxic: np.ndarray, others: int, toxics: int) -> np.ndarray:
    """What multiplies each word's weight: 1, or more if its presence depends on the label beyond chance."""
    rows, having = others + toxics, other + toxic
    surplus = np.maximum(np.abs(toxic * (others - other) - other * (toxics - toxic)) - rows / 2, 0)
    chi = rows * surplus ** 2 / np.maximum(float(others) * toxics * having * (rows - having), 1)
    return np.maximum(chi / CHANCE, 1)


def inverse_frequencies(documents: DataFrame, vocabulary: Broadcast, words: int) -> np.ndarray:
    """Smoothed inverse document frequency of each word over all documents."""
    def count(batches):
        number, found, rows = vocabulary.value.get, Counter(), 0
        for batch in batches:
            rows += len(batch)
            for text in batch["text"]:
                found.update(set(map(number, split_words(text))))
        found[None] = rows
        yield pd.DataFrame({"word": [-1 if w is None else w for w in found], "documents": list(found.values())})

    rows = (documents.select("text").mapInPandas(count, "word int, documents long")
            .groupBy("word").agg(F.sum("documents").alias("documents")).toArrow())
    counts = np.zeros(words + 1)  # the last place, -1, has the number of documents
    counts[rows["word"].to_numpy()] = rows["documents"].to_numpy()
    return np.log((1 + counts[-1]) / (1 + counts[:-1])) + 1


def weigh(text: str | None, vocabulary: dict[str, int], factors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and weights of a text's unit TF-IDF vector with dampened term counts."""
    counts = Counter(map(vocabulary.get, split_words(text)))
    counts.pop(None, None)
    words = np.fromiter(counts, np.int64, len(counts))
    times = np.fromiter(counts.values(), float, len(counts))
    order = np.argsort(words)
    words, weights = words[order], factors[words[order]] * (1 + np.log(times[order]))
    return words, weights / np.linalg.norm(weights) if len(words) else weights


def common_weights(starts: np.ndarray, places: np.ndarray, weights: np.ndarray, examples: int) -> np.ndarray:
    """Weights of the common words (rows) in all examples."""
    words = min(COMMON, len(starts) - 1)
    table, cut = np.zeros((words, examples), np.float32), starts[words]
    table[np.repeat(np.arange(words), np.diff(starts[:words + 1])), places[:cut]] = weights[:cut]
    return table


def neighbourly_order(vectors: np.ndarray, size: int = BLOCK) -> np.ndarray:
    """Columns of ``vectors`` in an order that puts similar ones together: halved along the main axis, again and again."""
    waiting, order = [np.arange(vectors.shape[1])], []
    while waiting:
        part = waiting.pop()
        if len(part) <= size:
            order.append(part)
            continue
        centred = vectors[:, part] - vectors[:, part].mean(axis=1, keepdims=True)
        axis = centred[:, 0] + 1e-3
        for _ in range(4):
            axis = centred @ (axis @ centred)
            axis /= np.linalg.norm(axis) + 1e-12
        ranked = part[np.argsort(axis @ centred, kind="stable")]
        middle = -(-len(ranked) // (2 * size)) * size  # whole blocks on the left
        waiting += [ranked[middle:], ranked[:middle]]
    return np.concatenate(order)


class ExampleIndex:
    """Postings of the examples' vectors by word; word w has those from starts[w] to starts[w + 1].

    Similar examples share a block. For each common word a block knows its highest weight, so the sum of these is more than
    any of its cosines can be, and blocks below the best cosines found so far are skipped. ``order`` is the
    ``neighbourly_order`` of the examples.
    """

    def __init__(self, starts: np.ndarray, places: np.ndarray, weights: np.ndarray, order: np.ndarray):
        examples, common = len(order), common_weights(starts, places, weights, len(order))
        self.blocks = -(-examples // BLOCK)
        self.example = np.full(self.blocks * BLOCK, examples)  # of each place in the blocks; the last may be empty
        self.example[:examples] = order
        self.place = np.empty(examples, np.int64)
        self.place[self.example[:examples]] = np.arange(examples)
        self.common = np.zeros((self.blocks, len(common), BLOCK), np.float32)
        for block, members in enumerate(np.split(self.example[:examples], range(BLOCK, examples, BLOCK))):
            self.common[block, :, :len(members)] = common[:, members]
        self.highest = self.common.max(axis=2).T.copy()
        self.starts, self.places, self.weights = starts, self.place[places], weights

    def rare_sums(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """What the words outside the common ones add to the cosine of each place."""
        first, size = self.starts[words], self.starts[words + 1] - self.starts[words]
        at = np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())
        return np.bincount(self.places[at], np.repeat(weights, size) * self.weights[at], self.blocks * BLOCK)

    def nearest(self, vectors: list[tuple[np.ndarray, np.ndarray]], k: int,
                without: list[slice] | None = None) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each vector the k examples with the highest cosines above 0 (ties: first examples) and the cosines.

        ``without`` names the examples that each vector must not find.
        """
        return [found for a in range(0, len(vectors), GROUP)
                for found in self._nearest(vectors[a:a + GROUP], k, without[a:a + GROUP] if without else None)]

    def _nearest(self, group: list, k: int, without: list[slice] | None) -> list[tuple[np.ndarray, np.ndarray]]:
        cuts = [np.searchsorted(words, self.common.shape[1]) for words, _ in group]
        query = np.zeros((len(group), self.common.shape[1]), np.float32)
        rare = np.empty((len(group), self.blocks, BLOCK))
        for i, ((words, weights), cut) in enumerate(zip(group, cuts)):
            query[i, words[:cut]] = weights[:cut]
            rare[i] = self.rare_sums(words[cut:], weights[cut:]).reshape(self.blocks, BLOCK)
        bounds = query @ self.highest + rare.max(axis=2) + SLACK
        scores = np.zeros(rare.shape)
        first = np.zeros(bounds.shape, bool)
        some = min(-(-2 * k // BLOCK) + 1, self.blocks)
        np.put_along_axis(first, np.argpartition(-bounds, some - 1, axis=1)[:, :some], True, axis=1)
        least = np.zeros(len(group))
        for wanted in (first, None):
            if wanted is None:  # all blocks that may still hold one of the nearest
                wanted = ~first & (bounds >= np.maximum(least, 2 * SLACK)[:, None])
            for block in np.flatnonzero(wanted.any(axis=0)):
                rows = np.flatnonzero(wanted[:, block])
                scores[rows, block] = query[rows] @ self.common[block] + rare[rows, block]
            if wanted is first:
                for i in range(len(group)):
                    if without:
                        scores[i].reshape(-1)[self.place[without[i]]] = 0
                    seen = scores[i, first[i]].ravel()
                    least[i] = np.partition(seen, -k)[-k] - SLACK if len(seen) >= k else 0
        found = []
        for i, ((words, weights), cut) in enumerate(zip(group, cuts)):
            row = scores[i].reshape(-1)
            if without:
                row[self.place[without[i]]] = 0
            near = np.flatnonzero(row > max(least[i], 0))
            if len(near) > k:
                near = near[row[near] >= np.partition(row[near], -k)[-k] - SLACK]
            # the products have single precision; what may be among the nearest is summed again in double
            exact = self.common[near[None, :] // BLOCK, words[:cut, None], near[None, :] % BLOCK].astype(float)
            cosines = np.round(rare[i].reshape(-1)[near] + weights[:cut] @ exact, 9)
            examples = self.example[near]
            best = np.lexsort((examples, -cosines))[:k]
            found.append((examples[best], cosines[best]))
        return found


def vote(labels: np.ndarray, cosines: np.ndarray, base: float) -> float:
    """Share of toxic votes weighted by closeness; missing neighbours vote ``base`` from distance 1."""
    weights = 1 / (1 - np.minimum(cosines, 1) + CLOSE)
    rest = (NEIGHBOURS - len(labels)) / (1 + CLOSE)
    return float((weights @ labels + rest * base) / (weights.sum() + rest))


def log_odds(share_: np.ndarray) -> np.ndarray:
    share_ = np.clip(share_, 1e-3, 1 - 1e-3)
    return np.log(share_ / (1 - share_))


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from vote to probability (Newton's method, damped)."""
    x = np.stack([log_odds(votes), np.ones(len(votes))], axis=1)
    start = np.array([1.0, 0.0])

    def loss(beta: np.ndarray) -> float:
        return np.logaddexp(0, (1 - 2 * labels) * (x @ beta)).sum() + 0.05 * ((beta - start) ** 2).sum()

    beta = start
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        pull = x.T @ (labels - p) - 0.1 * (beta - start)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), pull)
        while loss(beta + step) > loss(beta) and np.abs(step).max() > 1e-9:
            step = step / 2
        beta = beta + step
    return max(float(beta[0]), 1e-3), float(beta[1])


def train(documents: DataFrame, sample: DataFrame) -> dict:
    """The index over the labelled ``sample`` and the calibration of its votes.

    The sample is bounded, and so are its words and vectors, which reach the driver.
    Without examples of both classes every text gets the share of toxic examples (0
    without any).
    """
    context = documents.sparkSession.sparkContext
    sample = materialize(sample.filter(F.col("text").isNotNull())
                         .select(F.col("doc_id").cast("string").alias("doc_id"), "text", "label").repartition(32), "examples")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    others, toxics = sizes.get(0, 0), sizes.get(1, 0)
    model = {"base": toxics / max(others + toxics, 1), "index": None}
    words, other, toxic = example_words(sample) if others and toxics else ([], None, None)
    if not words:
        return model
    vocabulary = context.broadcast({w: i for i, w in enumerate(words)})
    factors = inverse_frequencies(documents, vocabulary, len(words)) * telling_factors(other, toxic, others, toxics)
    weights_of = context.broadcast(factors)

    def vectors(batches):
        for batch in batches:
            found = [weigh(t, vocabulary.value, weights_of.value) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "label": batch["label"],
                                "words": [w.astype("<i4").tobytes() for w, _ in found],
                                "weights": [v.astype("<f4").tobytes() for _, v in found]})

    rows = (sample.mapInPandas(vectors, "doc_id string, label int, words binary, weights binary").toArrow()
            .sort_by([(c, "ascending") for c in ("doc_id", "label", "words")]))
    ids, labels = np.array(rows["doc_id"].to_pylist()), rows["label"].to_numpy().astype(float)
    word = np.frombuffer(b"".join(rows["words"].to_pylist()), "<i4")
    weight = np.frombuffer(b"".join(rows["weights"].to_pylist()), "<f4")
    place = np.repeat(np.arange(len(ids), dtype=np.min_scalar_type(len(ids))), [len(w) // 4 for w in rows["words"].to_pylist()])
    order = np.argsort(word, kind="stable")
    starts = np.r_[0, np.cumsum(np.bincount(word, minlength=len(words)))]
    postings = starts, place[order], weight[order]
    index = context.broadcast((*postings, neighbourly_order(common_weights(*postings, len(ids))), ids, labels))
    model |= {"vocabulary": vocabulary, "factors": weights_of, "index": index}

    def votes(batches):
        *postings, ids, labels = index.value
        search = ExampleIndex(*postings)
        for batch in batches:
            own = [slice(*(np.searchsorted(ids, i, side) for side in ("left", "right"))) for i in batch["doc_id"]]
            found = search.nearest([weigh(t, vocabulary.value, weights_of.value) for t in batch["text"]], NEIGHBOURS, own)
            yield pd.DataFrame({"vote": [vote(labels[i], c, model["base"]) for i, c in found], "label": batch["label"]})

    rows = sample.mapInPandas(votes, "vote double, label int").toArrow().sort_by([("vote", "ascending"), ("label", "ascending")])
    return model | {"curve": calibrate(rows["vote"].to_numpy(), rows["label"].to_numpy().astype(float))}


def with_toxicity(df: DataFrame, model: dict, text: str = "text", output: str = "score",
                  evidence: str = "evidence") -> DataFrame:
    """``df`` with the probability that each whole text is toxic and its nearest examples.

    ``evidence`` holds up to three ids of examples, nearest first. Null and empty
    texts, like all texts without a word of any example, get the share of toxic
    examples. Columns of these names are replaced.
    """
    def kernel():
        if model["index"] is None:
            return lambda texts: [np.full(len(texts), model["base"]), [[] for _ in texts]]
        *postings, ids, labels = model["index"].value
        search, vocabulary, factors = ExampleIndex(*postings), model["vocabulary"].value, model["factors"].value
        slope, offset = model["curve"]

        def scores(texts: list) -> list:
            found = search.nearest([weigh(t, vocabulary, factors) for t in texts], NEIGHBOURS)
            votes = np.array([vote(labels[i], c, model["base"]) for i, c in found])
            out = 1 / (1 + np.exp(-(slope * log_odds(votes) + offset)))
            out[[len(i) == 0 for i, _ in found]] = model["base"]
            return [out, [ids[i[:3]].tolist() for i, _ in found]]
        return scores

    return add_columns(df, text, [StructField(output, DoubleType()),
                                  StructField(evidence, ArrayType(StringType()))], kernel)


def keep_harmless_texts(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity probability stays below ``threshold``, with their columns."""
    score, evidence = free_name(documents, "toxicity_score"), free_name(documents, "toxicity_evidence")
    model = train(documents, labelled_sample(documents, labels, "toxic", F.lit(True)))
    scored = with_toxicity(documents, model, output=score, evidence=evidence)
    return scored.filter(F.col(score) < threshold).select(*documents.columns)


def toxicity_scores(spark: SparkSession, folder: str,
                    max_labelled_rows: int = MAX_LABELLED_ROWS) -> DataFrame:
    """Toxicity probability of every document, with a quarter of the labels held out.

    Returns doc_id, held_out, score, predicted (1 from a score of 0.3) and evidence.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    sample = labelled_sample(documents, read_table(spark, folder, "labels"), "toxic",
                             id_remainder("doc_id", 4) != 2, max_labelled_rows)
    return with_toxicity(documents, train(documents, sample)).select(
        "doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"), "evidence")
