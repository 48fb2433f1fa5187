"""Log-probabilities of texts under a smoothed n-gram model of the whole corpus.

The model is a weighted backoff automaton. Its states are the runs of up to ``ORDER - 1`` words that
occur in the training texts, and an empty state. A state has an arc for every word that followed it
in training, weighted with that word's smoothed log-probability, and a failure arc to the state without
the oldest word, weighted with what the state leaves to words that never followed it. The empty state has
an arc for every word. A text is read from left to right: each word is looked for at the present state, then
along its failure arcs, and the weights passed add up.

The automaton grows with the corpus, so no task holds it. Texts are grouped into blocks that fit
into memory. Each block asks for the corpus counts of the n-grams it holds, by sending its own
counts to the tasks that own those n-grams; these add up what all blocks sent and answer each block,
which then builds and runs its part of the automaton. A message holds at least one n-gram, so there are
never more messages than n-grams in the texts, however many blocks there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.tables import id_remainder, read_table, with_place
from feedlens.sources.stages import materialize

BLOCK_BYTES = 8_000_000    # text in a block, on average
PRIOR = 0.1                # added to every word's count
ORDER = 3                  # words in the longest n-gram
OWN_WEIGHT = 0.4           # share of a frequent state's probability that its own arcs carry
RARE_STATE = 2.0           # a state needs this many visits for half of that share
SPARE_BITS = 20            # hashes of n-grams have so many bits more than it takes to number the corpus' bytes
END = b" end"              # no word holds a space
MIX = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        number = self[word] = xxhash.xxh64_intdigest(word)
        return number


def positions(lengths: np.ndarray) -> np.ndarray:
    """Each token's position in its text."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def block_ngrams(texts: list, order: int, bits: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of the n-grams that end at each token, for every length up to ``order``, and each text's token count.

    Tokens are runs of anything but ASCII white space, with A-Z lower-cased, and an end. An end
    also stands before the first word. Null texts are empty. Words have hashes of 64 bits, longer n-grams of ``bits``.
    N-grams that would begin before that end are 0.
    """
    hashes = WordHashes()
    each = [np.fromiter(map(hashes.__getitem__, (*(t or "").encode().lower().split(), END)), np.uint64) for t in texts]
    words, lengths = np.concatenate(each), np.array([len(e) for e in each])
    position = positions(lengths)
    ngrams = [words]
    for size in range(2, order + 1):
        longer = np.roll(ngrams[-1], 1) * MIX + words  # the token before a text's first is an end
        for _ in range(2):
            longer = (longer ^ longer >> np.uint64(32)) * MIX
        ngrams.append(np.where(position >= size - 2, longer, np.uint64(0)))
    return [words] + [n >> np.uint64(64 - bits) for n in ngrams[1:]], lengths


def pack(numbers: np.ndarray) -> bytes:
    """Compressed bytes of 64-bit numbers, all first bytes first, so that the many zeros cost nothing."""
    return zstandard.compress(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(8, -1).T).view("<u8").ravel()


def corpus_counts(texts: DataFrame, owners: int, order: int, bits: int) -> DataFrame:
    """Answers to all blocks: (block, owner, size, counts), counts in the order of the block's sorted n-grams.

    ``texts`` has block, text and learn. Rows of block -1 hold the number of distinct words and the
    number of tokens that one owner has counted.
    """
    def ask(block: pd.DataFrame) -> pd.DataFrame:
        ngrams, lengths = block_ngrams(list(block["text"]), order, bits)
        learned = np.repeat(block["learn"].to_numpy(float), lengths)
        rows = []
        for size, hashes in enumerate(ngrams, 1):
            keys, place = np.unique(hashes, return_inverse=True)
            counts = np.bincount(place, learned).astype(np.uint64)
            space = 1 << (64 if size == 1 else bits)
            cuts = np.searchsorted(keys, np.array([space * i // owners for i in range(1, owners)], np.uint64))
            for owner, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(counts, cuts))):
                if len(k):
                    rows.append((int(block["block"].iloc[0]), owner, size, pack(np.diff(k, prepend=np.uint64(0))), pack(c)))
        return pd.DataFrame(rows, columns=["block", "owner", "size", "ngrams", "counts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in asked["ngrams"]]
        counts = np.concatenate([unpack(c) for c in asked["counts"]])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(place, counts).astype(np.uint64)
        parts = np.split(totals[place], np.cumsum([len(k) for k in keys])[:-1])
        size, owner = int(asked["size"].iloc[0]), int(asked["owner"].iloc[0])
        rows = [(b, owner, size, pack(p)) for b, p in zip(asked["block"], parts)]
        if size == 1:
            rows.append((-1, owner, size, pack(np.array([(totals > 0).sum(), totals.sum()], np.uint64))))
        return pd.DataFrame(rows, columns=["block", "owner", "size", "counts"])

    return (texts.groupBy("block").applyInPandas(ask, "block int, owner int, size int, ngrams binary, counts binary")
            .groupBy("owner", "size").applyInPandas(answer, "block int, owner int, size int, counts binary"))


def walk(counts: list[np.ndarray], lengths: np.ndarray, mass: float) -> tuple[np.ndarray, np.ndarray]:
    """Log10 weights that each token adds on its way through the empty state alone, and through the automaton.

    ``counts`` has, for every length, the training counts of the n-grams that end at each token. The state that a
    text is in depends on its last words only, so the tokens of all texts take their steps at once.
    """
    position = positions(lengths)
    arcs = [(counts[0] + PRIOR) / mass]
    failures, visits = [np.zeros(1)], [np.ones(1)]
    for size in range(1, len(counts)):
        # the state of the last ``size`` tokens; a text starts in the state of an end
        visits.append(np.where(position >= size - 1, np.roll(counts[size - 1], 1), 0))
        own = OWN_WEIGHT * visits[size] / (visits[size] + RARE_STATE)
        failures.append(np.log10(1 - own))
        arcs.append((1 - own) * arcs[-1] + own * counts[size] / np.maximum(visits[size], 1))
    base = np.log10(arcs[0])
    score, waiting = np.zeros(len(position)), np.ones(len(position), bool)
    for size in range(len(counts) - 1, 0, -1):
        found = waiting & (visits[size] > 0) & (counts[size] > 0)
        score[found] += np.log10(arcs[size][found])
        waiting &= ~found
        score[waiting] += failures[size][waiting]
    score[waiting] += base[waiting]
    return base, score


def text_scores(documents: DataFrame, learn: Column, order: int = ORDER) -> DataFrame:
    """Score every row of ``documents`` with the model of the rows for which ``learn`` is true.

    Returns doc_id, learned, n_tokens, n_known, train_tokens, base_score (words' own smoothed
    frequencies) and score (the automaton), both log10. Null and empty texts consist of an end.
    Repeated rows count as often as they occur. The hashes of n-grams grow with the corpus, so that
    at any size about one n-gram in a million is taken for another; words have hashes of 64 bits.
    """
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / BLOCK_BYTES))
    bits = min(64, SPARE_BITS + max(total, 1 << 20).bit_length())
    placed = with_place(documents.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn")), "block") \
        .withColumn("block", F.pmod(F.xxhash64("block"), F.lit(blocks)).cast("int"))
    counts = materialize(corpus_counts(placed.select("block", "text", "learn"), blocks, order, bits), "ngram-counts")
    sizes = np.zeros(2)
    for row in counts.filter("block = -1").select("counts").toLocalIterator():  # 16 bytes an owner
        sizes += unpack(row["counts"])
    vocabulary, tokens = sizes
    mass = tokens + PRIOR * (vocabulary + 1)

    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        if not len(block):
            return pd.DataFrame({c.split()[0]: [] for c in schema.split(", ")})
        ngrams, lengths = block_ngrams(list(block["text"]), order, bits)
        answers = answers.sort_values(["size", "owner"])
        counted = []
        for size, hashes in enumerate(ngrams, 1):
            known = np.concatenate([unpack(c) for c in answers["counts"][answers["size"] == size]])
            counted.append(known[np.unique(hashes, return_inverse=True)[1]].astype(float))
        base, score = walk(counted, lengths, mass)
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "doc_id": block["doc_id"], "learned": block["learn"], "n_tokens": lengths,
            "n_known": np.add.reduceat((counted[0] > 0).astype(np.int64), starts), "train_tokens": int(tokens),
            "base_score": np.add.reduceat(base, starts), "score": np.add.reduceat(score, starts)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = (f"doc_id {kind}, learned boolean, n_tokens long, n_known long, train_tokens long, "
              "base_score double, score double")
    return (placed.groupBy("block").cogroup(counts.filter("block >= 0").groupBy("block"))
            .applyInPandas(score, schema))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, with a tenth of the documents held out of the model.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    scores = text_scores(read_table(spark, folder, "documents"), id_remainder("doc_id", 10) != 0)
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
