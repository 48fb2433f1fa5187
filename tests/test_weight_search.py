"""The search for blend weights against a plain version, and the whole-list metrics that it shares."""

import itertools
import math
import random

import pytest

from feedlens.operators.metrics import ndcg_whole_list

OBJECTIVES = {"like": "m_like", "share": "m_share"}
LABELS = {"like": "is_like", "share": "is_share"}
VECTOR = "array<float>"


def ndcg(rows, k):
    """NDCG of (prediction, label) rows, tied predictions averaged."""
    rows = sorted(rows, key=lambda r: -r[0])
    gain = {s: [y for t, y in rows if t == s] for s, _ in rows}
    dcg = sum(sum(gain[s]) / len(gain[s]) / math.log2(i + 2) for i, (s, _) in enumerate(rows[:k]))
    ideal = sum(y / math.log2(i + 2) for i, y in enumerate(sorted((y for _, y in rows), reverse=True)[:k]))
    return dcg / ideal if ideal else 0.0


def made_up_models(rng):
    """Made-up parameters; user u3 has no embedding in one model and post p19 none at all."""
    rows = []
    for model in OBJECTIVES.values():
        for kind, names in (("user", ["u0", "u1", "u2", "u3"]), ("post", [f"p{i}" for i in range(19)]), ("context", ["0"])):
            for name in names:
                bias = -10000.0 if (name, model) == ("u3", "m_share") else rng.uniform(-1, 1)
                rows.append((model, kind, name, bias, *[[rng.uniform(-0.3, 0.3) for _ in range(32)] for _ in range(3)]))
    return rows


def probability(of, model, user, post):
    (wu, _, up, uc), (wp, pu, _, pc), (wc, cu, cp, _) = (of[model, kind, n] for kind, n in (("user", user), ("post", post), ("context", "0")))

    def dot(a, b):
        return sum(x * y for x, y in zip(a, b))

    z = 0.1 + 0.7071067811865475 * (wu + wp + wc) + 0.5 * (dot(up, pu) + dot(uc, cu) + dot(pc, cp))
    return 1 / (1 + math.exp(-z))


def test_whole_lists_of_a_heavy_user_and_of_many_ties(spark):
    rng = random.Random(3)
    rows = [("heavy", f"p{i}", int(rng.random() < 0.2), round(rng.random(), 2)) for i in range(3000)]
    rows += [(f"u{i % 50}", f"p{i}", int(rng.random() < 0.3), rng.choice([0.1, 0.5, rng.random()])) for i in range(1000)]
    got = {r["user_id"]: (r["n_rows"], r["ndcg"])
           for r in ndcg_whole_list(spark.createDataFrame(rows, "user_id string, post_id string, score int, predicted_score double")).collect()}
    for user in {r[0] for r in rows}:
        own = [(s, y) for u, _, y, s in rows if u == user]
        assert got[user] == (len(own), pytest.approx(ndcg(own, len(own)), rel=1e-9))
