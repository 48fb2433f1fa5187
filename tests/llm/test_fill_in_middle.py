"""Fill-in-the-middle examples against a plain version in Python."""

import hashlib
import random
import re

from feedlens.llm import fill_in_middle


def example(key, text):
    """n, form, prefix and middle lengths and the example of one text."""
    digest = hashlib.sha256(f"1:{key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_python(spark, tmp_path):
    rng = random.Random(2)
    pieces = ["word", "Ünd", " ", "\n", "\r", "😀", "12", "$1", "\\", "<", "P>", "<S", ">", "<M>", "é"]
    texts = ["".join(rng.choices(pieces, [9] * 13 + [1, 9], k=rng.randint(1, 60))) for _ in range(300)]
    texts += [None, "", "\n", texts[0], "many words " * 100_000, "x" * 300_000, "!" * 300_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string")
    docs.withColumn("form", docs["doc_id"]).write.parquet(str(tmp_path / "documents.parquet"))
    want = []
    for key, text in [*enumerate(texts), (None, "no id")]:
        n, form, prefix, middle, out = example("" if key is None else key, text)
        sha = [hashlib.sha256(t.encode()).hexdigest() for t in (out, text or "")]
        want.append((key, n, form, prefix, middle, *sha))
    got = fill_in_middle.fill_in_middle_examples(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    kept = fill_in_middle.with_middle_last(docs.limit(0), "doc_id")
    assert kept.count() == 0
