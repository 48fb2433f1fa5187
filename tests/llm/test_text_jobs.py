"""Text jobs against brute force, round trips and held-out accuracy, on small invented rows."""

import base64
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import (decontamination, language, language_model, near_duplicates, quality, sharding,
                          tokenization, toxicity, vector_search, web_archives)

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice(["ka", "lo", "mi", "ré", "tu", "so"]) for _ in range(RANDOM.choice([1, 2, 3])))
         for _ in range(400)]
PASSAGE = " ".join(f"pass{i}" for i in range(14))


def sentence(n):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


# Made up: ordinary texts, then null, empty, blank, very long, copied and near-copied ones.
TEXTS = [sentence(RANDOM.randint(3, 60)) for _ in range(120)]
TEXTS += [None, "", " \n ", sentence(30_000), TEXTS[0], TEXTS[0], TEXTS[3] + " kalo", f"{sentence(9)}! {PASSAGE.upper()} {sentence(5)}",
          "Short. Item", "x" * 5000]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "xx", 1.5) for i, t in enumerate(TEXTS)]
    rows.append(rows[5])  # a repeated row
    # columns that clash with names of the jobs' results
    spark.createDataFrame(rows, "doc_id long, text string, lang string, score double").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE), (10, PASSAGE), (2, "short item"), (3, None), (4, "")],
                          "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def documents(folder, spark):
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    return sorted((r["doc_id"], r["text"] or "") for r in rows)


def test_shards_are_even_and_repeatable(spark, folder):
    rows = sharding.document_shards(spark, folder, 7).collect()
    assert sorted((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == sorted(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in documents(folder, spark))
    shards = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in shards) and max(map(len, shards)) - min(map(len, shards)) <= 1
    table = spark.read.parquet(f"{folder}/documents.parquet")
    small = [sorted(map(tuple, sharding.shuffled_shards(table, 7, bucket_bytes=20_000).select("doc_id", "shard", "slot").collect()))
             for _ in range(2)]
    assert small[0] == small[1]


def test_benchmark_passages_match_brute_force(spark, folder):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: word.findall(t.translate({c: c + 32 for c in range(65, 91)}))
    windows = {}
    for item, text in ((1, PASSAGE), (10, PASSAGE), (2, "short item")):
        w = words(text)
        for a in range(max(len(w) - 9, 1)):
            windows.setdefault(tuple(w[a:a + 10]), set()).add(str(item))
    want = []
    for i, text in documents(folder, spark):
        w, hit, items = words(text), set(), set()
        for a in range(len(w)):
            for n in {len(k) for k in windows}:
                if a + n <= len(w) and tuple(w[a:a + n]) in windows:
                    hit.update(range(a, a + n))
                    items |= windows[tuple(w[a:a + n])]
        want.append((i, len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)))
    assert sorted(map(tuple, decontamination.contaminated_documents(spark, folder).collect())) == sorted(want)
    assert sum(w[5] for w in want) == 2


def test_near_duplicate_groups_match_brute_force(spark, folder):
    docs = documents(folder, spark)
    prints = [near_duplicates.fingerprint(t) & (1 << 64) - 1 for _, t in docs]
    group = list(range(len(docs)))
    for _ in docs:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
    want = sorted((i, f"{p:016x}", docs[g][0]) for (i, _), p, g in zip(docs, prints, group))
    assert sorted(map(tuple, near_duplicates.near_duplicate_documents(spark, folder).collect())) == want
    table = spark.read.parquet(f"{folder}/documents.parquet")
    kept = near_duplicates.keep_one_of_each_group(table)
    assert kept.columns == table.columns and kept.count() == len(set(group))


def test_close_fingerprints_are_all_linked(spark):
    rng = np.random.default_rng(3)
    base = [int(x) for x in rng.integers(0, 1 << 63, 150)]
    prints = sorted({b ^ sum(1 << int(k) for k in rng.choice(63, n, replace=False)) for b in base for n in range(6)})
    links = near_duplicates.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"))
    want = {(b, a) for i, a in enumerate(prints) for b in prints[i + 1:] if (a ^ b).bit_count() <= 4}
    assert {tuple(r) for r in links.collect()} == want


def test_tokens_equal_the_library(spark, folder):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    want = []
    for i, text in documents(folder, spark):
        ids = library.encode(text, add_special_tokens=False).ids
        want.append((i, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                     hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert sorted(map(tuple, tokenization.tokenized_documents(spark, folder).collect())) == sorted(want)
    with open(path, encoding="utf-8") as file:
        encoder = tokenization.RunEncoder(file.read())
    encoder.tree.leaf = 16
    for pool in (["er", "in", "th", "an"], ["a"], ["é", "ß", "'s", "12", "!"], ["中", "<|endoftext|>", "İ.", "Σ"]):
        for size in (1, 30, 300):
            run = "".join(RANDOM.choice(pool) for _ in range(size))
            assert encoder._long(run) == library.encode(run, add_special_tokens=False).ids
            assert np.frombuffer(encoder.encode(run), "<u4").tolist() == encoder._long(run)


def test_stored_ids_decode_as_in_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = tokenizers.Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    rows = [[], None, [5, 320, 49000], [7, 4_000_000_000, 9], library.encode("Déjà vu, <|endoftext|> 12 Σ!", add_special_tokens=False).ids]
    packed = [(i, None if ids is None else np.array(ids, "<u4").tobytes(), "old") for i, ids in enumerate(rows)]
    got = tokenization.with_decoded_text(spark.createDataFrame(packed, "n int, token_ids binary, Decoded_Text string"), definition)
    want = [library.decode(ids or [], skip_special_tokens=False) for ids in rows]
    assert [r["decoded_text"] for r in got.orderBy("n").collect()] == want


def test_language_model_counts_match_brute_force(spark, folder):
    docs = [(i, zlib.crc32(str(i).encode()) % 10 == 0, t.encode().lower().split() + [b" "]) for i, t in documents(folder, spark)]
    counts = Counter(w for _, held, words in docs if not held for w in words)
    total, kinds = sum(counts.values()), len(counts)
    got = sorted(language_model.document_log_probabilities(spark, folder).collect())
    for row, (i, held, words) in zip(got, sorted(docs), strict=True):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words)
        assert tuple(row)[:5] == (i, held, len(words), sum(counts[w] > 0 for w in words), total)
        assert row["base_score"] == pytest.approx(base)


@pytest.mark.parametrize("order, block_bytes", [(1, 8_000_000), (3, 8_000_000), (3, 20_000), (4, 50_000)])
def test_backoff_scores_match_a_recursive_model(spark, folder, monkeypatch, order, block_bytes):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    table = spark.read.parquet(f"{folder}/documents.parquet")
    docs = [(i, ["END", *(t.lower().encode().split()), "END"]) for i, t in documents(folder, spark)]
    followed, visits = Counter(), Counter()  # by context and word, and by context
    for i, words in docs:
        for at in range(1, len(words) if i % 3 else 0):
            for size in range(min(order - 1, at) + 1):
                followed[(*words[at - size:at + 1],)] += 1
                visits[(*words[at - size:at],)] += 1
    kinds = sum(len(k) == 1 for k in followed)

    def chance(context, word):
        if not context:
            return (followed[word,] + 0.1) / (visits[()] + 0.1 * (kinds + 1))
        seen = visits[context]
        own = language_model.OWN_WEIGHT * seen / (seen + language_model.RARE_STATE)
        return (1 - own) * chance(context[1:], word) + (own * followed[(*context, word)] / seen if seen else 0)

    want = [(i, sum(math.log10(chance((*words[max(at - order + 1, 0):at],), words[at])) for at in range(1, len(words))))
            for i, words in docs]
    got = language_model.text_scores(table, table["doc_id"] % 3 != 0, order).select("doc_id", "score").collect()
    for (i, score), (j, expected) in zip(sorted(got), sorted(want), strict=True):
        assert i == j and score == pytest.approx(expected)


def test_ngrams_do_not_depend_on_the_order_of_texts():
    found = [language_model.block_ngrams(texts, 4, 50)[0] for texts in (TEXTS, TEXTS[::-1], RANDOM.sample(TEXTS, len(TEXTS)))]
    for same_size in zip(*found, strict=True):
        assert len({np.sort(ngrams).tobytes() for ngrams in same_size}) == 1


def test_language_model_of_no_rows(spark, folder):
    table = spark.read.parquet(f"{folder}/documents.parquet")
    assert language_model.text_scores(table.limit(0), table["doc_id"] > 0).count() == 0
    unlearned = language_model.text_scores(table, table["doc_id"] < 0).collect()
    assert {(r["n_known"], r["train_tokens"]) for r in unlearned} == {(0, 0)} and all(r["score"] == r["base_score"] for r in unlearned)


def test_highest_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.3, (700, 12)).tolist()
    vectors[40:60] = [vectors[40]] * 20  # ties
    rows = list(enumerate(vectors)) + [(900, None), (901, [None] * 12), (902, [float("nan")] * 12), (903, []), (None, vectors[0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = np.floor(256 * np.array(vectors)).astype(int)
    want = []
    for i in range(0, 700, 50):
        scores = whole @ whole[i]
        best = sorted((j for j in range(700) if j != i), key=lambda j: (-scores[j], j))[:5]
        want += [(i, r + 1, j, int(scores[j])) for r, j in enumerate(best)]
    got = vector_search.highest_products(table, table.filter("vec_id % 50 = 0"), 5)
    assert sorted(map(tuple, got.collect())) == want


def test_archives_round_trip_and_salvage(spark, tmp_path):
    html = ["<p>ä</p>", "<p>ä</p>", None, "", "z" * 200_000]
    pages = spark.createDataFrame([(i, "http://example.org/a b", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    sha = lambda t: base64.b32encode(hashlib.sha1((t or "").encode()).digest()).decode()
    refers = [None, 0, None, 2, None]
    want = [(i, len((h or "").encode()), sha(h), "response" if r is None else "revisit", r) for i, (h, r) in enumerate(zip(html, refers))]
    assert sorted(map(tuple, web_archives.page_archives(spark, str(tmp_path)).collect())) == want
    # an archive that is damaged on purpose: junk in front, one flipped byte and one cut record
    members = []
    for i in range(6):
        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
        members.append(packer.compress(web_archives.record(str(i), "u", b"page %d " % i * 40, None)) + packer.flush())
    members[2] = members[2][:60] + bytes([members[2][60] ^ 255]) + members[2][61:]
    members[4] = members[4][:-30]
    path = tmp_path / "damaged.warc.gz"
    path.write_bytes(b"junk" + b"".join(members))
    rows = web_archives.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [r["record_id"] for r in rows if r["problem"] is None] == [f"<urn:page:{i}>" for i in (0, 1, 3, 5)]
    gaps = [(r["start"], r["end"]) for r in rows if r["problem"] is not None]
    starts = np.cumsum([4] + [len(m) for m in members])
    assert gaps == [(0, 4), (starts[2], starts[3]), (starts[4], starts[5])]


def test_uncompressed_archives_lose_only_the_damaged_records(spark, tmp_path):
    # an archive that is damaged on purpose: one record cut in the middle of a line, one with a wrong last byte
    records = [web_archives.record(str(i), "u", b"page %d " % i * 40, None) for i in range(6)]
    records[1] = records[1][:-30]
    records[3] = records[3][:-1] + b"?"
    path = tmp_path / "damaged.warc"
    path.write_bytes(b"".join(records))
    rows = web_archives.read_archives(spark.createDataFrame([(str(path),)], "path string")).collect()
    assert [r["record_id"] for r in rows if r["problem"] is None] == [f"<urn:page:{i}>" for i in (0, 2, 4, 5)]
    starts = np.cumsum([0] + [len(r) for r in records])
    assert [(r["start"], r["end"]) for r in rows if r["problem"]] == [(starts[1], starts[2]), (starts[3], starts[4])]


@pytest.mark.parametrize("job, label, fold", [(quality.quality_scores, "quality", 0.95), (toxicity.toxicity_scores, "toxic", 0.9)])
def test_held_out_labels_are_predicted(spark, sf_dir, job, label, fold):
    scores = job(spark, sf_dir).filter("held_out").join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id")
    rows = scores.select("predicted", label).collect()
    assert len(rows) > 50 and sum(r[0] == r[1] for r in rows) / len(rows) >= fold


def test_toxicity_compares_all_words_of_the_examples(spark):
    # made up: 60 labelled texts of which two toxic ones share no word with any other
    rows = [(i, sentence(20) + (" vile filth" if i % 6 == 0 else ""), int(i % 6 == 0)) for i in range(58)]
    rows += [(58, "zorg blat quix", 1), (59, "wumm fnord yelp", 1)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train(examples.select("doc_id", "text"), examples)
    texts = [(0, rows[58][1]), (1, "Yelp! fnord, wumm"), (2, rows[1][1]), (3, "unheard"), (4, None)]
    got = sorted(toxicity.with_toxicity(spark.createDataFrame(texts, "doc_id long, text string"), model).collect())
    assert [r["evidence"][:1] for r in got] == [["58"], ["59"], ["1"], [], []]
    assert min(got[0]["score"], got[1]["score"]) > 0.3 > got[2]["score"]
    assert got[3]["score"] == got[4]["score"] == pytest.approx(12 / 60)


def test_nearest_examples_match_brute_force():
    rng = np.random.default_rng(2)
    table = np.where(rng.random((300, 900)) < 0.05, rng.random((300, 900)), 0).astype(np.float32)
    table[7] = table[5]  # a tie
    word, place = np.nonzero(table.T)
    postings = np.searchsorted(word, np.arange(901)), place, table.T[word, place]
    order = toxicity.neighbourly_order(toxicity.common_weights(*postings, 300))
    assert sorted(order) == list(range(300))
    index = toxicity.ExampleIndex(*postings, order)
    vectors = [(np.flatnonzero(row), row[row > 0].astype(float)) for row in table[:100]]
    cosines = np.round(table[:100].astype(float) @ table.T.astype(float), 9)
    cosines[np.arange(100), np.arange(100)] = 0
    for row, (ids, found) in zip(cosines, index.nearest(vectors, 15, [slice(i, i + 1) for i in range(100)]), strict=True):
        best = np.lexsort((np.arange(300), -row))[:15]
        assert ids.tolist() == best.tolist() and np.allclose(found, row[best])


def test_separable_votes_are_calibrated():
    votes, labels = np.repeat([0.001, 0.9], [250, 40]), np.repeat([0.0, 1.0], [250, 40])
    slope, offset = toxicity.calibrate(votes, labels)
    assert ((slope * toxicity.log_odds(votes) + offset > 0) == (labels > 0)).all()


def test_held_out_languages_are_predicted(spark, sf_dir):
    found = language.document_languages(spark, sf_dir).filter("held_out")
    rows = found.join(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in rows) / len(rows) > 0.98


def test_classifiers_without_labels_or_rows(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good_texts(docs, none).count() == docs.count()
    assert toxicity.keep_harmless_texts(docs, none).columns == docs.columns
    rows = language.with_language(docs, language.train(docs, docs["doc_id"] >= 0)).collect()
    assert {r["lang_pred"] for r in rows if not (r["text"] or "").strip()} == {"und"}
    empty = docs.limit(0)
    assert quality.keep_good_texts(empty, none).count() == toxicity.keep_harmless_texts(empty, none).count() == 0
