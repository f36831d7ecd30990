"""The text operators on small invented rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import io
import os
import random
import re
import timeit
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from settlewise.llm import bpe, contamination, language, near_duplicates, neighbours, pages, sharding, token_files, toxicity, urls
from settlewise.llm.words import runs, word_hashes

DOCS = "doc_id long, text string"


def made_up_words(seed: int, n: int, stems: str = "bcdfglmnprst") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(stems) + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(n)]


def edited(words: list[str], every: int) -> list[str]:
    """The same words with every so many-th replaced."""
    return [f"x{i}" if i % every == every - 1 else w for i, w in enumerate(words)]


def test_word_hashes_follow_words_and_stems():
    assert list(word_hashes("Hello, WORLD! x2")) == list(word_hashes("hello world  x2"))
    assert len(word_hashes(None)) == len(word_hashes(" .,")) == len(word_hashes("")) == 0
    a, b = word_hashes("insulting", (4,)), word_hashes("insulted", (4,))
    assert a[0] != b[0] and a[1] == b[1]
    assert len(runs(word_hashes("a b c d e f"), 5)) == 2 and len(runs(word_hashes("a b"), 5)) == 1


def test_language_family_then_pair(spark):
    # Invented languages: each has its own letters, and related codes share some.
    letters = {"en": "bcdth", "de": "bcdsz", "fr": "lmnqu", "es": "lmnyr"}
    rows = [(i, " ".join(made_up_words(i, 40, letters[lang])), lang) for i, lang in enumerate(list(letters) * 40)]
    documents = spark.createDataFrame(rows, f"{DOCS}, lang string")
    model = language.fit_language_model(documents, learn_from=F.col("doc_id") < 120)
    odd = [(900, None, None), (901, "12 !?", None), (902, "", None), (903, "Ba", None)]
    found = language.identify_language(documents.unionByName(spark.createDataFrame(odd, documents.schema)), model).collect()
    held_out = [r for r in found if 120 <= r.doc_id < 900]
    assert sum(r.lang == r.lang_pred for r in held_out) >= 0.95 * len(held_out)
    assert {r.doc_id for r in found if r.lang_pred == "und"} == {900, 901, 902}
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_language_of_many_copies_is_learned(spark):
    rows = [(i, "bad cab dab" if i > 4 else f"bad cab {'d' * i}", "en") for i in range(3000)]
    rows += [(i, " ".join(made_up_words(i, 9, "lmnqu")), "fr") for i in range(30)]
    model = language.fit_language_model(spark.createDataFrame(rows, f"{DOCS}, lang string"), rows_per_language=10)
    assert model.predict("bad cab dab")[0] == "en"


def test_letters_are_found_about_as_fast_as_plain_word_characters():
    text = " ".join(made_up_words(1, 40_000)) + " é\u00bd\u2460 中"

    def seconds(f):
        return min(timeit.repeat(lambda: f(text), number=1, repeat=5))

    assert seconds(language.letters_only) < 6 * seconds(lambda t: re.sub(r"[\W\d_]+", " ", t.lower()))
    # Numbers of all planes part words, letters of all planes belong to them.
    assert language.letters_only("1 A\u00bdb\U00010107 \U0001d7d8c\U00010428d_") == "a b c\U00010428d"


def test_telling_terms_are_counted_in_little_memory():
    rng = np.random.default_rng(1)
    rows = [np.unique(np.append(rng.integers(0, 2**63, 5000, np.uint64), np.uint64(7 + i % 2))) for i in range(400)]
    labels = np.arange(400) % 2.0
    tracemalloc.start()
    found = toxicity.telling_terms(rows, labels, np.ones(400))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.tolist() == [7, 8]
    assert peak < sum(r.nbytes for r in rows)


def test_toxicity_learns_pairs():
    # "grob" is harmless alone and so is "volk"; only together are they marked.
    rng = random.Random(5)
    rows, labels = [], []
    for i in range(800):
        insult, group = rng.random() < 0.5, rng.random() < 0.5
        rows.append(toxicity.text_terms(" ".join(made_up_words(i, 20) + ["grob"] * insult + ["volk"] * group)))
        labels.append(float(insult and group))
    model = toxicity.fit_machine(rows[:600], np.array(labels[:600]))
    right = [(model.score(r) >= 0.5) == bool(y) for r, y in zip(rows[600:], labels[600:], strict=True)]
    assert sum(right) >= 0.97 * len(right)


def test_toxicity_of_odd_rows(spark):
    documents = spark.createDataFrame([(1, None), (2, ""), (3, "fine words"), (3, "fine words")], DOCS)
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(documents, toxicity.fit_toxicity_model(documents, labels)).collect()
    assert len(scores) == 4 and all(0 <= r.toxicity < toxicity.THRESHOLD for r in scores)


def test_url_trie_against_prefix_search(spark):
    rules = [("allow", "com/"), ("block", "a.com/x/"), ("allow", "b.a.com/x/"), ("block", "net/x/y"), ("block", "org")]
    hosts = ["a.com", "B.a.com", "ca.com", "com", "a.net", "org", "x.org:80", ""]
    paths = ["", "/", "/x", "/x/", "/x/y", "/x/yz?q=/x/", "/y#/x/"]
    rows = [(f"http://{h}{p}",) for h in hosts for p in paths] + [(None,), ("no scheme",), ("://",)]
    for r in urls.judge_urls(spark.createDataFrame(rows, "url string"), rules, default="block").collect():
        rest = (r.url or "").partition("://")[2]
        host = rest.split("/")[0].split("?")[0].split("#")[0].lower()
        path = rest[len(host) :].split("?")[0].split("#")[0]
        assert (r.host, r.path) == (host, path)
        fit = [
            (len(rule), rule, verdict)
            for verdict, rule in rules
            for h, slash, p in [rule.partition("/")]
            if (host == h or host.endswith("." + h)) and path.startswith(slash + p)
        ]
        assert (r.rule, r.verdict) == (max(fit)[1:] if fit else (None, "block"))


def test_main_text_keeps_the_article_only():
    long = "A long sentence of the article that carries its text. " * 3
    html = (
        "<html><head><title>T</title><script>if (a<b) x('<p>')</script></head><body><nav><a href=/>Home</a></nav>"
        f"<div class='cookie-notice'>{long}</div><div id=content><h1>Head &amp; line</h1><p>{long}<p>Short.\n  one<br>two</p>"
        f"<div class=\"ad\">Buy</div><p>After</p><p>{long}</p></div><div class=comments><p>{long}</p></div><footer>&copy;</footer>"
    )
    text = long.strip()
    assert pages.main_text(html) == f"Head & line\n\n{text}\n\nShort. one\n\ntwo\n\nAfter\n\n{text}"
    assert pages.main_text(None) == pages.main_text("") == pages.main_text("<p></p>") == ""
    assert pages.main_text("plain <b>words") == "plain words"


def test_main_text_keeps_short_parts_of_the_article():
    long = ("A long sentence of the article that carries its text. " * 3).strip()
    for tag in ("article", "div id=content", "main"):
        html = f"<{tag}><h1>Head</h1><div class=share>Share</div><p>{long}</p><div class=ad>Buy</div><p>End.</p></{tag.split()[0]}>"
        assert pages.main_text(f"<body>{html}<footer>F</footer>") == f"Head\n\n{long}\n\nEnd."


def test_main_text_is_not_lost_by_a_name():
    long = ("A long sentence of the article that carries its text. " * 3).strip()
    for tag in ("article class='post has-sidebar'", "div id=content class='with-sidebar'", "section id='related-work'"):
        html = f"<{tag}><h1 class='page-header'>Head</h1><p>{long}</p></{tag.split()[0]}><div class='sidebar'>{long}</div>"
        assert pages.main_text(html) == f"Head\n\n{long}"


def test_shards_are_full_to_within_one_and_move_little(spark):
    rows = spark.range(1000).select(F.col("id").alias("doc_id")).union(spark.createDataFrame([(None,), (7,), (7,)], "doc_id long"))
    found = [r for r in sharding.assign_shards(rows, "doc_id", 7).collect()]
    sizes = Counter(r.shard for r in found)
    assert len(found) == 1003 and len(sizes) == 7 and max(sizes.values()) - min(sizes.values()) <= 1
    for s, n in sizes.items():
        assert sorted(r.slot for r in found if r.shard == s) == list(range(n))
    grown = {r.doc_id: r.shard for r in sharding.assign_shards(rows, "doc_id", 8).collect()}
    assert sum(grown[r.doc_id] != r.shard for r in found) < 0.5 * len(found)
    assert sharding.assign_shards(rows.limit(0), "doc_id", 7).count() == 0


def test_dart_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(1)
    items = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.integers(1, 5, 60).astype(float), rng.integers(1, 5, 60).astype(float)
    truth = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    x, y = near_duplicates.dart_signatures([items, items], 2000, [a, b])
    assert abs((x == y).mean() - truth) < 0.05
    one = near_duplicates.dart_signatures([items[:1]], 50)
    assert (one != 0).all()


def test_outlines_never_rule_out_a_similar_pair():
    draw = np.random.default_rng(3)
    bounds = []
    for _ in range(500):
        pool = np.unique(draw.integers(0, 2**32, draw.integers(2, 900), dtype=np.uint32))
        a, b = (pool[draw.random(len(pool)) < share] for share in draw.choice([0.3, 0.7, 0.95, 1.0], 2))
        if len(a) and len(b):
            most = near_duplicates.most_similar(near_duplicates.outline(a), len(a), near_duplicates.outline(b), len(b))
            assert near_duplicates.jaccard(a, b) <= most <= 1
            bounds.append(most - near_duplicates.jaccard(a, b))
    assert np.mean(bounds) < 0.1


def test_near_duplicates_against_all_pairs(spark):
    base = [made_up_words(i, 120) for i in range(6)]
    texts = [" ".join(edited(w, every)) for w in base for every in (10_000, 119, 60, 45, 12)] * 2
    texts += [None, "", "...", "one two", "One, two!", "one three"]
    rows = list(enumerate(texts))
    sets = [set(runs(word_hashes(t), 5).tolist()) for t in texts]
    parent = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    documents = spark.createDataFrame(rows, DOCS).withColumn("class_id", F.lit("another column"))
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(documents).collect()}
    assert found == dict(enumerate(parent))
    assert near_duplicates.near_duplicate_classes(documents.limit(0)).count() == 0


def test_near_duplicates_that_never_lead_a_bucket(spark, monkeypatch):
    # All texts share a passage and their other parts with some, so buckets are full, but only the last two are similar enough.
    template = made_up_words(1, 100)
    parts = [[f"p{i}x{k}" for k in range(14)] for i in range(20)]
    texts = [[*template, *parts[i], *parts[j]] for i in range(20) for j in range(i)]
    texts.append(["changed", *texts[-1][1:]])
    monkeypatch.setattr(near_duplicates, "_orders", lambda draw: [F.col("text_id") + 0])
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    found = near_duplicates.near_duplicate_classes(spark.createDataFrame(rows, DOCS)).filter("doc_id != class_id").collect()
    assert [tuple(r) for r in found] == [(len(texts) - 1, len(texts) - 2)]


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_str(bpe.tokenizer_json())
    found.no_padding()
    found.no_truncation()
    return found


ODD_TEXTS = [
    None, "", " ", "It's ABC, isn't it?\n\tÉtude №1_2½ …", "ΟΔΟΣ Σ", "a\x1cb", "J̌ é", "x <|endoftext|> y", "ÜBER" * 400, "日本語 text, 中文。",
    "'sa ''re \"quoted,\" end", "no_space_" * 300,
]


def test_bpe_by_chunks_equals_the_library(spark, tokenizer, small_dir):
    texts = ODD_TEXTS + [" ".join(made_up_words(1, 3000))] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), DOCS)
    rows = rows.unionByName(spark.read.parquet(os.path.join(small_dir, "documents.parquet")).select(F.col("doc_id") + 1000, "text").toDF("doc_id", "text"))
    texts = {r.doc_id: r.text or "" for r in rows.collect()}
    found = bpe.encode_documents(rows).collect()
    assert len(found) == len(texts)
    for r in found:
        assert r.token_ids == tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids


def test_token_files_round_trip(spark, tokenizer, tmp_path):
    rows = [(i * 7 % 50, t) for i, t in enumerate(ODD_TEXTS * 3)]
    folder = f"file://{tmp_path}/tokens"
    manifest = token_files.write_token_files(spark.createDataFrame(rows, DOCS), folder)
    found = sorted(token_files.read_token_files(spark, folder, manifest).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted(i for i, _ in rows)
    start = 0
    for r in found:
        assert r.start == start
        start += len(r.token_ids) // 4
    expected = Counter((i, bytes(np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4"))) for i, t in rows)
    assert Counter((r.doc_id, bytes(r.token_ids)) for r in found) == expected
    third = token_files.read_at(folder, manifest[0]["name"], min(2, manifest[0]["rows"] - 1))
    assert int.from_bytes(third[:8], "little") == found[min(2, manifest[0]["rows"] - 1)].doc_id


def test_damaged_records_are_noticed():
    record = token_files.frame(b"some payload")
    assert token_files.read_record(io.BytesIO(record)) == b"some payload"
    for damaged in (record[:-1], record[:14] + b"?" + record[15:], b"?" + record[1:]):
        with pytest.raises(ValueError):
            token_files.read_record(io.BytesIO(damaged))


def test_passages_within_the_allowed_edits_are_found(spark):
    items = [(i, " ".join(made_up_words(100 + i, 15 + i))) for i in range(30)] + [(98, None), (99, "two words")]
    index = contamination.benchmark_index(spark.createDataFrame(items, "item_id long, text string"))
    rows, expected = [], set()
    for i, text in items[:30]:
        for case, every in enumerate((10_000, 8, 3)):  # exact, slightly edited, too different
            around = made_up_words(5000 + i * 10 + case, 200)
            rows.append((i * 3 + case, " ".join([*around[:90], *edited(text.split(), every), *around[90:]]).upper()))
            if case < 2:
                expected.add((i * 3 + case, i))
    rows += [(900, None), (901, ""), (902, "two words")]
    found = contamination.find_benchmark_passages(spark.createDataFrame(rows, DOCS), index).collect()
    assert {(r.doc_id, r.item_id) for r in found} == expected


def test_passages_are_found_wherever_their_edits_are():
    rng = np.random.default_rng(6)
    items = [word_hashes(" ".join(f"w{i}x{k}" for k in range(15 + i))) for i in range(45)]
    index = contamination.BenchmarkIndex(list(range(45)), items)
    for i, item in enumerate(items):
        edits = contamination.allowed_edits(len(item))
        new = rng.integers(1, 2**63, len(item)).astype(np.uint64)
        cases = [np.append(new[:1], item[1:]), item[1:], np.append(new[:edits], item[edits:]), item[edits:], item[:-edits]]
        for at in range(0, len(item) - edits):
            cases.append(np.concatenate([item[:at], new[:edits], item[at + edits :]]))
            cases.append(np.concatenate([item[:at], new[:edits], item[at:]]))
        for passage in cases:
            around = rng.integers(1, 2**63, 40).astype(np.uint64)
            assert [f[0] for f in index.find(np.concatenate([around[:20], passage, around[20:]]))] == [i]


def test_passage_distance_against_plain_dynamic_programming():
    rng = np.random.default_rng(2)
    for _ in range(50):
        a, b = rng.integers(0, 4, 6).astype(np.uint64), rng.integers(0, 4, 12).astype(np.uint64)
        row = [0] * (len(b) + 1)
        for i, x in enumerate(a, start=1):
            new = [i]
            for j, y in enumerate(b, start=1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[j - 1] + 1))
            row = new
        assert contamination.passage_distance(a, b) == min(row)


def test_nearest_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(3)
    x = np.concatenate([c + 0.5 * rng.normal(size=(150, 16)) for c in rng.normal(size=(10, 16))])
    x[700:900] = x[700]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5000, None), (5050, []), (5100, [0.0] * 16), (5150, [float("nan")] * 16), (5200, [None] * 16), (5250, [1.0] * 3)]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, v array<double>")
    index = neighbours.build_index(vectors, "vec_id", "v")
    found = neighbours.search(vectors, F.col("vec_id") % 50 == 0, index, "vec_id", "v", block_rows=200).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, len(x), 50):
        score = np.round(unit @ unit[q], 12)
        score[q] = -2
        best = np.lexsort((np.arange(len(x)), -score))[:5].tolist()
        own = [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])]
        assert len(own) == 5
        hits += len(set(best) & set(own))
        if 700 <= q < 900:
            assert own == best
    assert hits >= 0.9 * len(x) / 10 and {r.query_id for r in found} == set(range(0, len(x), 50))
    assert neighbours.search(vectors.limit(0), F.lit(True), None, "vec_id", "v").count() == 0


def test_pipeline_keeps_clean_documents(spark, small_dir):
    import corpus_pipeline

    documents = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    last = corpus_pipeline.run(spark, small_dir)
    assert 0.5 * documents.count() < last.count() <= documents.count()
    assert "token_ids" in last.columns


def test_pipeline_keeps_rows_without_an_id_and_one_of_each_repeated(spark):
    import corpus_pipeline

    rows = [(None, "one two"), (None, "three four"), (1, "five six"), (1, "five six"), (2, "one two"), (3, "one two")]
    found = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert Counter(r.doc_id for r in found) == {None: 2, 1: 1, 2: 1}
