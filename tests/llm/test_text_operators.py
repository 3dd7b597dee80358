"""The text operators against plain Python versions, on small made-up rows with nulls, empty, long and repeated texts."""

import random
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from odoframe.llm import decontaminate, exact_dedup, jaccard_join, katz, mixing, private_data, quality, site_lines, url_filter
from odoframe.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(f"w{rng.randrange(2000)}" for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(5)
    base, passage = sentence(rng, 60), sentence(rng, 55)
    near = " ".join(base.split()[:-1] + ["other"])
    texts = [None, "", "  \n", "one two", "ONE\ttwo", base, base, near, near + " end", sentence(rng, 9000),
             f"{sentence(rng, 20)} {passage} {sentence(rng, 30)}", f"{sentence(rng, 40)} {passage}", *(sentence(rng, 40) for _ in range(8))]
    return [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_exact_copies_with_colliding_digests(docs, rows):
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault(text or "", []).append(i)
    expected = {i: (max(g), len(g)) for g in groups.values() for i in g}
    for digest in (exact_dedup.sha256, lambda text: F.substring(exact_dedup.sha256(text), 1, 1)):
        found = exact_dedup.find_copies(docs, digest=digest).collect()
        assert {r.id: (r.keep_id, r.group_size) for r in found} == expected
    assert {r.doc_id for r in exact_dedup.drop_copies(docs).collect()} == {keep for keep, _ in expected.values()}


def test_similar_documents_match_all_pairs(docs, rows):
    def shingles(text: str | None) -> set:
        words = (text or "").lower().split()
        width = min(5, len(words))
        return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if width else set()

    sets = {r[0]: shingles(r[1]) for r in rows}
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
    for limits in ({}, {"tile_nodes": 1, "task_shingles": 60}):
        found = jaccard_join.join_similar(docs, **limits).collect()
        assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), component[i]) for i, s in sets.items()}


def test_common_phrase_makes_no_candidates(spark):
    rng = random.Random(3)
    phrase = sentence(rng, 60)
    texts = [f"{sentence(rng, 100)} {phrase}" for _ in range(60)]  # made up: alike in one phrase only
    summaries = next(jaccard_join._summaries(iter([pd.DataFrame({"id": range(60), "text": texts})])))
    nodes = spark.createDataFrame([(r.node, r.n, r.hashes.tolist(), r.signature) for r in summaries.itertuples()], "node long, n long, hashes array<long>, signature binary")
    links = jaccard_join._candidate_links(nodes, Scratch(spark, "candidates-test"), tile_nodes=8)
    assert links.count() < 6  # a crowd of candidates would have most of the 60


def test_benchmark_search_matches_every_window(spark):
    rng = random.Random(3)
    items = [(i, sentence(rng, n)) for i, n in enumerate([5, 6, 12, 30, 55] * 3)] + [(98, None), (99, "too short")]
    index = decontaminate.ItemIndex(items, 0.8, decontaminate.RADIUS)
    for _ in range(60):
        words = rng.choice(items[:15])[1].split()
        for _ in range(rng.choice([0, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        text = " ".join([sentence(rng, 20), *words, sentence(rng, 20)])
        shingles = decontaminate.shingle_hashes(decontaminate.word_hashes(text))
        expected = {}
        for item, own in items[:15]:
            other = decontaminate.shingle_hashes(decontaminate.word_hashes(own))
            best = max((decontaminate.weighted_similarity(shingles[i:i + len(other)], other) for i in range(len(shingles) - len(other) + 1)), default=0)
            if best >= 0.8:
                expected[item] = best
        assert {k: v[0] for k, v in index.search(text).items()} == expected
    assert index.search(None) == {}


def test_text_shorter_than_the_item_is_compared():
    words = sentence(random.Random(4), 42).split()
    index = decontaminate.ItemIndex([(1, " ".join(words))], 0.8, decontaminate.RADIUS)
    assert index.search(" ".join(words[:40])) == {1: (36 / 38, 0, 40)}
    assert index.search(" ".join(words[:30])) == index.search("one two") == {}


def test_mix_reaches_targets(docs):
    mixed = mixing.mix(docs.withColumn("size", F.lit("clash")), (3, 1, 2), 1.5).toPandas()
    assert len(mixed) == docs.count() and (mixed.taken <= 2 * mixed["size"]).all()
    assert mixed.groupby("source", dropna=False).target.first().sum() == pytest.approx(1.5 * mixed["size"].sum())
    for _, group in mixed.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) <= group["size"].max() / 2 + 1
    again = mixing.mix(docs.repartition(5), (3, 1, 2), 1.5).toPandas()
    assert dict(zip(again.doc_id, again.taken, strict=True)) == dict(zip(mixed.doc_id, mixed.taken, strict=True))


def test_site_boilerplate(spark):
    pages = spark.createDataFrame([(i, f"menu\n\nstory {i}", None if i < 6 else "b") for i in range(12)] + [(12, None, "b")], "doc_id long, text string, source string")
    found = {r.doc_id: r for r in site_lines.drop_site_boilerplate(pages, 0.5).collect()}
    assert found[3].text == "\nstory 3" and found[8].text == "\nstory 8" and found[12].text is None
    assert (found[3].n_lines, found[3].n_dropped, found[12].n_lines) == (3, 1, 0)


def test_boilerplate_of_small_sites(spark):
    pages = spark.createDataFrame([(i, f"menu\nstory {i}" if i < 3 else f"story {i}", "a") for i in range(50)], "doc_id long, text string, source string")
    found = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(pages).collect()}
    assert found == {i: f"story {i}" for i in range(50)}


def test_copied_page_keeps_its_text(spark):
    rng = random.Random(12)
    texts = [f"menu\n{sentence(rng, 5)}\nno {i}" for i in range(28)]
    article = f"menu\n{sentence(rng, 40)}\n{sentence(rng, 40)}"
    rows = [(i, "site", t) for i, t in enumerate([*texts, article, article])]
    found = {r.doc_id: r.text for r in site_lines.drop_site_boilerplate(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    distinct = {t for _, _, t in rows}
    for i, _, text in rows:
        lines = text.split("\n")
        shares = [sum(line in t.split("\n") for t in distinct) for line in lines]
        assert found[i] == "\n".join(x for x, n in zip(lines, shares, strict=True) if n < 2 or n <= 0.05 * len(distinct))
    assert found[28] == found[29] == article.removeprefix("menu\n")


def test_copies_dropped_beside_clashing_columns(spark):
    rows = [(1, "same", 5), (2, "same", 6), (2, "same", 6), (3, None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id long")
    assert sorted(tuple(r) for r in exact_dedup.drop_copies(docs).collect()) == [(2, "same", 6), (3, None, 7)]


def test_private_data_matches_patterns():
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def valid(kind: int, match: str) -> bool:
        digits = re.sub("[^0-9]", "", match)
        return [True, kind == 1 and all(int(x) <= 255 for x in match.split(".")), 12 <= len(digits) <= 19 and private_data.passes_luhn(digits), 9 <= len(digits) <= 15][kind]

    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice("@@a.b-1122 +(.%0 4é") for _ in range(rng.randrange(40)))
        expected = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0]))
        assert [s for s in private_data.find_spans(text) if s[1] < 4] == expected
    # a made-up login and a published example of an account number
    kinds = [private_data.KINDS[k] for _, k, _ in private_data.find_spans("ftp://me:secret@host/ IBAN: GB82 WEST 1234 5698 7654 32")]
    assert "login" in kinds and "iban" in kinds


def test_url_verdicts(spark):
    urls = [None, "nowhere", "http://WWW.a.org:80/x/?utm_source=f#top", "https://a.org/x", "https://b.net/es/1", "http://b.net?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://a.org/x",), (None,), ("http://a.org/x/",)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, [("block", "net", "/es/"), ("allow", "b.net", "/es/1")], listed).collect()}
    assert found == {0: ("", "", None, "allow"), 1: ("", "", None, "allow"), 2: ("www.a.org:80", "/x/", None, "block"), 3: ("a.org", "/x", None, "block"),
                     4: ("b.net", "/es/1", "b.net/es/1", "allow"), 5: ("b.net", "", None, "allow")}


def test_language_model_adds_up_to_one():
    words, pairs = np.array([4.0, 60, 1, 1, 0, 0, 0, 0]), np.array([9.0, 60, 5, 2, 1, 0, 0, 0])
    model = katz.Katz(words, pairs)
    counts = np.array([1.0, 2, 20, 37, 0])  # the last one stands for all unknown words
    chances = model.word(counts)
    assert chances.sum() == pytest.approx(1)
    after = np.array([0.0, 1, 6, 0, 0])
    seen = after > 0
    followers = np.tile([model.pair_mass(after[seen]).sum(), chances[seen].sum()], (5, 1))
    assert model.pair(after, np.full(5, 7.0), chances, followers).sum() == pytest.approx(1)


def test_language_model_scores(docs, rows):
    found = {r.id: r for r in katz.score_texts(docs.withColumn("learn", F.col("doc_id") != 6), "learn", block_tokens=100).collect()}
    whole = {r.id: r for r in katz.score_texts(docs.withColumn("learn", F.col("doc_id") != 6), "learn").collect()}
    assert len(found) == len(rows) and found[0].n_tokens == 1 and found[6].n_known == 61 and not found[6].learned
    assert found[6].score > found[6].base_score
    assert all(found[i].score == pytest.approx(whole[i].score) for i in found)


def test_quality_on_unseen_rows(spark):
    rng = random.Random(2)
    texts = [(i, (" ".join(["Junk!!"] * 40) if i % 3 == 0 else sentence(rng, 50)), int(i % 3 > 0)) for i in range(300)]
    known = spark.createDataFrame([(i, quality.text_statistics(t), y) for i, t, y in texts[:200]], "id long, statistics array<double>, label int")
    model = quality.fit_quality(known)
    rest = spark.createDataFrame([(quality.text_statistics(t), y) for _, t, y in [*texts[200:], (0, None, None)]], "statistics array<double>, label int")
    scored = rest.select("label", model.score(F.col("statistics")).alias("score")).collect()
    assert all(0 <= r.score <= 1 and (r.label is None or (r.score >= 0.3) == bool(r.label)) for r in scored)
    assert quality.fit_quality(known.limit(0)).score(F.col("statistics")) is not None


def test_pipeline_keeps_clean_documents(spark, docs, tmp_path):
    leaking = spark.createDataFrame([(100, "before " + " ".join(f"item{i}" for i in range(20)), "en", "s1", 1)], SCHEMA)
    docs.unionByName(leaking).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(20)))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    stages = dict(corpus_pipeline.STAGES)
    kept = spark.read.parquet(str(tmp_path / "documents.parquet"))
    for name in list(stages)[:-1]:
        kept = stages[name](spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        kept = spark.createDataFrame(kept.collect(), SCHEMA)
    ids = {r.doc_id for r in kept.collect()}
    assert 100 not in ids and {9, 10, 11, 12} <= ids and len(ids & {5, 6, 7, 8}) == 1
    assert "copy" in corpus_pipeline.run(spark, str(tmp_path)).columns
