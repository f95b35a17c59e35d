"""Vector search against brute force, and URL verdicts."""

import numpy as np
from pyspark.sql import functions as F

from stratum.llm import topk_search, url_filter


def test_top_products_equal_brute_force(spark):
    random = np.random.default_rng(1)
    vectors = random.normal(0, 1, (300, 8)) * random.choice([0.1, 1, 5], (300, 1))
    vectors[100:150] = vectors[100]  # copies, so that scores tie
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(300, None), (350, [float("nan")] * 8), (400, [None] * 8), (None, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>")
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = sorted((-int(scores[i]), i) for i in range(300) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, topk_search.nearest_report(table).collect())) == expected
    assert topk_search.nearest_report(table.limit(0)).count() == 0
    assert topk_search.nearest_report(table.where("vec_id < 3")).count() == 2


def test_pruned_blocks_lose_nothing():
    random = np.random.default_rng(2)
    v = random.integers(-90, 90, (400, 4))
    v = v[np.argsort(-(v**2).sum(1), kind="stable")]
    ids, q = np.arange(400), v[:40:3] * 2
    scores = q @ v.T
    bounds = np.sort(scores, axis=1)[:, -5]
    who, found, score = topk_search.search_block(np.arange(1000, 1000 + len(q)), q, bounds, ids, v, 5)
    for i in range(len(q)):
        expected = sorted((-int(s), int(j)) for j, s in zip(ids, scores[i]))[:5]
        assert [(-int(s), int(j)) for j, s in zip(found[who == 1000 + i], score[who == 1000 + i])] == expected


def test_steep_bounds_keep_the_best_for_either_sign():
    random = np.random.default_rng(3)
    axes = np.vstack([np.eye(4, dtype=np.int64), -np.eye(4, dtype=np.int64)]) * 100
    near = np.repeat(axes, 20, axis=0) + random.integers(-40, 40, (160, 4))
    cases = [(np.array([[-100, 0]]), np.array([[-100, 0]] + [[-90, 43]] * 5), 1), (np.array([[10**8, 1]]), np.array([[8, 6]]), 1), (axes, np.vstack([axes, near]), 5), (near, np.vstack([axes, near]), 5)]
    for q, v, k in cases:
        v = v[np.argsort(-(v**2).sum(1), kind="stable")]
        scores = q @ v.T
        bounds = np.sort(scores, axis=1)[:, -k]
        who, found, score = topk_search.search_block(np.arange(1000, 1000 + len(q)), q, bounds, np.arange(len(v)), v, k)
        for i in range(len(q)):
            expected = sorted((-int(s), j) for j, s in enumerate(scores[i]))[:k]
            assert [(-int(s), int(j)) for j, s in zip(found[who == 1000 + i], score[who == 1000 + i])] == expected


def test_url_rules_and_parts(spark):
    urls = ["http://WWW.Example.com/en/1?x=1", "https://a.example.com/en/2", "http://x.com/de/", "http://x.com", "no scheme", None, "", "ftp://b.net/es/#a", "http://b.net/en/", "http://notcom/en/"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id bigint, url string")
    got = {r.page_id: r for r in url_filter.judge_urls(pages).collect()}
    assert [got[i].rule for i in range(10)] == ["www.example.com/en/", "example.com/en/", "com/", None, None, None, None, "net/es/", None, None]
    assert [got[i].verdict for i in (0, 1, 2, 7)] == ["allow", "block", "allow", "block"]
    assert (got[0].host, got[0].path) == ("www.example.com", "/en/1") and (got[4].host, got[5].path) == ("", "")
    assert all(r.verdict in ("allow", "block") for r in got.values())
    unruled = url_filter.judge_urls(pages.where("page_id in (3, 4)")).collect()
    assert {r.verdict for r in unruled} == {"allow"}
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_trees_follow_the_labels(spark):
    digits = [f"http://site{i}.org/{'9' * (i % 9 + 9)}" for i in range(120)]
    words = [f"http://site{i}.org/about" for i in range(120)]
    rules = tuple(url_filter.UrlRule(f"site{i}.org", path, verdict) for i in range(40) for path, verdict in (("/9", "block"), ("/a", "allow")))
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(digits + words)], "page_id bigint, url string")
    got = url_filter.judge_urls(pages, rules).where("rule IS NULL")
    right = got.where((F.col("verdict") == "block") == (F.col("page_id") < 120)).count()
    assert right >= 0.9 * got.count() > 0


def test_each_block_meets_queries_in_groups(spark, monkeypatch):
    for name, rows in (("BLOCK_ROWS", 64), ("QUERY_ROWS", 4), ("GROUP_QUERIES", 8)):
        monkeypatch.setattr(topk_search, name, rows)
    vectors = np.random.default_rng(2).normal(0, 1, (400, 6))
    found = topk_search.nearest_report(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<double>"), every=10)
    assert "FlatMapCoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    whole = np.floor(256 * vectors).astype(np.int64)
    expected = []
    for q in range(0, 400, 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(tuple(r) for r in found.select("query_id", "rank", "vec_id", "score").collect()) == expected
