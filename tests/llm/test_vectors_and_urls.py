"""Vector and URL operators against brute-force versions, on small made-up tables with odd rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest

from fizzledger.llm import vector_search
from fizzledger.llm.url_filter import PAGE_RULES, filter_urls
from fizzledger.llm.vector_copies import link_vectors
from fizzledger.llm.vector_search import nearest_neighbours, nearest_rows, search_leaf

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(4)
    centres = random.standard_normal((40, 16))
    rows = [c + 0.12 * random.standard_normal(16) for c in centres for _ in range(20)]
    return np.array([*rows, rows[0], 3 * rows[1]], dtype=np.float32)


def with_odd_rows(spark, vectors):
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [float("inf"), *[1.0] * 15], [None, *[1.0] * 15], [1.0, 2.0]]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(10_000 + i, v, None) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), len(odd)


def test_links_match_all_pairs(spark, vectors):
    table, odd = with_odd_rows(spark, vectors)
    found = link_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = vectors.astype(np.float64)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(20):
        label = np.where(linked, label, len(unit)).min(axis=1)
    own = found.iloc[:len(unit)]
    assert (own["n_links"] == linked.sum(axis=1) - 1).all() and (own["component_id"] == label).all()
    rest = found.iloc[len(unit):]
    assert len(rest) == odd and (rest["n_links"] == 0).all() and rest["kept"].all()


def test_search_finds_nearly_all_neighbours_with_exact_distances(spark, vectors):
    table, _ = with_odd_rows(spark, vectors)
    found = nearest_neighbours(table, "vec_id % 10 = 0", k=5).toPandas()
    exact = vectors.astype(np.float64)
    hits = 0
    for query, own in found.groupby("query_id"):
        far = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        np.testing.assert_allclose(own.sort_values("rank")["score"], np.sort(far[own["vec_id"]]))
        far[query] = np.inf
        hits += len(set(np.lexsort((np.arange(len(far)), far))[:5]) & set(own["vec_id"]))
    assert found["query_id"].nunique() == 81 and hits >= 0.9 * 5 * 81


def test_copies_are_searched_in_bounded_groups(spark, monkeypatch):
    def search(asked, filed, kind, k):
        assert len(asked) <= 40 and len(filed) <= 120
        return search_leaf(asked, filed, kind, k)

    monkeypatch.setattr(vector_search, "LEAF_ROWS", 60)
    monkeypatch.setattr(vector_search, "LEAF_QUERIES", 20, raising=False)
    monkeypatch.setattr(vector_search, "search_leaf", search)
    table = spark.createDataFrame([(i, [1.0, 2.0, 3.0], 0) for i in range(400)], SCHEMA)
    found = nearest_neighbours(table, "vec_id % 2 = 0", k=3).toPandas().sort_values(["query_id", "rank"])
    assert (found["score"] == 0).all() and found["query_id"].nunique() == 200
    for query, own in found.groupby("query_id"):
        assert list(own["vec_id"]) == [i for i in range(4) if i != query][:3]


def test_search_keeps_no_table_of_all_distances():
    rows = np.random.default_rng(5).standard_normal((4000, 4))
    tracemalloc.start()
    found = nearest_rows(rows[:1000], np.arange(1000), rows, np.arange(4000), 2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 2000 and peak < 1000 * 4000 * 8 / 2


def test_longest_rule_wins(spark):
    urls = {
        "http://a.example.com/en/1?x=/": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "https://WWW.Example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://myexample.com/en/": ("myexample.com", "/en/", "com/", "allow"),
        "http://site.net/fr/x#y": ("site.net", "/fr/x", "net/fr/", "block"),
        "http://site.net/FR/": ("site.net", "/FR/", None, "allow"),
        "http://site.com": ("site.com", "", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = {r["page_id"]: tuple(r)[1:] for r in filter_urls(pages, PAGE_RULES).collect()}
    assert found == dict(enumerate(urls.values()))


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert link_vectors(empty).isEmpty() and nearest_neighbours(empty, "vec_id % 10 = 0").isEmpty()
    assert filter_urls(spark.createDataFrame([], "page_id long, url string"), PAGE_RULES).isEmpty()
