"""Vector links against all pairs in double precision; URL verdicts against a plain reading of the list."""

from __future__ import annotations

import math
import re

import numpy as np
import pytest

from barlake.llm import vector_dedup
from barlake.llm.url_filter import judge_urls
from barlake.llm.vector_dedup import passes_needed, similar_vectors


def test_vector_links_reach_brute_force(spark):
    chance = np.random.default_rng(1)
    bases = chance.standard_normal((700, 16))
    near = bases[:400] + 0.12 * chance.standard_normal((400, 16))
    vectors = [v.tolist() for v in np.concatenate([bases, near, np.repeat(bases[:1], 900, axis=0) + 0.01 * chance.standard_normal((900, 16))])]
    vectors += [vectors[3], vectors[3], [0.0] * 16, [math.nan] * 16, [None] * 16, [], None, [1.0, 2.0], [2.0, 4.0]]
    found = {r.vec_id: r for r in similar_vectors(spark, spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")).collect()}
    assert len(found) == len(vectors)
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and math.isfinite(sum(v)) and any(v)]
    unit = np.array([vectors[i] for i in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in usable])
    assert (got <= true).all() and got.sum() >= 0.95 * true.sum()
    assert found[len(vectors) - 1].component_id == len(vectors) - 2
    assert all(found[i].n_links == 0 and found[i].kept for i in range(len(vectors) - 7, len(vectors) - 2))
    assert passes_needed(10, 0.9) == 1 < passes_needed(10**6, 0.9) < passes_needed(10**9, 0.9)
    assert similar_vectors(spark, spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize(("move", "dense"), [(vector_dedup.MOVE, 9000), (50, 5000)])  # where moving vectors is cheap, several passes pay off even here
def test_all_links_of_a_dense_group_are_counted(spark, monkeypatch, move, dense):
    monkeypatch.setattr(vector_dedup, "MOVE", move)
    chance = np.random.default_rng(2)
    vectors = chance.standard_normal((dense + 3000, 12))
    vectors[:dense] = vectors[0] + 0.1 * chance.standard_normal((dense, 12))
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = sorted(similar_vectors(spark, rows, 0.95).collect())
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = np.concatenate([(unit[i: i + 1000] @ unit.T >= 0.95).sum(axis=1) - 1 for i in range(0, len(unit), 1000)])
    got = np.array([row.n_links for row in found])
    assert (got <= true).all() and got.sum() >= 0.99 * true.sum()
    assert {row.component_id for row in found[:dense]} == {0}


def test_url_verdicts_follow_the_longest_listed_url(spark):
    listed = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("Example.org", "/en/1", "block"), ("com", "/de/", "block"),
              ("a.com", "", "block"), ("b.com", "/x", "allow"), ("b.com", "/x", "block"), (None, "/", "block")]
    urls = ["http://www.example.org/es/1?q", "https://EXAMPLE.org/en/12#top", "http://example.org/en/2", "http://example.org",
            "ftp://xexample.org/es/", "http://a.com", "http://q.a.com/de/", "http://b.com/xy", "no scheme", "", None, "http://com/de/",
            "http://é.com/de/\nrest", "http://www.example.org/es/1?q"]
    expected = []
    for number, url in enumerate(urls):
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), len(h), h.lower() + p, v) for h, p, v in listed
                if h and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        expected.append((number, host, path, best[2], best[3]))
    pages = spark.createDataFrame([(*page, "kept out") for page in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(listed, "host string, path string, verdict string")
    assert sorted(tuple(r) for r in judge_urls(spark, pages, rules).collect()) == expected
    assert judge_urls(spark, pages, rules.limit(0)).where("verdict <> 'allow'").count() == 0
