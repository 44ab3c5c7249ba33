"""Source mixing, centroid clustering and ranked search against plain versions."""

import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from platewise.llm import ranked_search as search
from platewise.llm import source_mix
from platewise.llm.centroids import cluster_vectors, run_cluster_vectors

from .helpers import ODD, documents, prose


def sourced(spark, rows):
    return spark.createDataFrame([(*r, 1.5) for r in rows], "doc_id long, source string, text string, chance double")


def plain_targets(sizes):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: source_mix.WEIGHTS[i % 3] for i, s in enumerate(names)}
    full = set()
    while True:
        free = [s for s in names if s not in full]
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > 3 * sizes[s]}
        if not over:
            return {s: 3 * sizes[s] if s in full else level * weight[s] for s in names}
        full |= over


@pytest.mark.parametrize("group_rows", [source_mix.GROUP_ROWS, 7])
def test_mixed_sources_meet_their_targets(spark, monkeypatch, group_rows):
    monkeypatch.setattr(source_mix, "GROUP_ROWS", group_rows)
    rng = np.random.default_rng(5)
    rows = [(i, ("b", "a", "é", None, "tiny")[min(i % 7, 4 if i == 4 else 3)], "w " * int(rng.integers(0, 60))) for i in range(900)]
    rows += [(1000, "a", None), (1001, "a", ""), (1002, "b", "x " * 400), (None, "b", "one two"), (5, "é", "again and again"), (5, "é", "again and again")]
    found = source_mix.mix_sources(sourced(spark, rows)).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter((i, s, len((t or "").split())) for i, s, t in rows)
    sizes = Counter()
    taken = Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        assert 0 <= r.copies <= 3
    expected = plain_targets(sizes)
    assert "tiny" in expected and expected["tiny"] == 3 * sizes["tiny"]
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for s, target in expected.items():
        assert abs(taken[s] - target) <= 60, s
    order = np.random.default_rng(1).permutation(len(rows))
    again = source_mix.mix_sources(sourced(spark, [rows[i] for i in order]).repartition(5)).collect()
    assert Counter(found) == Counter(again)


def test_mixing_without_rows_or_words(spark):
    assert source_mix.mix_sources(sourced(spark, [])).collect() == []
    assert [r.copies * r["size"] for r in source_mix.mix_sources(sourced(spark, [(1, "a", None), (2, None, " ")])).collect()] == [0, 0]


def test_rounding_keeps_the_sum_and_every_chance():
    rng = np.random.default_rng(2)
    size, chance = rng.integers(1, 50, 12), rng.uniform(0, 1, 12)
    runs = np.array([source_mix.settle(size, chance, rng.uniform(0, 1, 12)) for _ in range(20_000)])
    assert np.allclose(runs @ size, chance @ size)
    assert (((runs > 0) & (runs < 1)).sum(1) <= 1).all()
    assert np.abs(runs.mean(0) - chance).max() < 0.02


def plain_clusters(vectors, clusters, rounds, seed):
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    centroids = [list(vectors[i]) for i in ids[:clusters]]
    near = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), k) for k, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for v in vectors.values():
            members[near(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m, strict=True)] if m else c for m, c in zip(members, centroids, strict=True)]
    return {i: near(v) for i, v in vectors.items()}, centroids


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(3)
    vectors = {i: [float(x) for x in rng.integers(-9, 9, 5) / 256] for i in range(120)}
    # Null, short, null component, not finite.
    odd = [(200, None), (201, [0.1]), (202, [0.1, None, 0.1, 0.1, 0.1]), (203, [math.inf] * 5), (204, [math.nan] * 5)]
    table = spark.createDataFrame([(i, v, 3, "x") for i, v in [*vectors.items(), *odd]], "vec_id long, embedding array<float>, cluster int, distance string")
    found, centroids = cluster_vectors(table, clusters=9, rounds=4, components=5, seed=8)
    expected, places = plain_clusters({i: [math.floor(x * 256) for x in v] for i, v in vectors.items()}, 9, 4, 8)
    assert {r.vec_id: (r.distance, r.cluster) for r in found.collect()} == expected
    assert centroids == places


def test_few_equal_or_no_vectors(spark, scratch):
    schema = "vec_id long, embedding array<double>"
    same = spark.createDataFrame([(i % 2 or None, [0.5, -0.001]) for i in range(4)], schema)
    found, centroids = cluster_vectors(same, components=2)
    assert {(r.cluster, r.distance) for r in found.collect()} == {(0, 0)} and centroids == [[128, -1]] * 4
    none = spark.createDataFrame([(1, None)], schema)
    assert cluster_vectors(none)[0].collect() == []
    none.write.parquet(f"{scratch}/embeddings.parquet")
    assert run_cluster_vectors(spark, scratch).collect() == []


def plain_ranking(rows, items, k):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m.group().lower(), t or ""))
    docs = [(i, Counter(terms(t))) for i, t in rows if i is not None]
    docs = [(i, c, c.total()) for i, c in docs if c]
    n, total = len(docs), sum(size for _, _, size in docs)
    out = {}
    for item in {i for i, _ in items if i is not None}:
        wanted = {t for i, text in items if i == item for t in terms(text)}
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c, _ in docs) + 1))) for t in wanted}
        scores = [(-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 20 * (50 + 50 * size * n // total))) for t in wanted if t in c), i) for i, c, size in docs]
        out |= {(item, rank): (i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)}
    return out


@pytest.mark.parametrize(("held", "first"), [(search.HELD_POSTINGS, search.FIRST_READ), (300, 1)])
def test_ranking_equals_scoring_every_document(spark, monkeypatch, held, first):
    monkeypatch.setattr(search, "HELD_TERMS", 40)
    rows = [*ODD, *((100 + i, prose(i % 150, 5 + i % 90)) for i in range(400)), (900, "Œuf-à la\x7fCOQUE 12"), (901, "no such")]
    items = [*((i, prose(i, 12)) for i in range(8)), (8, None), (9, "!?"), (None, "abc"), (10, "œuf coque"), (11, "Œuf Coque 12 12"), (12, prose(3, 5)), (12, prose(4, 5)), (12, prose(4, 5))]
    table = documents(spark, rows).repartition(3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20 if first == 1 else 10_000)
    wanted = spark.createDataFrame([(*r, 9) for r in items], "item_id long, text string, rank int")
    monkeypatch.setattr(search, "HELD_POSTINGS", held)
    monkeypatch.setattr(search, "FIRST_READ", first)
    found = {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in search.ranked_search(table, wanted, 10).collect()}
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == plain_ranking(rows, items, 10)


def test_reading_stops_with_exact_scores():
    rng = np.random.default_rng(6)
    for _ in range(300):
        size, k = int(rng.integers(1, 400)), int(rng.integers(1, 12))
        lists, scores = [], np.zeros(size, np.int64)
        for _ in range(int(rng.integers(1, 6))):
            docs = rng.permutation(size)[:int(rng.integers(1, size + 1))]
            impacts = np.sort(rng.integers(1, int(rng.choice([3, 1000])) + 1, len(docs)))[::-1]
            lists.append((docs, impacts))
            scores[docs] += impacts
        least = max(1, np.sort(scores)[::-1][min(k, size) - 1])
        found, exact = search.best_documents(lists, size, k)
        found, exact = found[exact >= least], exact[exact >= least]
        assert dict(zip(found.tolist(), exact.tolist(), strict=True)) == {int(d): int(scores[d]) for d in np.flatnonzero(scores >= least)}


def test_ranking_without_documents_or_items(spark):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert search.ranked_search(documents(spark, []), items).collect() == []
    assert search.ranked_search(documents(spark, ODD), items.limit(0)).collect() == []
