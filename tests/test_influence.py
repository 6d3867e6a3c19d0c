"""Influence ranks against the solved linear system, and repaired tables against the audit."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from tessera.operators.influence import answer_links, page_rank, vote_rings
from tessera.operators.integrity import integrity_audit
from tessera.plans import forum_maintenance
from tessera.sources.schemas import FORUM_TABLES, SCHEMAS
from tessera.sources.tables import load_tables


def solved(links, damping=0.85):
    users = sorted({u for a, b, _ in links for u in (a, b)})
    at, n = {u: i for i, u in enumerate(users)}, len(users)
    m = np.zeros((n, n))
    for a, b, w in links:
        m[at[b], at[a]] += w
    given = m.sum(axis=0)
    m = np.where(given > 0, m / np.where(given > 0, given, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - damping * m, np.full(n, (1 - damping) / n))))


@pytest.mark.parametrize("links", [
    [(1, 2, 3), (2, 3, 1), (3, 1, 1), (4, 1, 2), (4, 5, 1)],
    [(1, i, 1) for i in range(2, 9)] + [(i, 1, 1) for i in range(2, 9)],  # a hub: ranks swing between two states
    [(i, i + 1, 1) for i in range(12)],  # a chain that ends in a user who answers nobody
])
def test_ranks_solve_the_system(spark, links):
    got = {r.user_id: r.influence for r in page_rank(spark.createDataFrame(links, "src bigint, dst bigint, links bigint")).collect()}
    assert got == pytest.approx(solved(links), rel=1e-3)


def test_no_links_give_no_ranks(spark):
    assert page_rank(spark.createDataFrame([], "src bigint, dst bigint, links bigint")).count() == 0


def test_forum_ranks(spark, odd_dir):
    db = load_tables(spark, odd_dir, ["posts", "comments"])
    links = answer_links(db["posts"], db["comments"]).checkpoint()
    rows, expected = page_rank(links).collect(), solved([tuple(r) for r in links.collect()])
    assert {r.user_id: r.influence for r in rows} == pytest.approx(expected, rel=1e-3)
    assert sum(r.answers for r in rows) == sum(r.links for r in links.collect())


def test_repaired_tables_pass_the_audit(spark, odd_dir, tmp_path):
    forum_maintenance.forum_export_repair(spark, odd_dir, out_dir=str(tmp_path))
    db = {name: spark.read.schema(SCHEMAS[name]).parquet(str(tmp_path / name)) for name in FORUM_TABLES}
    assert integrity_audit(db).count() == 0
    source = load_tables(spark, odd_dir, FORUM_TABLES)
    for name in FORUM_TABLES:
        dropped = spark.read.parquet(str(tmp_path / "dropped" / name)).select("id").distinct().count()
        assert db[name].count() + dropped == source[name].select("id").distinct().count()


def peeled(pairs):
    """Cores by removing the least connected user again and again, rings by walking."""
    near = defaultdict(set)
    for a, b in pairs:
        near[a].add(b)
        near[b].add(a)
    left, core, k = {v: len(n) for v, n in near.items()}, {}, 0
    while left:
        v = min(left, key=left.get)
        k = max(k, left.pop(v))
        core[v] = k
        for u in near[v] & left.keys():
            left[u] -= 1
    out = []
    for v in near:
        seen, todo = {v}, [v]
        while todo:
            new = {u for u in near[todo.pop()] if core[u] >= core[v]} - seen
            seen |= new
            todo += new
        out.append((v, len(near[v]), core[v], min(seen)))
    return sorted(out)


def test_rings_equal_peeling_one_by_one(spark):
    rng = random.Random(31)
    pairs = [(a, b) for a in range(10, 18) for b in range(a + 1, 18)] + [(a, b) for a in range(30, 35) for b in range(a + 1, 35)]
    pairs += [(17, 20), (20, 30), (3, 20)] + [(i, i + 1) for i in range(50, 56)] + [tuple(sorted(rng.sample(range(80, 100), 2))) for _ in range(45)]
    found = vote_rings(spark.createDataFrame(pairs + pairs[:5], "user_a bigint, user_b bigint"))
    assert sorted(map(tuple, found.collect())) == peeled(pairs)


def test_no_pairs_give_no_rings(spark):
    assert vote_rings(spark.createDataFrame([], "user_a bigint, user_b bigint")).count() == 0
