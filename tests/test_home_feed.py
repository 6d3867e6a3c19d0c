"""Home feeds equal filtering all posts of a user's topics in plain Python."""

from __future__ import annotations

import datetime
import random

from tessera.operators.home_feed import user_home_feed
from tessera.sources.schemas import SCHEMAS


def test_feeds_around_posts_dealt_with(spark):
    rng, base = random.Random(3), datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    # Some users have dealt with next to all posts of a topic, some with the newest ones, some with few.
    posts = [(i, i % 3, 99, "t", None, "b", None if i % 17 == 0 else base + datetime.timedelta(hours=i // 2)) for i in range(90)]
    seen = {(user, i) for user in range(8) for i in range(90) if rng.random() < user / 8 or (user == 1 and i > 70)} | {(8, 88), (9, 0), (99, 5)}
    rows = {"users": [(u, f"u{u}", None, base) for u in range(10)], "topics": [(t, f"t{t}", None, None, base) for t in range(3)], "posts": posts, "comments": [],
            "votes": [(n, i, user, 1, base) for n, (user, i) in enumerate(sorted(seen))]}
    feeds = user_home_feed(*(spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()), k=7)
    expected = []
    for user in range(10):
        topics = {i % 3 for u, i in seen if u == user}
        still_open = [p for p in posts if p[1] in topics and (user, p[0]) not in seen]
        best = sorted(still_open, key=lambda p: (p[6] is None, p[6] or base, p[0]), reverse=True)[:7]
        expected += [(user, rank, p[0]) for rank, p in enumerate(best, 1)]
    assert sorted((r.user_id, r.rank, r.post_id) for r in feeds.collect()) == expected
    # What a user has dealt with is left out by its place, not by comparing it with every post looked up.
    assert "LeftAnti" not in feeds._jdf.queryExecution().optimizedPlan().toString()
