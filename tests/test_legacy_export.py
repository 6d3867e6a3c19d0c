"""What the legacy export lists can be read back, and what it can't list is kept beside it."""

from __future__ import annotations

import datetime

from tessera.operators.denormalize import legacy_posts, voter_names
from tessera.operators.normalize import voter_triples
from tessera.sources.schemas import SCHEMAS

DAY = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
# Made-up names: a comma, outer spaces, one that is cut right after a space, a tab, twins.
NAMES = {1: "ann", 2: "b,c", 3: " dan", 4: "x" * 49 + " y", 5: "\teve", 6: "ann", 7: "", 8: "y" * 60}


def test_voters_survive_the_round_trip(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    users = table("users", [(i, n, None, DAY) for i, n in NAMES.items()])
    topics = table("topics", [(1, "t" * 70, "", None, DAY)])
    posts = table("posts", [(1, 1, 1, "title", None, "text", DAY), (2, 9, None, None, "u" * 5000, None, DAY)])
    votes = [(i, 1, i, -1 if i == 6 else 1, DAY) for i in NAMES] + [(20, 1, None, 1, DAY), (21, 1, None, 1, DAY), (22, 1, 99, 1, DAY), (23, 2, 1, 3, DAY),
                                                                   (24, 2, 5, 1, DAY), (25, 2, 5, -1, DAY), (26, 77, 1, 1, DAY)]
    voters = voter_names(users, posts, table("votes", votes + votes[:3]))
    exported = legacy_posts(users, topics, posts, voters)
    read_back = {tuple(r) for r in voter_triples(exported).collect()}
    assert read_back == {(1, "ann", 1), (1, "ann", -1), (1, "\teve", 1), (1, "y" * 50, 1), (2, "\teve", -1)}
    unlisted = {r.id: r.reason for r in voters.where("reason is not null").collect()}
    assert unlisted == {2: "unlistable_name", 3: "unlistable_name", 4: "unlistable_name", 7: "unlistable_name",
                        20: "no_user", 21: "no_user", 22: "missing_user", 23: "other_value"}
    first, second = exported.orderBy("id").collect()
    assert (first.topic, first.username, first.upvotes) == ("t" * 50, "ann", ",".join(["\teve", "ann", "y" * 50]))
    assert (second.topic, second.username, len(second.url), second.upvotes, second.downvotes) == (None, None, 4000, None, "\teve")
