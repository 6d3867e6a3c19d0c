"""Who answers and who backs whom: influence by answers received, and mutual upvoting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.forum import dedupe, latest_votes
from tessera.operators.graph import connected_components
from tessera.session import cut_lineage, shared_dir


def answer_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """(src, dst, links): how often ``src`` answered ``dst``, a different known user.

    A reply answers the author of its parent comment, a top-level comment that of its post.
    """
    c = dedupe(comments).select("id", "post_id", "user_id", "parent_comment_id")
    replies = c.where(F.col("user_id").isNotNull())
    authors = c.select(F.col("id").alias("parent_comment_id"), F.col("user_id").alias("dst"))
    to_comments = replies.join(authors, "parent_comment_id").select(F.col("user_id").alias("src"), "dst")
    owners = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("dst"))
    to_posts = replies.where(F.col("parent_comment_id").isNull()).join(owners, "post_id").select(F.col("user_id").alias("src"), "dst")
    return to_comments.unionByName(to_posts).where("src <> dst").groupBy("src", "dst").agg(F.count("*").alias("links"))


def page_rank(links: DataFrame, damping: float = 0.85, tolerance: float = 2e-4) -> DataFrame:
    """(user_id, answers, influence): weighted PageRank of ``links`` (src, dst, links); sums to 1.

    What users without links of their own hand on is spread evenly, as the jumps are, so the ranks
    are proportional to the sum of ``damping^k`` times the k-step walks that end at a user. Each
    round adds one step. If every user's latest addition lies between ``low`` and ``high`` times
    the one before, all later ones do, too: what is still missing lies between two geometric
    series. Its middle is added once it is known to ``tolerance`` of every single value.
    """
    shared_dir(links.sparkSession)
    given = F.col("links") / F.col("given") * damping
    steps = links.join(links.groupBy("src").agg(F.sum("links").alias("given")), "src").select("src", "dst", given.alias("share")).transform(cut_lineage)
    answers = links.groupBy(F.col("dst").alias("user")).agg(F.sum("links").alias("answers"))
    users = links.select(F.explode(F.array("src", "dst")).alias("user")).distinct()
    state = users.join(answers, "user", "left").select("user", F.coalesce("answers", F.lit(0)).alias("answers"),
                                                       F.lit(1.0).alias("added"), F.lit(1.0).alias("total")).transform(cut_lineage)
    while True:
        arriving = (steps.join(state.select(F.col("user").alias("src"), "added"), "src")
                    .groupBy(F.col("dst").alias("user")).agg(F.sum(F.col("share") * F.col("added")).alias("arriving")))
        new = F.coalesce("arriving", F.lit(0.0))
        state = state.join(arriving, "user", "left").select(
            "user", "answers", F.col("added").alias("before"), new.alias("added"), (F.col("total") + new).alias("total")).transform(cut_lineage)
        ratio = F.when(F.col("before") > 0, F.col("added") / F.col("before"))
        low, high, part, left = state.agg(F.min(ratio), F.max(ratio), F.max(F.col("added") / F.col("total")), F.sum("added")).first()
        if not left:  # also if there are no links at all
            missing = 0.0
            break
        if high < 1 and (high / (1 - high) - low / (1 - low)) / 2 * part <= tolerance:
            missing = (high / (1 - high) + low / (1 - low)) / 2
            break
        if left * damping / (1 - damping) <= tolerance:  # every total is at least 1
            missing = 0.0
            break
    ranks = state.select("user", "answers", (F.col("total") + F.col("added") * missing).alias("rank"))
    everything = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select(F.col("user").alias("user_id"), F.col("answers").cast("long").alias("answers"),
                        (F.col("rank") / F.lit(everything)).alias("influence"))


def reciprocal_voters(posts: DataFrame, votes: DataFrame) -> DataFrame:
    """Pairs of users with current upvotes in both directions, and their part of all each one gave.

    Both directions of a pair are counted under one key, so votes are joined to posts once and
    pairs never to each other.
    """
    up = latest_votes(votes).where("value = 1").select("user_id", "post_id")
    given = up.groupBy("user_id").agg(F.count("*").alias("given"))
    authors = posts.select(F.col("id").alias("post_id"), F.col("user_id").alias("author"))
    pairs = (up.join(authors, "post_id").where("user_id <> author")
             .groupBy(F.least("user_id", "author").alias("user_a"), F.greatest("user_id", "author").alias("user_b"))
             .agg(F.count_if(F.col("user_id") < F.col("author")).alias("a_to_b"), F.count_if(F.col("user_id") > F.col("author")).alias("b_to_a"))
             .where("a_to_b > 0 and b_to_a > 0"))
    return (pairs.join(given.toDF("user_a", "given_a"), "user_a").join(given.toDF("user_b", "given_b"), "user_b")
            .select("user_a", "user_b", "a_to_b", "b_to_a", (F.col("a_to_b") / F.col("given_a")).alias("a_share"),
                    (F.col("b_to_a") / F.col("given_b")).alias("b_share")))


def cores(partners: DataFrame) -> DataFrame:
    """(a, partners, core) for an undirected graph given in both directions as distinct (a, b).

    A vertex is in a k-core if it has k partners that are, too. Each vertex starts with the number
    of its partners and takes, round after round, the largest k such that k of them have at least k.
    These numbers only fall, and they stop at the cores.
    """
    state = partners.groupBy("a").agg(F.count("*").alias("partners")).withColumn("core", F.col("partners")).transform(cut_lineage)
    down = Window.partitionBy("a").orderBy(F.col("value").desc())
    while True:
        values = partners.join(state.select(F.col("a").alias("b"), F.col("core").alias("theirs")), "b").join(state, "a")
        # At most as many different values as a vertex's core reach its window.
        counted = values.groupBy("a", F.least("theirs", "core").alias("value")).agg(F.count("*").alias("n"))
        new = counted.withColumn("n", F.sum("n").over(down)).groupBy("a").agg(F.max(F.least("n", "value")).alias("new"))
        state = state.join(new, "a").select("a", "partners", F.col("core").alias("before"), F.col("new").alias("core")).transform(cut_lineage)
        if state.where("before <> core").isEmpty():
            return state.drop("before")
        state = state.drop("before")


def vote_rings(pairs: DataFrame) -> DataFrame:
    """(user_id, partners, core, ring_id) for the users of (user_a, user_b), pairs who back each other.

    Rings are joined from the tightest cores down: at each level the links whose looser end has that
    core connect what the levels above have left apart, so every link is followed once.
    """
    shared_dir(pairs.sparkSession)
    known = pairs.select(F.col("user_a").alias("a"), F.col("user_b").alias("b")).where("a <> b")
    partners = known.unionByName(known.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().transform(cut_lineage)
    found = cores(partners)
    one_way = partners.where("a < b").join(found.select("a", F.col("core").alias("core_a")), "a")
    links = one_way.join(found.select(F.col("a").alias("b"), F.col("core").alias("core_b")), "b") \
        .select("a", "b", F.least("core_a", "core_b").alias("level")).transform(cut_lineage)
    rings, done = found.withColumn("ring", F.col("a")), []
    for (level,) in links.select("level").distinct().orderBy(F.desc("level")).collect():
        named = links.where(F.col("level") == level).join(rings.select("a", F.col("ring").alias("ring_a")), "a") \
            .join(rings.select(F.col("a").alias("b"), F.col("ring").alias("ring_b")), "b")
        joined = connected_components(named.select("ring_a", "ring_b").distinct(), "ring_a", "ring_b")
        rings = rings.join(joined.withColumnRenamed("vertex", "ring"), "ring", "left") \
            .select("a", "partners", "core", F.coalesce("component", "ring").alias("ring")).transform(cut_lineage)
        done.append(rings.where(F.col("core") == level))
    out = rings.limit(0) if not done else done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select(F.col("a").alias("user_id"), "partners", F.col("core").cast("int"), F.col("ring").alias("ring_id"))
