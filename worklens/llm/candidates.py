"""Links between things that share tokens, found without pairing up whole groups."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.operators.graph import link_components
from worklens.session import stored

#: So many ids (16 MB of them) are sent to every executor; more are joined by a shuffle.
BROADCAST_IDS = 2_000_000


def rows_of(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """``documents`` (doc_id, ...) joined with ``wanted`` (doc_id, ...), a stored table.
    If ``wanted`` is short, no text is shuffled."""
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    return documents.join(wanted, "doc_id")


def shared_tokens(tokens: DataFrame) -> DataFrame:
    """The rows of ``tokens`` (token, id, ...) whose token more than one id has."""
    shared = stored(tokens.groupBy("token").agg(F.min("id").alias("low"), F.max("id").alias("high"))
                    .filter("low < high").select("token"), "shared-tokens")
    return tokens.join(shared, "token")


def links_among(posts: DataFrame, percent: int, verified: Callable[[DataFrame], DataFrame],
                may_link: Callable[[Column, Column], Column] | None = None, rounds: int = 1) -> DataFrame:
    """Links (a, b) that connect all ids that pairs of similar ids connect.

    ``posts`` (token, id, size, mark) must give each similar pair a token in
    common, and similar ids must have sizes within ``percent`` % of each other and
    marks that pass ``may_link``.  ``verified`` takes pairs (a, b) and returns those
    that are similar.

    First every id is compared with one of those it shares tokens with, the same one for
    as many as possible, so a large group of copies costs about one comparison for each copy.
    In each further one of the ``rounds``, one member of every group is compared with one of every
    other group that it shares a token with.  Tokens of a single group are left out after each round.
    At last, what is still apart is compared as a whole.  More rounds change the cost, not the result.
    """
    close = may_link or (lambda one, two: F.lit(True))

    def across(rows: DataFrame) -> DataFrame:
        """Pairs of rows with a common token that different groups have and that may link."""
        a, b = (rows.select("token", *(F.col(c).alias(f"{c}_{x}") for c in ("id", "size", "mark", "component"))) for x in "ab")
        return (a.join(b, "token").filter("component_a < component_b").filter(close(F.col("mark_a"), F.col("mark_b")))
                .filter(100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
                .select("component_a", "component_b", F.col("id_a").alias("a"), F.col("id_b").alias("b")))

    # Sizes in one band are close enough to each other.
    band = F.floor(F.log(F.col("size").cast("double")) / float(-math.log(percent / 100)))
    open_posts = posts.withColumn("component", F.col("id")).withColumn("band", band)
    found = compared = None
    for turn in range(rounds):
        if turn:
            members = open_posts.groupBy("token", "component", "band").agg(
                F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "size", "mark")).alias("one"))
            pairs, groups = across(members.select("token", "component", "one.id", "one.size", "one.mark")), ["component_a", "component_b"]
        else:
            first = stored(open_posts.groupBy("token", "band").agg(F.min(F.struct("id", "size", "mark")).alias("first")), "first-of-token")
            pairs, groups = (open_posts.join(first, ["token", "band"]).filter("first.id <> id")
                             .filter(close(F.col("first.mark"), F.col("mark")))
                             .select("component", F.col("first.id").alias("a"), F.col("id").alias("b"))), ["component"]
        best = pairs.groupBy(*groups, "a", "b").count().groupBy(*groups).agg(F.max(F.struct("count", "a", "b")).alias("best"))
        nearest = stored(best.select("best.a", "best.b"), "nearest-pairs")
        links = verified(nearest)
        found = links if found is None else found.unionByName(links)
        compared = nearest if compared is None else compared.unionByName(nearest)
        labels = link_components(found).select("id", F.col("component").alias("group"))
        grouped = stored(open_posts.join(labels, "id", "left").withColumn("component", F.coalesce("group", "id")).drop("group"),
                         "grouped-postings")
        split = stored(grouped.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                       .filter("low < high").select("token"), "split-tokens")
        open_posts = stored(grouped.join(split, "token"), "open-postings")
    ends = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    left = across(open_posts).select(*ends).distinct().join(compared.select(*ends), ["a", "b"], "left_anti")
    return found.unionByName(verified(left))
