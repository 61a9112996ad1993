"""Connected components, and incident clusters: work items linked by shared
tickets or shared interface documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.session import stored


def item_links(work_items: DataFrame) -> DataFrame:
    """(id, key) memberships: each id with every ticket and interface document
    it appears with (keys are prefixed by kind, so values never collide)."""
    rows = work_items.filter(F.col("id").isNotNull())
    tickets = rows.filter(F.col("ticket").isNotNull()).select(
        "id", F.concat(F.lit("t:"), F.col("ticket")).alias("key"))
    docs = rows.filter(F.col("idoc_sd_document").isNotNull()).select(
        "id", F.concat(F.lit("d:"), F.col("idoc_sd_document")).alias("key"))
    return tickets.unionByName(docs).distinct()


def _followed(parents: DataFrame) -> DataFrame:
    """Replace every parent by the end of its chain of parents.

    ``parents`` (id, root) names a smaller id for each id, so there is no
    cycle; following all pointers at once halves every chain, whatever its length.
    """
    while True:
        up = parents.select(F.col("id").alias("root"), F.col("root").alias("next"))
        parents = stored(parents.join(up, "root", "left").select(
            "id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "followed-links")
        if parents.filter("moved").isEmpty():
            return parents.select("id", "root")
        parents = parents.select("id", "root")


def link_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id that a link (a, b) joins to another id:
    ``component`` is the smallest id that links reach from it.

    Each round points every id at its smallest smaller neighbour, follows the
    pointers to their ends and contracts the links to what is left between
    those ends.  Links with a null end and links of an id to itself count for
    nothing.  Each round's tables are stored, so Spark knows their sizes and joins
    without a shuffle once few links are left.
    """
    edges = stored(links.filter("a <> b").select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    labels = edges.select(F.col("high").alias("id"), F.col("high").alias("component")).limit(0)
    while not edges.isEmpty():
        roots = _followed(stored(edges.groupBy(F.col("high").alias("id")).agg(F.min("low").alias("root")), "nearest-links"))
        moved = labels.join(roots.withColumnRenamed("id", "component"), "component", "left").select(
            "id", F.coalesce("root", "component").alias("component"))
        labels = stored(moved.unionByName(roots.withColumnRenamed("root", "component")), "labels")
        high = roots.select(F.col("id").alias("high"), F.col("root").alias("a"))
        low = roots.select(F.col("id").alias("low"), F.col("root").alias("b"))
        left = edges.join(high, "high").join(low, "low", "left").select("a", F.coalesce("b", "low").alias("b"))
        edges = stored(left.filter("a <> b").select(
            F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "links")
    ends = labels.select(F.col("component").alias("id"), "component").distinct()
    return labels.unionByName(ends)


def incident_clusters(work_items: DataFrame) -> DataFrame:
    """One row per non-null id: cluster_id (smallest id of its cluster in
    string order) and cluster_size (ids in the cluster).

    Ids that share a ticket or document are linked to the smallest of them,
    never to each other, so a key held by many ids costs one link for each.
    """
    nodes = work_items.filter(F.col("id").isNotNull()).select("id").distinct()
    keys = item_links(work_items)
    smallest = keys.groupBy("key").agg(F.min("id").alias("a"))
    found = link_components(keys.join(smallest, "key").select("a", F.col("id").alias("b")))
    labels = nodes.join(found, "id", "left").select("id", F.coalesce("component", "id").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("id", "cluster_id", F.col("cluster_size").cast("bigint"))
