"""Exact top-k search by inner product: a Voronoi join.

All vectors are grouped by the nearest of a few pivots.  How many vectors a
group has, and how far they lie from its pivot, bounds their inner products with
a query from both sides.  Groups that can hold k better products rule out those
whose upper bound is lower, so each query is sent to the groups it needs only.
Groups are cut into parts of a bounded size, and queries into blocks, which are
solved one by one.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.session import stored

#: Pivots, chosen by a hash of the vectors' ids.
PIVOTS = 64
#: Vectors of a group, and queries, that meet in one task at most, on average.
PART, BLOCK = 8192, 2048


def _grouped(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """(id, vector, cell, distance): the nearest pivot of every vector."""
    norms = (pivots ** 2).sum(axis=1)

    def assign(frames):
        for frame in frames:
            if len(frame):
                x = np.stack(frame["vector"]).astype(np.float64)
                squares = norms - 2 * x @ pivots.T + (x ** 2).sum(axis=1)[:, None]
                cell = squares.argmin(axis=1)
                yield frame.assign(cell=cell.astype(np.int32), distance=np.linalg.norm(x - pivots[cell], axis=1))

    return vectors.mapInPandas(assign, "id long, vector array<long>, cell int, distance double")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, id, score): for every row of ``queries`` (id, vector) the
    ``k`` rows of ``vectors`` (id, vector), but for the one with its own id, of the
    largest inner product; all of them if there are fewer.

    Vectors are arrays of integers of one length, not null.  Ties go to the
    smaller id.  Ids are unique and not null.
    """
    spark = vectors.sparkSession
    chosen = vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOTS).select("vector").toPandas()["vector"]
    if not len(chosen):
        return spark.createDataFrame([], "query_id long, rank int, id long, score long")
    pivots = np.stack(chosen).astype(np.float64)
    cells = stored(_grouped(vectors, pivots), "cells")
    summary = cells.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("reach")).toPandas()  # a row a pivot
    cell, size, reach = (summary[c].to_numpy() for c in ("cell", "n", "reach"))
    parts = -(-size // PART)

    def route(frames):
        for frame in frames:
            if not len(frame):
                continue
            q = np.stack(frame["vector"]).astype(np.float64)
            middle, spread = q @ pivots[cell].T, np.linalg.norm(q, axis=1)[:, None] * reach
            low, high = middle - spread, middle + spread
            order = np.argsort(-low, axis=1)
            # The query itself may be one of the vectors counted.
            enough = (np.cumsum(size[order], axis=1) > k).argmax(axis=1)
            least = np.take_along_axis(low, order, axis=1)[np.arange(len(q)), enough]
            if size.sum() <= k:
                least[:] = -np.inf
            row, at = np.nonzero(high >= least[:, None] - 1e-6 * np.abs(least[:, None]) - 1)
            again = parts[at]
            row, at = np.repeat(row, again), np.repeat(at, again)
            part = np.arange(len(row)) - np.repeat(np.cumsum(again) - again, again)
            yield pd.DataFrame({"id": frame["id"].to_numpy()[row], "vector": frame["vector"].to_numpy()[row],
                                "cell": cell[at].astype(np.int32), "part": part.astype(np.int32)})

    blocks = 1 + queries.count() // BLOCK
    numbers = F.create_map(*[F.lit(int(x)) for pair in zip(cell, parts) for x in pair])
    sent = (queries.select("id", "vector").mapInPandas(route, "id long, vector array<long>, cell int, part int")
            .withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))))
    dealt = (cells.withColumn("part", F.pmod(F.xxhash64("id"), numbers[F.col("cell")]).cast("int"))
             .select("id", "vector", "cell", "part", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")).alias("block")))

    def solve(asked: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(there):
            return pd.DataFrame({"query_id": [], "id": [], "score": []})
        there = there.sort_values("id")
        ids, x, found = there["id"].to_numpy(), np.stack(there["vector"]), []
        for start in range(0, len(asked), 256):
            some = asked.iloc[start:start + 256]
            scores = np.stack(some["vector"]) @ x.T
            for query, row in zip(some["id"], scores):
                at = np.flatnonzero(ids != query)
                if len(at) > k:
                    least = np.partition(row[at], len(at) - k)[len(at) - k]
                    at = at[row[at] >= least]
                    at = at[np.argsort(-row[at], kind="stable")[:k]]
                found.append(pd.DataFrame({"query_id": query, "id": ids[at], "score": row[at]}))
        return pd.concat(found)

    keys = ["cell", "part", "block"]
    near = sent.groupBy(keys).cogroup(dealt.groupBy(keys)).applyInPandas(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def whole_vectors(table: DataFrame, column: str, scale: int) -> DataFrame:
    """``column`` as floor(scale * x) of every component, as an array of integers
    named vector; rows whose vector is null, empty or has a null or non-finite
    component are left out."""
    whole = F.transform(F.col(column), lambda x: F.floor(x.cast("double") * scale).cast("long"))
    bad = F.exists(F.col(column), lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.filter((F.size(F.coalesce(F.col(column), F.array())) > 0) & ~F.coalesce(bad, F.lit(True))).withColumn("vector", whole)
