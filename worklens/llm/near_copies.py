"""Near copies: documents whose word shingles overlap by a given share.

An exact set-similarity join.  Two sets that overlap enough share a token among
the first few of each, under any order of all tokens.  The order puts common
shingles last, which keeps boilerplate out of the compared prefixes.  Before whole
sets are compared, candidates must pass a test of about one bit for each shingle:
where an odd number of tokens falls into a cell in one set only, the sets differ.

Groups of copies are never expanded into all pairs: equal sets count as one, and
``links_among`` compares the rest group by group.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.llm.candidates import links_among, rows_of, shared_tokens
from worklens.llm.words import mix, ngrams, shingle_sets, slices, words
from worklens.operators.graph import link_components
from worklens.session import stored

#: Cells of the table that tells common shingles from rare ones.
CELLS = 1 << 20
#: At most so many cells are told to be common.
COMMON_CELLS = 1 << 17
#: Documents that are compared with the same one in one place.
PARTNERS = 1000


def common_cells(documents: DataFrame, n: int, lower: bool) -> np.ndarray:
    """How common shingles are, by cell of their hash: 0 for the rest, else the
    logarithm of the count.  The table has a fixed size whatever the corpus."""
    def count(batches):
        cells = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for _, hashes, _ in words(batch.column(0), lower):
                cells += np.bincount(ngrams(hashes, n) >> np.uint64(44), minlength=CELLS)
        often = np.flatnonzero(cells >= 16 + 4 * cells.mean())
        yield pa.RecordBatch.from_arrays([pa.array(often), pa.array(cells[often])], ["cell", "n"])

    found = (documents.select("text").mapInArrow(count, "cell long, n long").groupBy("cell")
             .agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "cell").limit(COMMON_CELLS).toPandas())
    level = np.zeros(CELLS, dtype=np.uint64)
    level[found["cell"].to_numpy()] = np.minimum(np.log2(found["n"].to_numpy(dtype=float) + 1), 63).astype(np.uint64)
    return level


def _least(size, percent: int):
    """The fewest tokens that a set of this size shares with any similar one."""
    return -(-percent * size // 100)


def _odd_cells(tokens: np.ndarray, bits: int) -> np.ndarray:
    """A bitmap of 2 ** bits cells: those that an odd number of tokens falls into."""
    counts = np.bincount((tokens & np.uint64((1 << bits) - 1)).view(np.int64), minlength=1 << bits)
    return np.packbits((counts & 1).astype(np.uint8))


def _apart(a: np.ndarray, b: np.ndarray) -> int:
    """The fewest tokens that only one of two sets has, by their odd cells."""
    if len(a) < len(b):
        a, b = b, a
    while len(a) > len(b):  # half as many cells hold the tokens of two each
        a = a[:len(a) // 2] ^ a[len(a) // 2:]
    return int(np.unpackbits(a ^ b).sum())


def _sketches(documents: DataFrame, n: int, percent: int, lower: bool) -> DataFrame:
    """Per document the size and digest of its set, its first tokens, and which cells an
    odd number of its tokens falls into: of 256 cells, and of as many as it has tokens."""
    level = documents.sparkSession.sparkContext.broadcast(common_cells(documents, n, lower))

    def sketch(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows = []
            for doc_id, tokens in zip(batch.column(0).to_pylist(), shingle_sets(batch.column(1), n, lower)):
                rank = level.value[tokens >> np.uint64(44)]
                one, two = mix(tokens), mix(tokens + np.uint64(1))
                first = np.sort((rank << np.uint64(58)) | (one >> np.uint64(6)))
                size = len(tokens)
                rows.append((doc_id, size, int(one.sum().view(np.int64)), int(two.sum().view(np.int64)),
                             first[:size - _least(size, percent) + 1].view(np.int64) if size else [],
                             _odd_cells(two, max(8, (size - 1).bit_length())).tobytes(), _odd_cells(two, 8).view(np.int64)))
            columns = list(zip(*rows)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64()),
                 pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.list_(pa.int64())),
                 pa.array(columns[5], pa.binary()), pa.array(columns[6], pa.list_(pa.int64()))],
                ["id", "size", "one", "two", "first", "cells", "odd"])

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "id long, size long, one long, two long, first array<long>, cells binary, odd array<long>")


def _may_link(percent: int):
    """A quick test of two documents by one token that both have.

    What stands before their first common token is not shared, and each cell that
    is odd in one set only takes a token that the other lacks.
    """
    def test(one: Column, two: Column) -> Column:
        sizes = one["size"] + two["size"]
        shared = F.least(one["size"] - one["place"], two["size"] - two["place"])
        apart = sum((F.bit_count(one["odd"][k].bitwiseXOR(two["odd"][k])) for k in range(4)), F.lit(0))
        return (shared * (100 + percent) >= percent * sizes) & (apart * (100 + percent) <= (100 - percent) * sizes)
    return test


def _seats(pairs: DataFrame) -> DataFrame:
    """(doc_id, seats): where the tokens of each document of the pairs (a, b) are needed.

    All partners of ``a`` sit together, at most about ``PARTNERS`` of them at one table, and ``a``
    itself once at each table, with null for ``b``.  So tokens travel once for nearly every pair.
    """
    pairs = stored(pairs.select("a", "b"), "compared-pairs")
    tables = pairs.groupBy("a").agg((F.count(F.lit(1)) / PARTNERS).cast("long").alias("more"))
    placed = pairs.join(tables, "a").select("a", F.pmod(F.xxhash64("b"), F.col("more") + 1).alias("table"), "b")
    hosts = placed.select("a", "table").distinct().select(F.col("a").alias("doc_id"), "a", "table", F.lit(None).cast("long").alias("b"))
    return stored(hosts.unionByName(placed.withColumn("doc_id", F.col("b"))).groupBy("doc_id").agg(
        F.collect_list(F.struct("a", "table", "b")).alias("seats")), "seats")


def _kept(seated: DataFrame, kind: str, test) -> DataFrame:
    """The pairs (a, b) whose packed token lists pass ``test(size_a, size_b, tokens_a, tokens_b)``,
    of the rows (seats, size, tokens)."""
    def keep(batches):
        host = None
        for batch in batches:
            partners, sizes, passed = batch.column(1).to_pylist(), batch.column(2).to_pylist(), np.zeros(len(batch), dtype=bool)
            for i, partner in enumerate(partners):
                tokens = np.frombuffer(batch.column(3)[i].as_buffer(), kind)
                if partner is None:
                    host = sizes[i], tokens.copy()
                else:
                    passed[i] = test(host[0], sizes[i], host[1], tokens)
            yield batch.select([0, 1]).filter(pa.array(passed))

    return (seated.select(F.inline("seats"), "size", "tokens").repartition("a", "table")
            .sortWithinPartitions("a", "table", F.asc_nulls_first("b"))
            .select("a", "b", "size", "tokens").mapInArrow(keep, "a long, b long"))


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def _links(pairs: DataFrame, sketches: DataFrame, documents: DataFrame, n: int, percent: int, lower: bool) -> DataFrame:
    """The pairs (a, b) that are similar indeed."""
    def may(size_a, size_b, a, b):
        return _apart(a, b) * (100 + percent) <= (100 - percent) * (size_a + size_b)

    def are(size_a, size_b, a, b):
        shared = _overlap(a, b)
        return 100 * shared >= percent * (size_a + size_b - shared)

    def sets(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            found = list(shingle_sets(batch.column(1), n, lower))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, found), pa.int64()), pa.array([x.tobytes() for x in found], pa.binary())],
                ["seats", "size", "tokens"])

    lists = sketches.select(F.col("id").alias("doc_id"), "size", F.col("cells").alias("tokens"))
    seats = _seats(pairs)
    likely = _kept(rows_of(lists, seats), "u1", may)
    seats = _seats(likely)
    whole = rows_of(documents.select("doc_id", "text"), seats).select("seats", "text").mapInArrow(
        sets, StructType([seats.schema["seats"], *lists.schema.fields[1:]]))
    return stored(_kept(whole, "<u8", are), "similar-pairs")


def near_copies(documents: DataFrame, n: int = 5, percent: int = 80, lower: bool = True) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``documents``
    (doc_id, text; other columns are ignored).

    Two documents are linked when their sets of distinct n-word shingles share
    at least ``percent`` % of their union; ``component_id`` is the smallest
    doc_id that links reach, the document's own if there is none.  A text of
    fewer than n words is one shingle.  A null, empty or blank text has none and
    is linked with nothing.  ``doc_id`` must be unique and not null.  With
    ``lower``, A-Z count as a-z.
    """
    rows = stored(_sketches(documents, n, percent, lower), "shingle-sketches")
    digests = rows.filter("size > 0").select("id", "size", "one", "two")
    equal = stored(digests.groupBy("size", "one", "two").agg(F.min("id").alias("a")), "distinct-sets")
    copies = digests.join(equal, ["size", "one", "two"]).filter("id <> a").select("a", F.col("id").alias("b"))

    tokens = rows.join(equal.select(F.col("a").alias("id")), "id").select("id", F.posexplode("first").alias("place", "token"))
    posts = stored(shared_tokens(tokens).join(rows.select("id", "size", "odd"), "id").select(
        "token", "id", "size", F.struct("size", "place", "odd").alias("mark")), "shared-postings")
    links = copies.unionByName(links_among(posts, percent, lambda pairs: _links(pairs, rows, documents, n, percent, lower),
                                             _may_link(percent)))
    return (rows.select("id", "size").join(link_components(links), "id", "left")
            .select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))
