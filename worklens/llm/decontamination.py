"""Benchmark decontamination: test items that are contained in documents.

A short item inside a long document leaves the similarity of the two near zero,
where MinHash finds nothing.  So items are partitioned by size, and for each
partition documents are cut into overlapping segments of a matching size.  An
item and a segment that holds it are similar, and share MinHash values: the
smallest shingle hash in each of a number of bins.  The shortest items have too few
shingles for that, so every shingle of a document is looked up among theirs.  What
shares one is compared exactly, item against whole document.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.words import chunks, hash_spans, plain, shingle_set, shingle_sets, word_bounds, ngrams

#: Bins of a MinHash signature.
BINS = 128
#: Items of at most so many shingles share one size partition, in which all shingles are looked up.
SMALLEST = 16
#: Characters of items that one pass over the documents looks for.
BLOCK_CHARS = 32_000_000

_END = np.uint64(0xFFFFFFFFFFFFFFFF)


def signatures(shingles: np.ndarray, group: np.ndarray, n_groups: int) -> tuple[np.ndarray, np.ndarray]:
    """The MinHash values of several groups of shingles, and the group of each value."""
    least = np.full(n_groups * BINS, _END)
    np.minimum.at(least, group * BINS + (shingles >> np.uint64(57)).astype(np.int64), shingles)
    filled = np.flatnonzero(least != _END)
    return least[filled], filled // BINS


class Items:
    """A block of test items, ready to be looked for."""

    def __init__(self, ids, texts, n: int):
        kept = [(k, s) for k, s in zip(ids, shingle_sets(plain(pa.array(texts, pa.string())), n)) if len(s)]
        self.n, self.ids, self.sets = n, [k for k, _ in kept], [s for _, s in kept]
        sizes = np.array([max(SMALLEST, 1 << (len(s) - 1).bit_length()) for s in self.sets], dtype=np.int64)
        self.parts = []
        for size in np.unique(sizes):
            of = np.flatnonzero(sizes == size)
            values, item = np.concatenate([self.sets[k] for k in of]), np.repeat(np.arange(len(of)), [len(self.sets[k]) for k in of])
            if size > SMALLEST:
                values, item = signatures(values, item, len(of))
            order = np.argsort(values)
            seen = np.zeros(1 << 20, dtype=bool)
            seen[(values & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
            self.parts.append((int(size), values[order], of[item[order]], seen))

    def candidates(self, shingles: np.ndarray) -> set[tuple[int, int, int]]:
        """(start, end, item) of every segment of ``shingles`` that shares a MinHash value with
        an item, and of every single shingle that one of the shortest items has."""
        found = set()
        for size, values, item, seen in self.parts:
            def look_up(wanted, bounds):
                known = np.flatnonzero(seen[(wanted & np.uint64((1 << 20) - 1)).astype(np.int64)])
                low, high = np.searchsorted(values, wanted[known]), np.searchsorted(values, wanted[known], "right")
                for k, a, b in zip(known[low < high], low[low < high], high[low < high]):
                    found.update((*bounds(int(k)), int(i)) for i in item[a:b])

            if size == SMALLEST:
                look_up(shingles, lambda k: (k, k + 1))
                continue
            at = np.arange(len(shingles)) // size
            for shift in (0, 1):  # segments of twice the size, starting at every multiple of it
                group = (at + shift) // 2
                least, segment = signatures(shingles, group, int(group[-1]) + 1)
                start = (2 * segment - shift) * size
                look_up(least, lambda k: (max(0, int(start[k])), int(start[k]) + 2 * size))
        return found

    def in_texts(self, texts: pa.Array, percent: int):
        """(row, item, shared shingles) for every item that a text contains."""
        for first, data, offsets in chunks(plain(texts)):
            starts, ends, rows = word_bounds(data, offsets)
            hashes = hash_spans(data, starts, ends)
            if not len(hashes):
                continue
            # Neighbours across two texts, or in a text of fewer words, make no shingle of either.
            runs = [ngrams(hashes[a:b], self.n) if b - a >= self.n else shingle_set(hashes[a:b], self.n)
                    for a, b in zip(rows[:-1], rows[1:])]
            bounds = np.cumsum([0, *map(len, runs)])
            pairs = set()
            for start, end, item in self.candidates(np.concatenate(runs)):
                # A segment may reach into the texts after the one it starts in.
                a = int(np.searchsorted(bounds, start, "right")) - 1
                b = int(np.searchsorted(bounds, end, "left"))
                pairs.update((row, item) for row in range(a, min(b, len(runs))))
            last, known = None, None
            for row, item in sorted(pairs):
                if row != last:
                    last, known = row, np.unique(runs[row])
                shared = len(np.intersect1d(self.sets[item], known, assume_unique=True))
                if 100 * shared >= percent * len(self.sets[item]):
                    yield first + row, item, shared


def _blocks(items: DataFrame):
    """The ids and texts of the items in blocks of a bounded size, as broadcast variables."""
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = 1 + chars // BLOCK_CHARS
    for k in range(count):
        rows = items.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == k).toArrow()
        yield items.sparkSession.sparkContext.broadcast((rows["item_id"].to_pylist(), rows["text"].to_pylist()))


def contained_items(documents: DataFrame, items: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, item_id, n_shared, n_shingles) for every row of ``documents``
    (doc_id, text) and of ``items`` (item_id, text) where the document holds at
    least ``percent`` % of the item's distinct n-word shingles.

    Words are runs of letters and digits in lower case.  A text of fewer than n
    words is one shingle, and matches only a text of the same words; null, empty
    and wordless texts match nothing.  Repeated items are reported each.  Items
    are looked for in blocks of a bounded size, one pass over the documents each.
    """
    def search(block):
        def run(batches):
            wanted = Items(*block.value, n)
            for batch in batches:
                found = list(wanted.in_texts(batch.column(1), percent))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([f[0] for f in found], pa.int64())),
                     pa.array([wanted.ids[f[1]] for f in found], pa.int64()), pa.array([f[2] for f in found], pa.int64()),
                     pa.array([len(wanted.sets[f[1]]) for f in found], pa.int64())],
                    ["doc_id", "item_id", "n_shared", "n_shingles"])
        return run

    result = None
    for block in _blocks(items):
        part = documents.select("doc_id", "text").mapInArrow(
            search(block), "doc_id long, item_id long, n_shared long, n_shingles long")
        result = part if result is None else result.unionByName(part)
    return result


def without_items(documents: DataFrame, items: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``documents``, with all their columns, that contain no item as
    ``contained_items`` finds them.  No row is shuffled."""
    at = documents.columns.index("text")

    def keep(block):
        def run(batches):
            wanted = Items(*block.value, n)
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                clean[[row for row, _, _ in wanted.in_texts(batch.column(at), percent)]] = False
                yield batch.filter(pa.array(clean))
        return run

    for block in _blocks(items):
        documents = documents.mapInArrow(keep(block), documents.schema)
    return documents
