"""Repeated passages: words inside any run of N words that also occurs elsewhere.

The search compares symbols instead of all runs of words.  Recompression turns
a text into ever longer symbols: each round names every short run of one
repeated symbol and every pair of neighbours that a coin toss on their names
picks.  A name is a hash of what it stands for, so all tasks give equal strings
equal names without sharing a table, and every merge depends on a few nearby
words only.  Equal passages are therefore cut alike, but for a known margin at
their ends, and each run of N words can be filed under one symbol cut that lies
inside this margin.  Runs filed under a cut that occurs once are unique; only
the others are compared, as whole blocks first and word run by word run where
two blocks agree in part.
"""

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.words import BASE, INVERSE, mix, ngrams, powers, words
from worklens.session import stored

_END = np.uint64(0xFFFFFFFFFFFFFFFF)


def rounds(window: int) -> tuple[list[int], int]:
    """The longest run to name in each round, and how many words on either side
    decide whether symbols are cut at a place.

    As many rounds as leave at least one such place inside every window.
    """
    runs, margin, seen, longest = [], 1, 1, 1
    while True:
        run = max(2, longest)
        at = run + seen
        if 2 * at + 2 * run > window:
            return runs, margin
        runs.append(run)
        margin, seen, longest = at, run + at, 2 * run


def _merged(names, starts, lengths, joined, salt):
    """Join each symbol marked in ``joined`` to the one before it."""
    first = np.flatnonzero(~joined)
    order = np.arange(len(names)) - np.repeat(first, np.diff(np.append(first, len(names))))
    weight = mix(names + order.astype(np.uint64) * BASE)
    total = np.add.reduceat(weight, first)
    size = np.add.reduceat(lengths, first)
    alone = size == lengths[first]
    return np.where(alone, names[first], mix(total + salt)), starts[first], size


def cuts(hashes: np.ndarray, rows: np.ndarray, runs: list[int]) -> np.ndarray:
    """The words at which a symbol starts after all rounds; ``rows`` are the
    first words of the texts, which no symbol crosses."""
    edge = np.zeros(len(hashes) + 1, dtype=bool)
    edge[rows] = True
    names, starts, lengths = hashes, np.arange(len(hashes)), np.ones(len(hashes), dtype=np.int64)
    for k, run in enumerate(runs):
        same = np.zeros(len(names), dtype=bool)
        same[1:] = (names[1:] == names[:-1]) & ~edge[starts[1:]]
        first = np.flatnonzero(~same)
        total = np.add.reduceat(lengths, first)
        same &= np.repeat(total <= run, np.diff(np.append(first, len(names))))
        names, starts, lengths = _merged(names, starts, lengths, same, np.uint64(2 * k + 1))
        coin = (mix(names + np.uint64(k)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(names), dtype=bool)
        pair[1:] = ~coin[:-1] & coin[1:] & ~edge[starts[1:]] & (lengths[1:] + lengths[:-1] <= 2 * run)
        names, starts, lengths = _merged(names, starts, lengths, pair, np.uint64(2 * k + 2))
    return starts


def blocks(hashes: np.ndarray, rows: np.ndarray, window: int):
    """Runs of ``window`` words, filed under symbol cuts: for each block of
    neighbouring runs with the same cut its key, a hash of all its words, its
    first run and the number of runs."""
    runs, margin = rounds(window)
    n = len(hashes) - window + 1
    if n <= 0:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 2
    value = np.full(len(hashes) + 1, _END)
    at = cuts(hashes, rows, runs)
    at = at[(at >= margin) & (at <= len(hashes) - margin)]
    value[at] = np.minimum(ngrams(hashes, 2 * margin)[at - margin], _END - np.uint64(1))
    # The smallest value among the places margin .. window - margin of each run, the first of equals.
    least, place = value[margin:], np.arange(margin, len(value))
    width, reach = 1, window - 2 * margin + 1
    while width < reach:
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        least, place = np.where(later, least[step:], least[:-step]), np.where(later, place[step:], place[:-step])
        width += step
    least, place = least[:n], place[:n]
    whole = np.ones(n, dtype=bool)  # runs that do not cross from one text to the next
    for edge in rows[1:-1]:
        whole[max(0, edge - window + 1):edge] = False
    new = np.ones(n, dtype=bool)
    new[1:] = (place[1:] != place[:-1]) | ~whole[:-1]
    new |= ~whole
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, n))
    kept = whole[first]
    first, count = first[kept], count[kept]
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * powers(BASE, len(hashes)), out=sums[1:])
    span = (sums[first + count + window - 1] - sums[first]) * powers(INVERSE, len(hashes))[first]
    return least[first], mix(span + mix((place[first] - first).astype(np.uint64) * BASE + count.astype(np.uint64))), first, count


_BLOCK = "doc_id long, key long, span long, start long, runs long"


def _filed(documents: DataFrame, window: int) -> DataFrame:
    def file(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, hashes, rows in words(batch.column(1)):
                key, span, first, count = blocks(hashes, rows, window)
                text = np.searchsorted(rows, first, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + text], pa.int64()), pa.array(key.view(np.int64)), pa.array(span.view(np.int64)),
                     pa.array(first - rows[text]), pa.array(count)], ["doc_id", "key", "span", "start", "runs"])

    return documents.select("doc_id", "text").mapInArrow(file, _BLOCK)


def _single_runs(documents: DataFrame, found: DataFrame, window: int) -> DataFrame:
    """Every run of words in the given blocks, by its hash."""
    def runs(batches):
        for batch in batches:
            lists = batch.column(2).to_pylist()
            for row, hashes, rows in words(batch.column(1)):
                for k in range(len(rows) - 1):
                    each = ngrams(hashes[rows[k]:rows[k + 1]], window).view(np.int64)
                    for block in lists[row + k]:
                        at = np.arange(block["start"], block["start"] + block["runs"])
                        yield pa.RecordBatch.from_arrays(
                            [pa.repeat(batch.column(0)[row + k], len(at)), pa.repeat(pa.scalar(block["key"], pa.int64()), len(at)),
                             pa.array(each[at]), pa.array(at)], ["doc_id", "key", "run", "start"])

    wanted = found.groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "runs")).alias("blocks"))
    return documents.select("doc_id", "text").join(wanted, "doc_id").select("doc_id", "text", "blocks").mapInArrow(
        runs, "doc_id long, key long, run long, start long")


def repeated_runs(documents: DataFrame, window: int) -> DataFrame:
    """(doc_id, start, runs): the runs of ``window`` words starting at word
    ``start`` and the ``runs - 1`` words after it all occur elsewhere too."""
    filed = stored(_filed(documents, window), "filed-runs")
    keys = stored(filed.groupBy("key").agg(F.count("*").alias("n"), F.min("span").alias("low"), F.max("span").alias("high"))
                  .filter("n > 1").select("key", (F.col("low") == F.col("high")).alias("alike")), "repeated-symbols")
    shared = stored(filed.join(keys, "key"), "shared-blocks")
    mixed = shared.filter("not alike")
    spans = stored(mixed.groupBy("key", "span").agg(
        F.count("*").alias("n"), F.min(F.struct("doc_id", "start", "runs")).alias("first")), "distinct-blocks")
    known = mixed.join(spans.filter("n > 1").select("key", "span"), ["key", "span"])
    single = stored(_single_runs(documents, spans.select("first.*", "key"), window), "single-runs")
    again = stored(single.groupBy("key", "run").count().filter("count > 1").select("key", "run"), "repeated-runs")
    return (shared.filter("alike").select("doc_id", "start", "runs")
            .unionByName(known.select("doc_id", "start", "runs"))
            .unionByName(single.join(again, ["key", "run"]).select("doc_id", "start", F.lit(1).cast("long").alias("runs"))))


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """(doc_id, text, n_words, n_removed) for every row of ``documents``
    (doc_id, text; other columns are ignored).

    A word is removed if it lies in a run of ``window`` words whose sequence also
    starts anywhere else, in the same text or another; all copies go.  Runs are
    judged on the input.  The kept words are joined by one space.  A null text
    has no words; texts shorter than ``window`` stay whole.  ``doc_id`` must be
    unique and not null.
    """
    def cut(batches):
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, found in zip(batch.column(1), batch.column(2)):
                # Splits at the same six characters as the word hashes.
                parts = (text.as_buffer().to_pybytes() if text.is_valid else b"").split()
                gone = 0
                if found.is_valid:
                    runs = np.array([(x["start"], x["runs"]) for x in found.as_py()])
                    change = np.zeros(len(parts) + 1, dtype=np.int64)
                    np.add.at(change, runs[:, 0], 1)
                    np.add.at(change, runs.sum(axis=1) + window - 1, -1)
                    keep = np.cumsum(change)[:-1] == 0
                    gone = len(parts) - int(keep.sum())
                    sizes.append(len(parts))
                    parts = list(compress(parts, keep.tolist()))
                else:
                    sizes.append(len(parts))
                texts.append(b" ".join(parts))
                removed.append(gone)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                ["doc_id", "text", "n_words", "n_removed"])

    found = repeated_runs(documents, window).groupBy("doc_id").agg(F.collect_list(F.struct("start", "runs")).alias("found"))
    return documents.select("doc_id", "text").join(found, "doc_id", "left").mapInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long")
