"""How the vocabulary of each source differs from that of its language.

The terms of a corpus are counted by single-pass in-memory indexing: a task counts
in memory until its block is full, then writes the block as a run in the order of
terms, cut by a hash of the term.  The runs of one hash shard are merged through a
heap into the frequencies of its terms.  Sources are then compared on smoothed
frequencies, in whole numbers throughout.
"""

import heapq
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.words import chunks, hash_spans, slices
from worklens.session import stored

#: Entries (term, source) that a task counts in memory before it writes them out.
BLOCK = 1_000_000
#: Runs merged at a time.
FAN_IN = 64
#: Frequencies are told in parts of so many.
SCALE = 1_000_000_000

_LETTER = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All terms of a slice of texts, given as bytes and offsets, and the text of each."""
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = _LETTER[data]
    starts = inside[1:-1] & ~inside[:-2]
    edges = offsets[1:-1][offsets[1:-1] < len(data)]
    starts[edges] = inside[1:-1][edges]
    letters = np.flatnonzero(inside[1:-1])
    begins = np.flatnonzero(starts)
    bounds = np.append(np.searchsorted(letters, begins), len(letters)).astype(np.int64)
    terms = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(bounds), pa.py_buffer(_LOWER[data[letters]]))
    return terms, np.searchsorted(offsets, begins, "right") - 1


def _counted(texts: pa.Array, groups: np.ndarray):
    """Tables (group, term, documents, occurrences) of the slices of ``texts``; ``groups`` has a number for each text."""
    for first, data, offsets in chunks(texts):
        terms, of_text = _terms(data, offsets)
        coded = terms.dictionary_encode()
        width = len(coded.dictionary)
        if not width:
            continue
        pairs, times = np.unique(of_text * width + coded.indices.to_numpy(), return_counts=True)
        text, term = np.divmod(pairs, width)
        keys, where = np.unique(groups[first + text] * width + term, return_inverse=True)
        yield pa.table({"group": keys // width, "term": coded.dictionary.take(pa.array(keys % width)),
                        "documents": np.bincount(where), "occurrences": np.bincount(where, times).astype(np.int64)})


def _run(block: list, names: list, shards: int) -> pa.RecordBatch:
    """The counts of a block as one run: a row for each shard and language, in the order of terms, then sources."""
    counts = pa.concat_tables(block).combine_chunks()
    coded = counts["term"].combine_chunks().dictionary_encode()
    term, width = coded.dictionary, len(coded.dictionary)
    keys, where = np.unique(counts["group"].to_numpy() * width + coded.indices.to_numpy(), return_inverse=True)
    documents, occurrences = (np.bincount(where, counts[c].to_numpy()).astype(np.int64) for c in ("documents", "occurrences"))
    group, code = np.divmod(keys, width)
    # Hashing takes many times the memory of the text, so a slice of the terms is hashed at a time.
    shard = np.concatenate([hash_spans(data, bounds[:-1], bounds[1:]) % np.uint64(shards) for _, data, bounds in chunks(term)])[code]
    # Languages and sources are sorted by rank; their names come back at the end.
    (langs, lang), (sources, source) = (np.unique(np.array(column, dtype=object), return_inverse=True) for column in zip(*names))
    keys = pa.table({"shard": shard.astype(np.int32), "lang": lang.astype(np.int32)[group], "term": term.take(pa.array(code)), "source": source.astype(np.int32)[group]})
    order = pc.sort_indices(keys, [(c, "ascending") for c in keys.column_names])
    shard, lang, source = (keys[c].to_numpy()[order] for c in ("shard", "lang", "source"))
    first = np.flatnonzero((np.diff(shard, prepend=-1) != 0) | (np.diff(lang, prepend=-1) != 0))
    ends = pa.array(np.append(first, len(order)), pa.int32())
    columns = (term.take(pa.array(code[order])).cast(pa.string()), pa.array(sources, pa.string()).take(pa.array(source)),
               pa.array(documents[order]), pa.array(occurrences[order]))
    return pa.RecordBatch.from_arrays(
        [pa.array(shard[first]), pa.array(langs, pa.string()).take(pa.array(lang[first])), *(pa.ListArray.from_arrays(ends, c) for c in columns)],
        ["shard", "lang", "terms", "sources", "documents", "occurrences"])


def _runs(documents: DataFrame, shards: int) -> DataFrame:
    """(shard, lang, terms, sources, documents, occurrences): the runs of all blocks."""
    def index(batches):
        names, block, size = {}, [], 0
        for batch in (part for whole in batches for part in slices(whole, 0)):
            pairs = zip(*(pc.fill_null(batch.column(k), "").to_pylist() for k in (1, 2)))
            groups = np.array([names.setdefault(pair, len(names)) for pair in pairs], dtype=np.int64)
            for counts in _counted(batch.column(0), groups):
                block.append(counts)
                size += len(counts)
                if size >= BLOCK:
                    yield _run(block, list(names), shards)
                    block, size = [], 0
        if block:
            yield _run(block, list(names), shards)

    return documents.select("text", "lang", "source").mapInArrow(
        index, "shard int, lang string, terms array<string>, sources array<string>, documents array<long>, occurrences array<long>")


def merged(runs: list) -> list:
    """One run of several, each a list of (term, source, documents, occurrences) in order."""
    result, term, source = [], None, None
    for entry in heapq.merge(*runs):
        if entry[0] == term and entry[1] == source:
            _, _, docs, times = result[-1]
            result[-1] = (term, source, docs + entry[2], times + entry[3])
        else:
            result.append(entry)
            term, source = entry[:2]
    return result


def frequencies(documents: DataFrame, least: int = 10) -> DataFrame:
    """(lang, term, sources, counts, total): how often each source uses the terms that at least
    ``least`` documents of a language have.

    A term is a run of letters A-Z, in lower case, and of characters beyond ASCII.
    A null text, lang or source counts as empty.
    """
    shards = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def merge(batches):
        # Rows come in the order of shards and languages.
        parts = ((batch.column(0)[k].as_py(), batch.column(1)[k].as_py(),
                  list(zip(*(column[k].values.to_numpy(zero_copy_only=False).tolist() for column in batch.columns[2:]))))
                 for batch in batches for k in range(len(batch)))
        for (_, lang), group in groupby(parts, key=itemgetter(0, 1)):
            runs = []
            for _, _, run in group:
                runs.append(run)
                if len(runs) == FAN_IN:
                    runs = [merged(runs)]
            kept = []
            for term, entries in groupby(merged(runs), key=itemgetter(0)):
                _, sources, docs, times = zip(*entries)
                if sum(docs) >= least:
                    kept.append((lang, term, sources, times, sum(times)))
            for at in range(0, len(kept), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*kept[at:at + 10_000])],
                                                 ["lang", "term", "sources", "counts", "total"])

    return (_runs(documents, shards).repartition(shards, "shard").sortWithinPartitions("shard", "lang")
            .mapInArrow(merge, "lang string, term string, sources array<string>, counts array<long>, total long"))


def _share(count: str, size: str) -> str:
    """SQL for 1 + SCALE * (count + 2) div size, in steps that 64 bits can hold."""
    parts, left = "0L", f"({count} + 2L)"
    for _ in range(3):
        parts, left = f"({parts} * 1000L + {left} * 1000L div {size})", f"({left} * 1000L % {size})"
    return f"1L + {parts}"


def _apart(p: str, q: str) -> str:
    """SQL for how far two shares lie apart."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _shared_terms(shares: DataFrame) -> DataFrame:
    """(lang, one, two, value): what the terms that two sources both use add to their
    distance, over what counts already if each is compared with an unused term."""
    def apart(p, q):
        return (p - q) * (p - q) // (p + q)

    def correct(batches):
        sums = {}

        def emitted():
            rows = list(zip(*((*key, value) for key, value in sums.items())))
            sums.clear()
            return pa.RecordBatch.from_arrays([pa.array(list(c)) for c in rows], ["lang", "one", "two", "value"])

        for batch in batches:
            entries = batch.column(1)
            bounds = entries.offsets.to_numpy().astype(np.int64)
            lang, source = (c.dictionary_encode() for c in (batch.column(0), entries.values.field(0)))
            p, rest = (entries.values.field(k).to_numpy() for k in (1, 2))
            langs, names = lang.dictionary.to_pylist(), source.dictionary.to_pylist()
            code, of_term = source.indices.to_numpy().astype(np.int64), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            lang = lang.indices.to_numpy().astype(np.int64)[of_term]
            begin = bounds[of_term]
            at = np.arange(bounds[0], bounds[-1])
            pairs_before = np.append(0, np.cumsum(at - begin))
            first = 0
            while first < len(at):
                # Pair so many entries with those before them in their term that memory stays bounded.
                last = max(first + 1, int(np.searchsorted(pairs_before, pairs_before[first] + BLOCK, "right")) - 1)
                n = at[first:last] - begin[first:last]
                two = np.repeat(at[first:last], n)
                one = two - 1 - (np.arange(len(two)) - np.repeat(np.cumsum(n) - n, n))
                value = apart(p[one], p[two]) - apart(p[one], rest[two]) - apart(rest[one], p[two]) + apart(rest[one], rest[two])
                key = (np.repeat(lang[first:last], n) * len(names) + code[one]) * len(names) + code[two]
                order = np.argsort(key, kind="stable")
                starts = np.flatnonzero(np.diff(key[order], prepend=-1))
                for k, total in zip(key[order][starts].tolist(), np.add.reduceat(value[order], starts).tolist() if len(starts) else ()):
                    rank, b = divmod(k, len(names))
                    pair = (langs[rank // len(names)], names[rank % len(names)], names[b])
                    sums[pair] = sums.get(pair, 0) + total
                first = last
                if len(sums) >= BLOCK:
                    yield emitted()
        if sums:
            yield emitted()

    return shares.mapInArrow(correct, "lang string, one string, two string, value long")


def source_divergence(documents: DataFrame, least: int = 10, ranks: int = 10) -> DataFrame:
    """How far apart the sources of each language are, and which terms tell each from its language.

    ``documents`` has text, lang and source.  Each source gives every term of
    ``frequencies`` a share of at least 1 in a billion.  Returns lang, source, part,
    item, value and rank: part ``pair`` has every other source of the language, with the
    summed distance (p - q)^2 / (p + q) of their shares, the farthest first; part
    ``term`` has the ``ranks`` terms that the source uses more than its language does.
    Ties go to the smaller item.  Repeated rows count as often as they occur; an empty
    table gives no rows.
    """
    terms = stored(frequencies(documents, least), "term-frequencies")
    groups = documents.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    entries = terms.select("lang", "term", "total", F.explode(F.arrays_zip("sources", "counts")).alias("entry")).select(
        "lang", "term", "total", "entry.sources", "entry.counts").withColumnsRenamed({"sources": "source", "counts": "n"})
    of_source = entries.groupBy("lang", "source").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("used"))
    of_lang = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("total").alias("total"))
    sized = groups.join(of_source, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0, ["n", "used", "terms", "total"])
    # Without terms nothing is compared, so any size will do.
    sources = stored(sized.select("lang", "source", "used", "terms", F.expr("greatest(n + 2 * terms, 1)").alias("size"),
                                  F.expr("greatest(total + 2 * terms, 1)").alias("lang_size")).withColumn(
                                      "rest", F.expr(_share("0L", "size"))), "source-sizes")

    shares = stored(entries.join(sources, ["lang", "source"]).select(
        "lang", "term", "source", F.expr(_share("n", "size")).alias("p"), "rest", F.expr(_share("total", "lang_size")).alias("q")), "term-shares")
    telling = shares.filter("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_apart("p", "q")).alias("value"))

    # Each source's own terms against a source without them, by how many terms have one share.
    others = sources.select("lang", F.col("source").alias("other"), F.col("rest").alias("other_rest"))
    own = (shares.groupBy("lang", "source", "p").count().join(others, "lang").filter("source <> other")
           .groupBy("lang", F.least("source", "other").alias("one"), F.greatest("source", "other").alias("two"))
           .agg(F.sum(F.expr(f"count * {_apart('p', 'other_rest')}")).alias("value")))
    both = _shared_terms(shares.groupBy("lang", "term").agg(
        F.sort_array(F.collect_list(F.struct("source", "p", "rest"))).alias("entries")).select("lang", "entries"))
    one, two = (sources.select("lang", "terms", *(F.col(c).alias(f"{c}_{x}") for c in ("source", "used", "rest"))) for x in "ab")
    unused = one.join(two.drop("terms"), "lang").filter("source_a < source_b").select(
        "lang", F.col("source_a").alias("one"), F.col("source_b").alias("two"),
        F.expr(f"(terms - used_a - used_b) * {_apart('rest_a', 'rest_b')}").alias("value"))
    pairs = stored(unused.unionByName(own).unionByName(both).groupBy("lang", "one", "two").agg(F.sum("value").alias("value")), "source-pairs")
    apart = pairs.select("lang", F.col("one").alias("source"), F.lit("pair").alias("part"), F.col("two").alias("item"), "value").unionByName(
        pairs.select("lang", F.col("two").alias("source"), F.lit("pair").alias("part"), F.col("one").alias("item"), "value"))

    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return apart.withColumn("rank", ranked).unionByName(telling.withColumn("rank", ranked).filter(F.col("rank") <= ranks))
