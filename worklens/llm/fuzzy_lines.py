"""Fuzzy line deduplication: of lines that say nearly the same, one stays.

Lines are compared in lower case without punctuation.  Equal ones count as one.
The others are candidates if they share a token, which makes finding them a join.
A token is made of several MinHash values of a line's words, so lines that have
most of their text in common nearly always share one of their tokens, and others
hardly ever do.  Words that the whole corpus is full of tell little about a line and
count only where it has no others.  Candidates are linked if their edit similarity is high.
"""

from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.candidates import links_among
from worklens.llm.edits import within
from worklens.llm.near_copies import common_cells
from worklens.llm.words import BASE, hash_spans, mix, ngrams, plain, slices, word_bounds
from worklens.operators.graph import link_components
from worklens.session import stored

#: Tokens of a line, and the MinHash values that each is made of.
TOKENS, VALUES = 16, 4
#: Bytes from which on a word counts twice, and four times, as much as a short one.
LONG = (4, 6)
#: A rare word counts 2 ** RARE times as much as one that the corpus is full of.
RARE = 8
#: Words hashed at once, so that they stay in the processor's cache; a longer line is hashed alone.
BLOCK = 1 << 13
#: What is looked for in a second pass is marked in a bitmap of 2 ** CELLS bits (8 MB).
CELLS = 26

_FACTORS = mix(np.arange(1, TOKENS * VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(words: np.ndarray, sizes: np.ndarray, first: np.ndarray, level: np.ndarray) -> np.ndarray:
    """The tokens of every line (32 bits each, a row for each line), from
    the hashes and sizes of all words; ``first`` has the first word of every line and
    ``level`` is what ``common_cells`` gives for single words."""
    # A halved hash is the smallest of its line twice as often.  Long words hold more
    # of the text, and fewer lines have them by chance.
    halved = np.searchsorted(LONG, sizes, "right").astype(np.uint64)
    halved += np.uint64(RARE) * (level[ngrams(words, 1) >> np.uint64(44)] == 0)
    tokens = np.zeros((len(first), TOKENS), dtype=np.uint32)
    ends = np.append(first[1:], len(words))
    low = 0
    while low < len(first):
        high = max(low + 1, int(np.searchsorted(ends, first[low] + BLOCK, "right")))
        part, at = slice(first[low], ends[high - 1]), first[low:high] - first[low]
        least, scaled = np.empty((TOKENS * VALUES, high - low), dtype=np.uint64), np.empty_like(words[part])
        for k, factor in enumerate(_FACTORS):
            np.multiply(words[part], factor, out=scaled)
            np.right_shift(scaled, halved[part], out=scaled)
            np.minimum.reduceat(scaled, at, out=least[k])
        token = np.zeros((TOKENS, high - low), dtype=np.uint64)
        for k in range(VALUES):
            token = mix(token + least[k::VALUES])
        tokens[low:high] = (token >> np.uint64(32)).T
        low = high
    return tokens


def _edges(texts: pa.Array):
    """The plain texts' bytes, where texts begin, and where lines begin (and the last ones end);
    and of each line that is not empty the row of its text and its number there."""
    flat = plain(texts)
    offsets = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset:flat.offset + len(flat) + 1]
    data = np.frombuffer(flat.buffers()[2], dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    breaks = np.flatnonzero(data == 10) + 1
    edges = np.unique(np.concatenate([offsets, breaks]))
    row = np.searchsorted(offsets, edges[:-1], "right") - 1
    number = np.searchsorted(breaks, edges[:-1], "right") - np.searchsorted(breaks, offsets[row], "right")
    return data, offsets, edges, row, number


def _hashed_lines(texts: pa.Array, level: np.ndarray):
    """(row, line number, hash, tokens, bytes) of every line with a word, as arrays."""
    data, offsets, edges, row, number = _edges(texts)
    starts, ends, _ = word_bounds(data, offsets)
    if not len(starts):
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), np.zeros((0, TOKENS), np.uint32), none
    words = hash_spans(data, starts, ends)
    line = np.searchsorted(edges, starts, "right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    order = np.arange(len(words)) - np.repeat(first, np.diff(np.append(first, len(words))))
    whole = mix(np.add.reduceat(mix(words + order.astype(np.uint64) * BASE), first))
    size = np.add.reduceat(ends - starts + 1, first) - 1
    return row[line[first]], number[line[first]], whole, sketches(words, ends - starts, first, level), size


def _found(documents: DataFrame) -> DataFrame:
    """Every line with a word: (doc_id, line, id, size, tokens); equal lines have one id."""
    level = documents.sparkSession.sparkContext.broadcast(common_cells(documents, 1, True))  # of fixed size

    def find(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            row, number, whole, tokens, size = _hashed_lines(batch.column(1), level.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(number, pa.int32()), pa.array(whole.view(np.int64)),
                 pa.array(size, pa.int32()), pa.array([x.tobytes() for x in tokens], pa.binary())],
                ["doc_id", "line", "id", "size", "tokens"])

    return documents.select("doc_id", "text").mapInArrow(find, "doc_id long, line int, id long, size int, tokens binary")


def _cell(token):
    """A token's place among 2 ** CELLS, of numpy arrays and of columns of positive longs."""
    return (token % 2**32 + (token - token % 2**32) / 2**32 * 0x9E3779B1) % 2**CELLS


def _place(doc_id, line):
    """A line's place among 2 ** CELLS, of numpy arrays and of columns."""
    return (doc_id % 2**CELLS * 0x9E3779B1 + line * 0x85EBCA6B) % 2**CELLS


def _bitmap(cells: DataFrame):
    """A broadcast bitmap of the given cells (cell, from 0): of fixed size, at most
    2 ** (CELLS - 15) rows of 4 KB."""
    parts = cells.groupBy(F.shiftright("cell", 15).alias("part")).agg(F.bitmap_construct_agg(F.col("cell") % 2**15).alias("bits")).collect()
    bitmap = np.zeros((2**(CELLS - 15), 2**12), dtype=np.uint8)
    for row in parts:
        bitmap[row.part] = np.frombuffer(row.bits, dtype=np.uint8)
    return cells.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _is_set(bitmap: np.ndarray, cell: np.ndarray) -> np.ndarray:
    return (bitmap[cell >> 3] >> (cell & 7) & 1).astype(bool)


def _tokens(lines: DataFrame, wanted) -> DataFrame:
    """(token, id, size): the tokens of every distinct line whose cell is set in
    ``wanted``, a broadcast bitmap."""
    def spread(batches):
        for batch in batches:
            tokens = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)
            for k in range(TOKENS):
                token = tokens[:, k] + (np.int64(k) << 32)
                part = pa.RecordBatch.from_arrays([pa.array(token), *batch.columns[:2]], ["token", "id", "size"])
                yield part.filter(pa.array(_is_set(wanted.value, _cell(token).astype(np.int64))))

    return lines.select("id", "size", "tokens").mapInArrow(spread, "token long, id long, size int")


def _shared(lines: DataFrame) -> DataFrame:
    """(token): the tokens that several lines have.  Tokens travel packed, in one row for
    each batch and shard."""
    shards = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    packed = np.dtype([("token", "<u4"), ("k", "u1")])

    def deal(batches):
        for batch in batches:
            rows = np.empty((batch.num_rows, TOKENS), dtype=packed)
            rows["token"] = np.frombuffer(b"".join(batch.column(0).to_pylist()), dtype=np.uint32).reshape(-1, TOKENS)
            rows["k"] = np.arange(TOKENS)
            rows = rows.ravel()
            shard = rows["token"] % np.uint32(shards)
            order = np.argsort(shard, kind="stable")
            rows, found = rows[order], np.unique(shard)
            edges = np.append(np.searchsorted(shard[order], found), len(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int32)), pa.array([rows[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:])], pa.binary())],
                ["shard", "rows"])

    def shared(parts):
        rows = np.frombuffer(b"".join(parts), dtype=packed)
        tokens = rows["token"] + (rows["k"].astype(np.int64) << 32)
        found, lines = np.unique(tokens, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found[lines > 1])], ["token"])

    def find(batches):
        rows = (row for batch in batches for row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        for _, group in groupby(rows, key=itemgetter(0)):
            yield shared([part for _, part in group])

    dealt = lines.select("tokens").mapInArrow(deal, "shard int, rows binary")
    return dealt.repartitionById(shards, "shard").sortWithinPartitions("shard").mapInArrow(find, "token long")


def _may_be_close(lines: DataFrame) -> DataFrame:
    """The tokens of distinct lines that other lines have as well."""
    shared = stored(_shared(lines), "shared-tokens")
    # Most tokens belong to one line.  A bitmap keeps nearly all of them from being shuffled
    # once more; the join drops the rest.
    wanted = _bitmap(shared.select(_cell(F.col("token")).cast("long").alias("cell")))
    return _tokens(lines, wanted).join(shared, "token")


def _texts(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """(id, words): the plain text of lines given as (id, doc_id, line), a stored table.
    A bitmap of their places keeps most other lines from being shuffled; the join drops the rest."""
    places = _bitmap(wanted.select(_place(F.pmod("doc_id", F.lit(2**CELLS)), F.col("line").cast("long")).alias("cell")))

    def read(batches):
        for batch in (part for whole in batches for part in slices(whole, 1)):
            data, _, edges, row, number = _edges(batch.column(1))
            ids = batch.column(0).to_numpy()[row]
            found = np.flatnonzero(_is_set(places.value, _place(ids, number)))
            texts = [" ".join(data[edges[k]:edges[k + 1]].tobytes().decode().split()) for k in found]
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array(number[found], pa.int32()), pa.array(texts, pa.string())],
                                             ["doc_id", "line", "words"])

    lines = documents.select("doc_id", "text").filter("doc_id is not null").mapInArrow(read, "doc_id long, line int, words string")
    return lines.join(wanted, ["doc_id", "line"]).select("id", "words")


def repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """(doc_id, line) of the lines to remove: all but the first of each group of
    linked lines, in the order of doc_id and line (from 0)."""
    lines = stored(_found(documents), "lines")
    distinct = stored(lines.groupBy("id").agg(
        F.first("size").alias("size"), F.first("tokens").alias("tokens"),
        F.min(F.struct("doc_id", "line")).alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-lines")
    posts = stored(_may_be_close(distinct), "shared-postings")
    wanted = distinct.join(posts.select("id").distinct(), "id").select("id", "first.doc_id", "first.line").filter("doc_id is not null")
    texts = stored(_texts(documents, stored(wanted, "wanted-lines")), "line-texts")

    def close(batches):
        for batch in batches:
            texts = zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())
            alike = [within(one, two, max(len(one), len(two)) * (100 - percent) // 100) for one, two in texts]
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    def verified(pairs):
        both = (pairs.join(texts.select(F.col("id").alias("a"), F.col("words").alias("one")), "a")
                .join(texts.select(F.col("id").alias("b"), F.col("words").alias("two")), "b"))
        return stored(both.select("a", "b", "one", "two").mapInArrow(close, "a long, b long"), "close-lines")

    groups = link_components(links_among(posts.withColumn("mark", F.lit(0)), percent, verified, rounds=2))
    members = stored(distinct.join(groups, "id").select("id", "component", "first"), "linked-lines")
    kept = members.join(members.groupBy("component").agg(F.min("first").alias("kept")), "component").select("id", "kept")
    # A line that has neither copies nor links stays.
    repeated = stored(distinct.select("id", "first", "copies").join(kept, "id", "left").filter("copies > 1 or kept is not null")
                      .select("id", F.coalesce("kept", "first").alias("kept")), "repeated-lines")
    return lines.join(repeated, "id").filter(F.struct("doc_id", "line") != F.col("kept")).select("doc_id", "line")


def without_repeated_lines(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Every row of ``documents`` (doc_id, text and any other columns), its text
    without repeated lines, and the new columns n_lines and n_removed.

    Two lines are linked if they have the same words, or if at least ``percent`` %
    of the longer one stays when one is edited into the other.  Nearly all such
    pairs are found if the edits leave most words whole; lines with a slip in most
    of their words can be missed.  Of all lines that links connect, the first stays.  Lines without letters and digits always stay.  A null text
    stays null and has no lines; ``doc_id`` must be unique and not null.
    """
    at, columns = documents.columns.index("text"), documents.columns

    def cut(batches):
        for batch in batches:
            texts, sizes, removed = [], [], []
            for text, gone in zip(batch.column(at).to_pylist(), batch.column(len(columns)).to_pylist()):
                parts = [] if text is None else text.split("\n")
                sizes.append(len(parts))
                removed.append(len(gone or ()))
                if gone:
                    gone = set(gone)
                    text = "\n".join(x for k, x in enumerate(parts) if k not in gone)
                texts.append(text)
            arrays = batch.columns[:len(columns)]
            arrays[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(sizes, pa.int64()), pa.array(removed, pa.int64())],
                                             [*columns, "n_lines", "n_removed"])

    gone = repeated_lines(documents, percent).groupBy("doc_id").agg(F.collect_list("line").alias("_gone"))
    schema = documents.select("*", F.lit(0).cast("long").alias("n_lines"), F.lit(0).cast("long").alias("n_removed")).schema
    return documents.join(gone, "doc_id", "left").select(*columns, "_gone").mapInArrow(cut, schema)
