"""Packing: tokenised documents put into as few fixed-length training sequences
as possible.

How well pieces fit together depends on their lengths only, and there are at
most as many lengths as a sequence has tokens.  So the packing is planned on the
counts per length, whose size does not grow with the corpus, and the plan is
applied to the pieces in parallel.

The plan first fixes what cannot be wrong (Martello and Toth's dominance
reduction): a set of pieces that holds a given piece and can replace any other
set that holds it is part of some best packing.  What remains is packed by best
fit, longest pieces first.
"""

import os
import re
import zlib
from bisect import bisect_left, insort
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.session import stored

#: How the vocabulary's own tokenizer splits a text before merging bytes.
SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
#: Its one special token; a text that spells it is left to the tokenizers library.
SPECIAL = "<|endoftext|>"
#: A space that other white space or nothing follows.
WIDE = re.compile(r" (?:\s|$)")


#: Words whose ids are remembered at once by one task.
REMEMBERED = 1 << 19


class _Words(dict):
    """The ids of words as they follow a space, encoded when first asked for."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = self.encode(" " + word)
        return found


def encoder(folder: str):
    """A function from a text to its token ids as little-endian 32-bit numbers,
    for the byte-level BPE vocabulary ``byte_bpe_50k`` in ``folder``.

    Its .tiktoken file holds the same vocabulary as its .json file and is read
    several times as fast.  The vocabulary never joins what a single space
    separates, so words are encoded one by one and remembered.
    """
    import base64

    import tiktoken
    from tokenizers import Tokenizer

    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))

    def packed(text: str) -> bytes:
        return np.array(fast.encode_ordinary(text), dtype="<u4").tobytes()

    of_word = _Words(packed)

    def encode(text: str) -> bytes:
        if SPECIAL in text:
            return np.array(whole.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if WIDE.search(text):
            return packed(text)
        first, *rest = text.split(" ")
        return packed(first) + b"".join(map(of_word.__getitem__, rest))

    return encode


def token_pieces(documents: DataFrame, capacity: int, tokenizer_dir: str, end_id: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) for the tokens of every document,
    closed by ``end_id``; only documents over ``capacity`` tokens are cut."""
    def encode(batches):
        ids_of, end = encoder(tokenizer_dir), int(end_id).to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = ids_of(text.as_py() or "") + end
                n = len(ids) // 4
                bounds = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(bounds, bounds[1:]))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5,
                                                (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids_crc32 long")


def _reduced(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """Take out of ``counts`` the sets of pieces that dominate all alternatives:
    (number of sequences, lengths)."""
    fixed = []

    def fix(lengths, times):
        if times > 0:
            fixed.append((int(times), tuple(lengths)))
            for x in lengths:
                counts[x] -= times

    fix([capacity], counts[capacity])
    for long in range(capacity - 1, (capacity - 1) // 2, -1):
        # Two pieces that fill a sequence: whatever else joins one fits in the other's place.
        short = capacity - long
        fix([long, short], counts[long] // 2 if long == short else min(counts[long], counts[short]))
    for long in range(capacity - 1, 0, -1):
        while counts[long]:
            counts[long] -= 1
            there = np.flatnonzero(counts)
            counts[long] += 1
            room = capacity - long
            fits = there[there <= room]
            if not len(fits):
                fix([long], counts[long])
                continue
            most, least = int(fits[-1]), int(fits[0])
            two = 2 * least if counts[least] - (least == long) > 1 else least + int(fits[1]) if len(fits) > 1 else room + 1
            if two <= room and most < room:
                break  # two others fit beside it, and may be better than one
            times = counts[long] // 2 if most == long else min(counts[long], counts[most])
            fix([long, most], times)
        if counts[long]:
            break  # more pieces fit beside every shorter one
    return fixed


def plan(counts: np.ndarray, capacity: int) -> list[tuple[int, tuple]]:
    """How to pack ``counts[n]`` pieces of each length n up to ``capacity``:
    (number of sequences, lengths in each of them)."""
    counts = np.array(counts, dtype=np.int64)
    done = _reduced(counts, capacity)
    open_with = defaultdict(list)  # room left: [(number of sequences, lengths)]
    rooms = []

    def put(times, lengths, room):
        if times and room:
            if not open_with[room]:
                insort(rooms, room)
            open_with[room].append((times, lengths))
        elif times:
            done.append((times, lengths))

    for length in range(capacity, 0, -1):
        left = int(counts[length])
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                times, lengths = open_with[room].pop()
                if not open_with[room]:
                    rooms.pop(at)
            else:
                room, times, lengths = capacity, left, ()
            each = room // length
            full = min(times, left // each)
            put(full, lengths + (length,) * each, room - each * length)
            left -= full * each
            times -= full
            if times and 0 < left < each:
                put(1, lengths + (length,) * left, room - left * length)
                times, left = times - 1, 0
            if lengths:
                put(times, lengths, room)
    return done + [x for room in rooms for x in open_with[room]]


def _places(packing: list[tuple[int, tuple]]) -> np.ndarray:
    """The plan by length: (length, first piece, its first sequence, pieces a
    sequence, offset), sorted, for the pieces of each length in any order."""
    used, sequence, rows = defaultdict(int), 0, []
    for times, lengths in packing:
        offset = 0
        for length in sorted(set(lengths), reverse=True):
            each = lengths.count(length)
            rows.append((length, used[length], sequence, each, offset))
            used[length] += times * each
            offset += each * length
        sequence += times
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def pack(documents: DataFrame, tokenizer_dir: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pack every row of ``documents`` (doc_id, text; other columns are ignored)
    into sequences of at most ``capacity`` tokens.

    Returns per piece doc_id, piece (from 0), start (tokens of its document
    before it), length, ids_crc32 (of its ids as little-endian 32-bit numbers),
    sequence_id and offset; the pieces of a sequence follow one another from
    offset 0.  A null or empty text is the single token ``end_id``.
    ``tokenizer_dir`` must be readable under that path on every executor.
    """
    spark = documents.sparkSession
    pieces = stored(token_pieces(documents, capacity, tokenizer_dir, end_id), "token-pieces")
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length at most
        counts[row["length"]] = row["count"]
    places = spark.sparkContext.broadcast(_places(plan(counts, capacity)))

    # Number the pieces of each length, in hashed parts so that a frequent length is spread out.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = (dealt.groupBy("length", "part").count().withColumn(
        "before", F.sum("count").over(Window.partitionBy("length").orderBy("part")) - F.col("count")).drop("count"))
    number = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    numbered = dealt.withColumn("number", number).join(before, ["length", "part"]).withColumn(
        "number", F.col("number") + F.col("before"))

    def place(batches):
        table = places.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, nth = (batch.column(k).to_numpy(zero_copy_only=False) for k in (3, 5))
            row = table[np.searchsorted(keys, (length << 48) + nth, "right") - 1]
            copy, within = np.divmod(nth - row[:, 1], np.maximum(row[:, 3], 1))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 2] + copy), pa.array(row[:, 4] + within * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number").mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
