"""Which tokens of two tokenizers stand for the same text, and how firmly they belong together.

The tokens of many texts and the bytes that they cover form a sparse 0/1 matrix for
each tokenizer, kept in compressed rows.  Multiplying one by the transpose of the other
row by row (Gustavson's way) gives the pairs of tokens that overlap, with the bytes that
they share.  Where tokens of both end at the same byte, the text falls into groups;
the matrices of tokens and groups give the pairs that share a group.
"""

import os
import re
from array import array
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.packing import SPLIT
from worklens.llm.words import chunks
from worklens.session import stored

#: Bytes of text aligned at once; a longer text is aligned alone.
BLOCK_BYTES = 1 << 20
#: Aligned blocks, of some megabytes each, that a task writes or reads at once.
HELD_BLOCKS = 8
#: Words whose ids are remembered at once by one task.
REMEMBERED = 1 << 18
#: Products of single entries that are held at once.
HELD = 1 << 19

#: A space that other white space or nothing follows.
WIDE = re.compile(r" (?:\s|$)")
#: Where both tokenizers begin a new token in any case.
CUT = re.compile(r"(?<=\S)(?= )")


class Rows(NamedTuple):
    """A sparse 0/1 matrix: row k has its entries in ``columns[starts[k]:starts[k + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray


def product(left: Rows, right: Rows):
    """The entries (row, column, value) of ``left`` times ``right``, some rows at a time.

    A row of the product adds up those rows of ``right`` that the row of ``left`` has
    entries for.  Both must have their columns in ascending order.
    """
    sizes = np.diff(right.starts)[left.columns]
    work = np.append(0, np.cumsum(sizes))[left.starts]
    rows, row = len(left.starts) - 1, 0
    while row < rows:
        last = min(rows, max(row + 1, int(np.searchsorted(work, work[row] + HELD, "right")) - 1))
        a, b = left.starts[row], left.starts[last]
        times = sizes[a:b]
        of_row = np.repeat(np.repeat(np.arange(row, last), np.diff(left.starts[row:last + 1])), times)
        column = right.columns[np.repeat(right.starts[left.columns[a:b]] - (np.cumsum(times) - times), times) + np.arange(len(of_row))]
        order = np.lexsort((column, of_row)) if np.any((np.diff(column) < 0) & (np.diff(of_row) == 0)) else slice(None)
        of_row, column = of_row[order], column[order]
        first = np.flatnonzero((np.diff(of_row, prepend=-1) != 0) | (np.diff(column, prepend=-1) != 0))
        yield of_row[first], column[first], np.diff(np.append(first, len(column)))
        row = last


class Tokenizers:
    """The byte-level vocabulary ``byte_bpe_50k`` and the pieces of ``piece_bpe_32k`` in ``folder``.

    Neither joins what a single space separates, so words are encoded one by one and
    remembered.
    """

    def __init__(self, folder: str):
        import base64

        import sentencepiece
        import tiktoken

        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.one = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.two = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
        self.pieces = [bytes([int(piece[3:5], 16)]) if self.two.is_byte(k) else piece.replace("▁", " ").encode()
                       for k, piece in enumerate(map(self.two.id_to_piece, range(self.two.get_piece_size())))]
        self.sizes = [np.zeros(max(ranks.values()) + 1, dtype=np.int64), np.array([len(piece) for piece in self.pieces])]
        for token, rank in ranks.items():
            self.sizes[0][rank] = len(token)
        self.known, self.altered = ({}, {}), set()

    def _learn(self, words: set):
        """Remember both ids of each word as it follows a space, and which words the pieces alter."""
        if len(self.known[0]) + len(words) > REMEMBERED:
            for kept in (*self.known, self.altered):
                kept.clear()
        new = [word for word in words if word not in self.known[0]]
        # The library gives nothing for an empty text; within a text it is a space.
        for word, pieces in zip(new, self.two.encode(new, num_threads=1)):
            pieces = pieces if word else [self.two.piece_to_id("▁")]
            self.known[0][word] = array("I", self.one.encode_ordinary(" " + word)).tobytes()
            self.known[1][word] = array("I", pieces).tobytes()
            if b"".join(map(self.pieces.__getitem__, pieces)) != b" " + word.encode():
                self.altered.add(word)

    def encode(self, texts: list) -> list[tuple[bytes, bytes]]:
        """The ids of a space and each text under both, as 32-bit numbers; none for a text
        that is null or empty or that the pieces alter."""
        parts = [[] if not text else [part[1:] for part in CUT.split(" " + text)] if WIDE.search(" " + text) else text.split(" ")
                 for text in texts]
        self._learn(set().union(*parts))
        return [tuple(b"".join(map(known.__getitem__, () if not self.altered.isdisjoint(words) else words)) for known in self.known)
                for words in parts]


class Aligned:
    """The tokens of some texts under both tokenizers, side by side.

    ``ids``, ``ends`` (in bytes), ``groups`` and ``first`` (the first token of each text,
    and the end of the last) have one array for each tokenizer.
    """

    def __init__(self, tokenizers: Tokenizers, texts: list):
        coded = tokenizers.encode(texts)
        self.ids = [np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in zip(*coded)]
        self.first = [np.append(0, np.cumsum([len(x) // 4 for x in ids])) for ids in zip(*coded)]
        self.ends = [np.cumsum(sizes[ids]) for sizes, ids in zip(tokenizers.sizes, self.ids)]
        self.bounds = np.intersect1d(*self.ends, assume_unique=True)
        self.groups = [np.searchsorted(self.bounds, ends) for ends in self.ends]

    def overlaps(self):
        """(token of the first, token of the second, bytes shared) of all that overlap."""
        one, two = (np.append(0, ends) for ends in self.ends)
        places = np.arange(one[-1] + 1)
        return product(Rows(one, places[:-1]), Rows(places, np.repeat(np.arange(len(two) - 1), np.diff(two))))

    def grouped(self):
        """(token of the first, token of the second, 1) of all that share a group."""
        one, two = self.groups
        starts = np.searchsorted(two, np.arange(len(self.bounds) + 1))
        return product(Rows(np.arange(len(one) + 1), one), Rows(starts, np.arange(len(two))))

    def written(self) -> tuple[bytes, np.ndarray]:
        """The ids of all groups, as in ``1,2|3;4|5,6``, and where each text begins and ends."""
        (one, two), (of_one, of_two) = self.ids, self.groups
        at = [np.arange(len(one)) + np.searchsorted(of_two, of_one), np.arange(len(two)) + np.searchsorted(of_one, of_two, "right")]
        ids, marks = np.zeros(len(one) + len(two), dtype=np.int64), np.zeros(len(one) + len(two), dtype=np.uint8)
        for place, values, group, mark in zip(at, self.ids, self.groups, b"|;"):
            ids[place] = values
            marks[place] = np.where(np.diff(group, append=-1) != 0, mark, ord(","))
        digits = np.searchsorted([10 ** k for k in range(1, 10)], ids, "right") + 1
        ends = np.cumsum(digits + 1)
        out = np.zeros(int(ends[-1]) if len(ends) else 0, dtype=np.uint8)
        out[ends - 1] = marks
        for k in range(int(digits.max(initial=0))):
            long = digits > k
            out[ends[long] - 2 - k] = 48 + ids[long] // 10 ** k % 10
        return out.tobytes(), np.append(0, ends)[self.first[0] + self.first[1]]


def _blocks(batches, column: int):
    """Batches cut into parts of about ``BLOCK_BYTES`` of text in ``column``."""
    for batch in batches:
        for first, _, offsets in chunks(batch.column(column), BLOCK_BYTES):
            yield batch.slice(first, len(offsets) - 1)


def token_links(documents: DataFrame, tokenizer_dir: str, grouped: bool = False) -> DataFrame:
    """(doc_id, one, two, shared): the tokens, counted from 0, that overlap and the bytes that they share.
    With ``grouped``, all pairs that stand in one group, and 1."""
    def link(batches):
        tokenizers = Tokenizers(tokenizer_dir)
        for block in _blocks(batches, 1):
            tokens = Aligned(tokenizers, block.column(1).to_pylist())
            for one, two, shared in tokens.grouped() if grouped else tokens.overlaps():
                text = np.searchsorted(tokens.first[0], one, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [block.column(0).take(pa.array(text)), pa.array(one - tokens.first[0][text]), pa.array(two - tokens.first[1][text]), pa.array(shared)],
                    ["doc_id", "one", "two", "shared"])

    return documents.select("doc_id", "text").mapInArrow(link, "doc_id long, one long, two long, shared long")


def _aligned_blocks(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row for a block of documents: their figures, the pairs of ids that overlap in it with
    the number of its documents that have them, and which pair each link is."""
    def align(batches):
        tokenizers = Tokenizers(tokenizer_dir)
        for block in _blocks(batches, 1):
            tokens = Aligned(tokenizers, block.column(1).to_pylist())
            one, two = (np.concatenate(c) for c in list(zip(*tokens.overlaps()))[:2]) if len(tokens.ids[0]) else [np.zeros(0, np.int64)] * 2
            text = np.searchsorted(tokens.first[0], one, "right") - 1
            pairs, which = np.unique(tokens.ids[0][one] << 32 | tokens.ids[1][two], return_inverse=True)
            having = np.bincount(np.unique(text * len(pairs) + which) % max(len(pairs), 1), minlength=len(pairs))
            groups, bounds = tokens.written()
            figures = [np.diff(tokens.first[0]), np.diff(tokens.first[1]),
                       np.diff(np.searchsorted(tokens.bounds, np.append(0, tokens.ends[0])[tokens.first[0]], "right")),
                       np.bincount(text, minlength=len(block))]
            digests = [sha256(groups[a:b - 1]).hexdigest() if b > a else "" for a, b in zip(bounds, bounds[1:])]
            rows = pa.StructArray.from_arrays([block.column(0), *map(pa.array, figures), pa.array(digests, pa.string())],
                                              ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            yield pa.RecordBatch.from_arrays(
                [pa.array([int.from_bytes(os.urandom(8)) >> 1]), pa.array([rows.to_pylist()], pa.list_(rows.type)), pa.array([pairs]), pa.array([having]),
                 pa.array([which.astype("<u4").tobytes()])], ["block", "rows", "pairs", "having", "links"])

    return documents.select("doc_id", "text").mapInArrow(
        align, "block long, rows array<struct<doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string>>, "
               "pairs array<long>, having array<long>, links binary")


def aligned_documents(documents: DataFrame, tokenizer_dir: str) -> DataFrame:
    """How two tokenizers cut every row of ``documents`` (doc_id, text; other columns are ignored).

    Returns doc_id, n_a and n_b (tokens under each), n_groups, n_links (overlapping
    pairs), n_best, count_sum and groups_sha256 (of all ids by group, as ``Aligned.written``
    gives them).  A pair of ids counts as often as documents of the whole table have it linked:
    count_sum adds this up over the links, and n_best counts those that no other
    partner of their first id exceeds.  A text that is null or empty, or that the pieces
    alter, has no tokens: its figures are 0 and its digest is empty.  Repeated rows
    count as documents of their own.  ``tokenizer_dir`` must be readable on every executor.
    """
    blocks = stored(_aligned_blocks(documents, tokenizer_dir), "aligned-blocks", group_rows=HELD_BLOCKS)
    # A pair is asked for once by each block, however many documents have it.
    counts = stored(blocks.select(F.inline(F.arrays_zip("pairs", "having"))).groupBy(F.col("pairs").alias("pair")).agg(F.sum("having").alias("n")), "pair-counts")
    first = F.shiftright("pair", 32)
    highest = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))  # one row for each id at most
    ranked = counts.withColumn("first", first).join(highest, "first").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))
    told = (blocks.select("block", F.explode("pairs").alias("pair")).join(ranked, "pair")
            .groupBy("block").agg(F.sort_array(F.collect_list(F.struct("pair", "n", "best"))).alias("told")))

    def sum_up(batches):
        for batch in batches:
            for k in range(len(batch)):
                rows, links, known = batch.column(0)[k].values, batch.column(1)[k], batch.column(2)[k].values
                which = np.frombuffer(links.as_buffer(), "<u4")
                ends = np.append(0, np.cumsum(rows.field("n_links").to_numpy()))
                sums = []
                for values in (known.field("best").to_numpy(zero_copy_only=False), known.field("n").to_numpy()) if known is not None else ():
                    sums.append(np.diff(np.append(0, np.cumsum(values[which].astype(np.int64)))[ends]))
                best, total = sums or [np.zeros(len(rows), np.int64)] * 2
                yield pa.RecordBatch.from_arrays([*(rows.field(j) for j in range(5)), pa.array(best), pa.array(total), rows.field(5)],
                                                 ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return blocks.select("block", "rows", "links").join(told, "block", "left").select("rows", "links", "told").mapInArrow(
        sum_up, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string")
