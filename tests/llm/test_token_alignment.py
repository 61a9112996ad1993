"""Token alignment against plain loops over the tokenizers' own output."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from worklens.llm.token_alignment import Aligned, Rows, Tokenizers, aligned_documents, product, token_links

FOLDER = os.environ["TOKENIZER_DIR"]
#: ``n_a`` and ``rows`` clash with names that the operator uses itself.
SCHEMA = "doc_id long, text string, n_a long, rows string"


def made_up():
    """Texts with odd white space, scripts and control strings (none of them real)."""
    rng = random.Random(4)
    parts = ["the", "Ünder", "日本語", "don't", "<|endoftext|>", "<s>", "</s>", "12345", "\n", "\n\n", "\t", " ", "  ", " ", "　x",
             "!!!", "\U0001f600", "́", "\x00", "\x85", "aaaaaaaaaaaaaaaaaaaa", "antidisestablishmentarianism"]
    texts = [None, "", " ", "  ", "\n", "a", " a", "a ", "a  b", "a\n b", "a\n  b", "a \n b", "a \n  b", "x   b", "has ▁ in it", "▁"]
    texts += [rng.choice(["", " "]).join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(300)]
    return texts + ["aXaa " * 60_000 + "a" * 10_000]


def plain():
    """Both tokenizers as their libraries run them: functions from a text to (id, bytes)."""
    byte_level = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    of_sign = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(rest)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def one(text):
        ids = byte_level.encode(" " + text, add_special_tokens=False).ids
        return [(k, bytes(of_sign[c] for c in byte_level.id_to_token(k))) for k in ids]

    def two(text):
        found = [(k, pieces.id_to_piece(k)) for k in pieces.encode(text)]
        return [(k, bytes([int(p[3:5], 16)]) if pieces.is_byte(k) else p.replace("▁", " ").encode()) for k, p in found]

    return one, two


def spans(tokens):
    end, result = 0, []
    for _, token in tokens:
        result.append((end, end + len(token)))
        end += len(token)
    return result


def aligned(one, two, text):
    """(ids of both, links, groups) of a text by plain loops."""
    a, b = (one(text), two(text)) if text else ([], [])
    if b"".join(t for _, t in a) != (" " + (text or "")).encode() or b"".join(t for _, t in b) != (" " + (text or "")).encode():
        return [], [], [], []
    at, bt = spans(a), spans(b)
    links, j = [], 0
    for i, (start, end) in enumerate(at):
        while j and bt[j][0] >= start and bt[j - 1][1] > start:
            j -= 1
        while bt[j][1] <= start:
            j += 1
        k = j
        while k < len(bt) and bt[k][0] < end:
            links.append((i, k))
            k += 1
    groups, both = [], {e for _, e in at} & {e for _, e in bt}
    i = j = 0
    for bound in sorted(both):
        left, right = [], []
        while i < len(at) and at[i][1] <= bound:
            left.append(a[i][0])
            i += 1
        while j < len(bt) and bt[j][1] <= bound:
            right.append(b[j][0])
            j += 1
        groups.append((left, right))
    return [k for k, _ in a], [k for k, _ in b], links, groups


def test_documents_equal_plain_loops(spark):
    texts = made_up()
    one, two = plain()
    known = [aligned(one, two, text) for text in texts]
    counts = Counter(pair for a, b, links, _ in known for pair in {(a[i], b[j]) for i, j in links})
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    found = {r.doc_id: tuple(r)[1:] for r in aligned_documents(
        spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA).repartition(5), FOLDER).collect()}
    assert len(found) == len(texts)
    for k, (a, b, links, groups) in enumerate(known):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        of_links = [(a[i], b[j]) for i, j in links]
        assert found[k] == (len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[0]] for p in of_links),
                            sum(counts[p] for p in of_links), sha256(written.encode()).hexdigest() if a else ""), repr(texts[k])[:80]


def test_links_of_tokens(spark):
    texts = made_up()[:120]
    one, two = plain()
    table = spark.createDataFrame([(k, t, 1, "x") for k, t in enumerate(texts)], SCHEMA)
    overlaps, grouped = ({(r.doc_id, r.one, r.two) for r in token_links(table, FOLDER, by_group).collect()} for by_group in (False, True))
    assert overlaps == {(k, i, j) for k, text in enumerate(texts) for i, j in aligned(one, two, text)[2]}
    expected = set()
    for k, text in enumerate(texts):
        i = j = 0
        for left, right in aligned(one, two, text)[3]:
            expected |= {(k, i + x, j + y) for x in range(len(left)) for y in range(len(right))}
            i, j = i + len(left), j + len(right)
    assert grouped == expected and overlaps <= grouped


@pytest.mark.parametrize("held", [1, 1000])
def test_product_equals_a_dense_one(held, monkeypatch):
    monkeypatch.setattr("worklens.llm.token_alignment.HELD", held)
    rng = np.random.default_rng(1)
    dense = [rng.random(shape) < 0.3 for shape in ((20, 30), (30, 25))]
    rows = [Rows(np.append(0, np.cumsum(m.sum(axis=1))), np.nonzero(m)[1]) for m in dense]
    found = np.zeros((20, 25), dtype=int)
    for row, column, value in product(*rows):
        found[row, column] += value
    assert (found == dense[0].astype(int) @ dense[1].astype(int)).all()


def test_bytes_shared_add_up_to_the_text():
    tokens = Aligned(Tokenizers(FOLDER), ["some words", "", "more"])
    assert sum(int(shared.sum()) for _, _, shared in tokens.overlaps()) == len(" some words more")


def test_an_empty_table_gives_no_rows(spark):
    assert aligned_documents(spark.createDataFrame([], SCHEMA), FOLDER).isEmpty()
