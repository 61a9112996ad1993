"""Quality measures against plain Python, and the promise that the rules give."""

import math
import random
import re
from collections import Counter

import pytest

from worklens.llm.quality_rules import MEASURES, binomial_tail, judged, measured

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: ``n_words`` and ``stratum`` clash with names that the operator uses itself.
SCHEMA = "doc_id long, text string, lang string, stratum string, kept long"


def expected(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {at + k for at, window in enumerate(windows) if often[window] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", " \n\t", "\n\n", "a", "a\na\na ", "é 日本 é 日本 é 日本", "a\x0bb\rc # |x|", "x y z " * 50_000, "same\n", "same", "same\nsame"]
    texts += [rng.choice([" ", "\n"]).join(rng.choices(["a", "b", "c", "d\n", "#", "é"], k=rng.randrange(30))) for _ in range(200)]
    rows = spark.createDataFrame([(k, text, "en", None, 1) for k, text in enumerate(texts)], SCHEMA)
    found = {r.doc_id: tuple(r[c] for c in MEASURES) for r in measured(rows).collect()}
    assert found == {k: expected(text) for k, text in enumerate(texts)}


@pytest.mark.parametrize("n,p", [(1, 0.05), (40, 0.05), (200, 0.3), (1000, 0.01)])
def test_binomial_tail_is_exact(n, p):
    total = 0.0
    for k in range(min(n, 120)):
        total += math.comb(n, k) * p**k * (1 - p) ** (n - k)
        assert binomial_tail(k, n, p) == pytest.approx(total, rel=1e-9)
    assert binomial_tail(n, n, p) == 1 and binomial_tail(-1, n, p) == 0


def labelled_corpus(n, seed=1):
    """Made-up documents: bad ones are full of symbols, a few good ones have some."""
    rng = random.Random(seed)
    rows, labels = [], []
    for k in range(n):
        lang, good = ("en", "en", "en", "de", None)[k % 5], k % 4 > 0
        words = ["".join(rng.choices("abcdefgh", k=rng.randrange(3, 9))) for _ in range(60)]
        if not good or rng.random() < 0.01:
            words = [w + "##" for w in words]
        rows.append((k, " ".join(words), lang, "x", 1))
        labels.append((k, int(good), 0))
    return rows, labels


def test_bad_documents_go_and_good_ones_stay_in_every_stratum(spark):
    rows, labels = labelled_corpus(6000)
    result = judged(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(result) == len(rows)
    for lang in ("en", "de", None):
        good, bad = ([r.kept for r in result if rows[r.doc_id][2] == lang and labels[r.doc_id][1] == q] for q in (1, 0))
        assert sum(good) >= 0.95 * len(good) and sum(bad) <= 0.05 * len(bad)


def test_nothing_goes_without_proof(spark):
    """With few labels, or none, only the base rules count."""
    rows, labels = labelled_corpus(60)
    rows += [(100, None, "en", "x", 1), (101, "a b c " * 40, "en", "x", 1)]
    table = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*labels, (None, 1, 0), (3, None, None), (5, 1, 0)], "doc_id long, quality int, toxic int")
    for known in (labels, labels.limit(0)):
        found = {r.doc_id: (r.base_failed, r.kept) for r in judged(table, known).collect()}
        assert found == {r[0]: (r[0] >= 100, r[0] < 100) for r in rows}
    assert judged(table.limit(0), labels).isEmpty()
