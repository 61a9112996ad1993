"""The comparison of sources against plain Python numbers."""

import random
import re
import subprocess
import sys
from collections import Counter, defaultdict

import pytest

from worklens.llm.source_divergence import frequencies, merged, source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, term string, p long"


def lowered(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def expected(rows, least, ranks):
    documents, counts, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        groups[lang].add(source)
        found = Counter(TERM.findall(lowered(text)))
        documents[lang].update(found.keys())
        counts[lang, source].update(found)
        counts[lang, None].update(found)
    result = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = {s: {t: 1 + 10**9 * (counts[lang, s][t] + 2) // (sum(counts[lang, s][t] for t in kept) + 2 * len(kept)) for t in kept}
                 for s in [None, *sources]}
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for s in sources:
            parts = {"pair": [(-sum(apart(share[s][t], share[o][t]) for t in kept), o.encode()) for o in sources - {s}],
                     "term": [(-apart(share[s][t], share[None][t]), t.encode()) for t in kept
                              if counts[lang, s][t] and share[s][t] > share[None][t]]}
            parts["term"] = sorted(parts["term"])[:ranks]
            for part, items in parts.items():
                result |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(sorted(items), 1)}
    return result


def made_up(seed):
    rng = random.Random(seed)
    words = ["Über", "the", "THE", "a1b", "日本", "x", *("w" + "abcdefghij"[k % 10] * (k // 10 + 1) for k in range(60))]
    rows = [(None, None, None), ("", "en", "empty"), ("12 34", "xx", "no terms"), ("only once", "fr", None)]
    for k in range(150):
        source = rng.choice(["s1", "s1", "s2", "é", None])
        rows.append((rng.choice([" ", "\n", "-"]).join(rng.choices(words[k % 7:], k=rng.randrange(40))), rng.choice(["en", "de"]), source))
    return rows + rows[20:30]


@pytest.mark.parametrize("least,ranks", [(10, 10), (1, 3)])
def test_equals_plain_python(spark, least, ranks):
    rows = made_up(least)
    found = source_divergence(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), least, ranks)
    assert {tuple(r) for r in found.collect()} == expected(rows, least, ranks)


def test_blocks_of_any_size_give_the_same_counts(spark, monkeypatch):
    rows = spark.createDataFrame([(*r, "x", 1) for r in made_up(5)], SCHEMA)
    whole = {(r.lang, r.term, tuple(r.sources), tuple(r.counts), r.total) for r in frequencies(rows, 2).collect()}
    monkeypatch.setattr("worklens.llm.source_divergence.BLOCK", 7)
    monkeypatch.setattr("worklens.llm.source_divergence.FAN_IN", 2)
    assert {(r.lang, r.term, tuple(r.sources), tuple(r.counts), r.total) for r in frequencies(rows, 2).collect()} == whole
    assert {tuple(r) for r in source_divergence(rows, 2).collect()} == expected(made_up(5), 2, 10)


def test_runs_merge_in_order():
    assert merged([[("a", "s", 1, 2), ("b", "s", 1, 1)], [("a", "r", 1, 1), ("a", "s", 2, 5)]]) == [
        ("a", "r", 1, 1), ("a", "s", 3, 7), ("b", "s", 1, 1)]


def test_an_empty_table_gives_no_rows(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_very_long_text_counts_whole(spark):
    rows = [("ab cd " * 400_000, "en", "long"), ("ab", "en", "short")]
    found = {r.term: (r.sources, r.counts) for r in frequencies(spark.createDataFrame(rows, "text string, lang string, source string"), 1).collect()}
    assert found == {"ab": (["long", "short"], [400_000, 1]), "cd": (["long"], [400_000])}


def test_a_full_block_is_sorted_in_little_memory():
    # A process of its own, as the peak is that of its whole life.
    code = """
import resource
import numpy as np, pyarrow as pa
from worklens.llm.source_divergence import BLOCK, _run
terms = pa.array([f"term{k:09}" for k in range(BLOCK // 2)], pa.large_string())
one = np.ones(len(terms), np.int64)
block = [pa.table({"group": one * k, "term": terms, "documents": one, "occurrences": one}) for k in (0, 1)]
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
run = _run(block, [("en", "a"), ("en", "b")], 4)
assert sum(map(len, run["terms"])) == BLOCK
print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)
"""
    found = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True)
    assert int(found.stdout) < 350
