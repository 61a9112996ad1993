"""Quality rules whose cutoffs are chosen by a risk limit, not by hand.

A document is measured by its symbols, repeated lines, repeated words and word
lengths.  How much of each is too much differs between strata, such as
languages, and is learned from labelled documents: one half of them proposes
cutoffs, from lenient to strict, and the other half tests them.  A proposal holds
only if an exact binomial bound shows that, with high confidence, it rejects no more than a
given share of the good documents of its stratum.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.llm.words import chunks, hash_spans, mix, ngrams, slices, word_bounds
from worklens.session import stored

#: Good documents that the proposals may reject, as shares of the risk limit.
STEPS = (0.0, 0.125, 0.25, 0.5, 0.75)
#: What each rule measures; a document fails it above the cutoff.
RULES = {
    "symbols": "n_symbols / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
    "long_words": "word_chars / greatest(n_words, 1)",
    "short_words": "- word_chars / greatest(n_words, 1)",
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", dtype=np.uint8))
_SPACE = np.isin(np.arange(256), (9, 10, 11, 12, 13, 32))
#: Bytes that begin a character of a word.
_LETTER = ~_SPACE & ((np.arange(256) & 0xC0) != 0x80)


def _per_text(marks: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of ``marks`` (one for each byte) are set in every text."""
    sums = np.zeros(len(marks) + 1, dtype=np.int64)
    np.cumsum(marks, out=sums[1:])
    return np.diff(sums[offsets])


def _measured(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``MEASURES`` of every text of a slice, given as bytes and offsets."""
    texts = len(offsets) - 1
    starts, ends, first = word_bounds(data, offsets)
    n_words = np.diff(first)

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    begins = begins[begins < len(data)]
    stops = np.append(begins[1:], len(data))
    stops = stops - (data[stops - 1] == 10)
    worded = np.searchsorted(starts, stops) > np.searchsorted(starts, begins)
    begins, stops = begins[worded], stops[worded]
    of_text = np.searchsorted(offsets, begins, "right") - 1
    n_lines = np.bincount(of_text, minlength=texts)
    _, one_of_each = np.unique(mix(hash_spans(data, begins, stops) ^ mix(of_text.astype(np.uint64))), return_index=True)
    n_dup_lines = n_lines - np.bincount(of_text[one_of_each], minlength=texts)

    of_text = np.repeat(np.arange(texts), n_words)
    windows = ngrams(hash_spans(data, starts, ends), 3)
    at = np.flatnonzero(of_text[:-2] == of_text[2:]) if len(windows) else np.zeros(0, np.int64)
    _, which, count = np.unique(mix(windows[at] ^ mix(of_text[at].astype(np.uint64))), return_inverse=True, return_counts=True)
    at = at[count[which] > 1]
    repeated = np.zeros(len(starts), dtype=bool)
    for k in range(3):
        repeated[at + k] = True
    return [n_words, _per_text(_LETTER[data], offsets), _per_text(_SYMBOL[data], offsets), n_lines, n_dup_lines,
            np.bincount(of_text[repeated], minlength=texts)]


def measured(documents: DataFrame) -> DataFrame:
    """The columns of ``documents`` without ``text``, and ``MEASURES`` of the text.

    Words are what white space separates.  n_symbols counts ``#*$%&|<>``, n_lines
    the lines with a word, n_dup_lines those equal to an earlier line, and
    n_repeat_words the words in runs of three words that the text has more than
    once.  A null text has none of them.
    """
    at = documents.columns.index("text")
    rest = [c for c in documents.columns if c != "text"]

    def measure(batches):
        for batch in (part for whole in batches for part in slices(whole, at)):
            for first, data, offsets in chunks(batch.column(at)):
                rows = batch.slice(first, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays(
                    [c for k, c in enumerate(rows.columns) if k != at] + [pa.array(x, pa.int64()) for x in _measured(data, offsets)],
                    [*rest, *MEASURES])

    schema = documents.select(*rest, *[F.lit(0).cast("long").alias(c) for c in MEASURES]).schema
    return documents.mapInArrow(measure, schema)


def binomial_tail(k: int, n: int, p: float) -> float:
    """The chance of at most ``k`` hits in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    if k < 0:
        return 0.0
    # Terms shrink quickly away from the largest one, at most n * p or k.
    top = min(k, int(n * p))
    largest = (math.lgamma(n + 1) - math.lgamma(top + 1) - math.lgamma(n - top + 1)
               + top * math.log(p) + (n - top) * math.log1p(-p))
    total, odds = 1.0, p / (1 - p)
    term, i = 1.0, top
    while i > 0 and term > 1e-18:
        term *= i / (n - i + 1) / odds
        i -= 1
        total += term
    term, i = 1.0, top
    while i < k and term > 1e-18:
        term *= (n - i) / (i + 1) * odds
        i += 1
        total += term
    return min(1.0, math.exp(largest) * total)


def _level(cutoffs: Column) -> Column:
    """How many steps of ``cutoffs`` (step, rule) a document passes: as steps get
    stricter, it fails all further ones."""
    values = [F.expr(rule) for rule in RULES.values()]
    fails = lambda step: F.greatest(*[(value > step[k]).cast("int") for k, value in enumerate(values)]) == 1
    return F.size(F.filter(cutoffs, lambda step: ~fails(step)))


def cutoffs(labelled: DataFrame, risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, cutoffs): what each rule accepts, for the strata where that is proven.

    ``labelled`` has stratum (a text, not null), ``MEASURES``, ``good`` (boolean) and ``tests``
    (boolean: the half that tests what the other half proposes).  With a chance of
    ``1 - error``, the rules reject at most a share ``risk`` of the good documents in
    *every* stratum: the error is split over the strata, and within a stratum the
    proposals are tested from lenient to strict until one fails, which costs no
    further error.  Of those that hold, the one counts that tells good and bad
    documents apart best.  A stratum with too few labels to prove anything has no row.
    """
    rows = stored(labelled.select("stratum", "good", "tests", *MEASURES), "labelled-measures")
    ranks = [1 - risk * step / len(RULES) for step in STEPS]
    proposals = rows.filter("good and not tests").groupBy("stratum").agg(*[
        F.percentile_approx(F.expr(rule), ranks, 100_000).alias(name) for name, rule in RULES.items()])
    proposals = stored(proposals.select("stratum", F.arrays_zip(*RULES).alias("zipped")).select(
        "stratum", F.transform("zipped", lambda step: F.array(*[step[name] for name in RULES])).alias("steps")), "proposed-cutoffs")
    strata = max(proposals.count(), 1)

    levels = (rows.join(proposals, "stratum").select("stratum", "good", "tests", _level(F.col("steps")).alias("level"))
              .groupBy("stratum", "tests", "good", "level").count())

    def choose(group: pa.Table) -> pa.Table:
        found = {(row["tests"], row["good"], row["level"]): row["count"] for row in group.to_pylist()}

        def rejected(tests, good):
            return [sum(found.get((tests, good, level), 0) for level in range(step + 1)) for step in range(len(STEPS) + 1)]

        *wrong, n = rejected(True, True)
        held = 0
        while held < len(STEPS) and n and binomial_tail(wrong[held], n, risk) <= error / strata:
            held += 1
        lost, caught = rejected(False, True), rejected(False, False)
        best = [max(range(held), key=lambda step: (caught[step] - lost[step], -step))] if held else []
        return pa.table({"stratum": group.column("stratum")[:len(best)], "step": pa.array(best, pa.int32())})

    chosen = levels.groupBy("stratum").applyInArrow(choose, "stratum string, step int")
    return stored(chosen.join(proposals, "stratum").select("stratum", F.col("steps")[F.col("step")].alias("cutoffs")), "proven-cutoffs")


def judged(documents: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05, error: float = 0.05) -> DataFrame:
    """Every row of ``documents`` (doc_id, text, ``stratum``) with ``MEASURES``,
    base_failed and kept.

    base_failed: fewer than 50 words, or more than half of the words repeated.  kept:
    not base_failed and within the ``cutoffs`` of its stratum, which are learned
    from ``labels`` (doc_id, quality: 1 is good).  Rows of a stratum without proven
    cutoffs are kept if they pass the base rules.  Null strata form one of their own;
    labels with a null value count for nothing, and a document labelled both ways is
    not good.  A null text has no words and so fails.  Repeated rows are judged alike.
    """
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    name = F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit(""))
    rows = stored(measured(documents.select("doc_id", "text", name.alias("stratum"))).withColumn("base_failed", base), "measured")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.min(F.col("quality") == 1).alias("good"))
    labelled = rows.filter("not base_failed").join(known, "doc_id").withColumn("tests", F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1)
    passed = F.col("cutoffs").isNull() | (_level(F.array("cutoffs")) == 1)
    return rows.join(cutoffs(labelled, risk, error), "stratum", "left").select(
        "doc_id", *MEASURES, "base_failed", (~F.col("base_failed") & passed).alias("kept"))
