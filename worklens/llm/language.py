"""Language identification: known words first, character n-grams for the rest.

A word seen in training scores its log frequency in each language.  An unseen
word is split into the longest character n-grams that training knows, and
scores their mean.
"""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Runs of letters.
WORD = re.compile(r"[^\W\d_]+")
#: Documents of each language to learn from, chosen by a hash of their text; all if there are fewer.
TRAINING_ROWS = 1_250
#: Words, and n-grams of each length, that a model keeps: the most frequent ones.
KEPT = 40_000
#: Lengths of n-grams, tried in this order.
LENGTHS = (5, 4, 3, 2, 1)
#: Words whose scores one task remembers at once.
REMEMBERED = 1 << 19
#: The label of texts without letters.
UNDETERMINED = "und"


def _grams(word: str, n: int) -> list[str]:
    """The n-grams of a word between two marks; a shorter word is one."""
    marked = f"<{word}>"
    return [marked[k:k + n] for k in range(max(1, len(marked) - n + 1))]


def learn(labelled: DataFrame, rows: int = TRAINING_ROWS, kept: int = KEPT) -> dict:
    """A model of every language in ``labelled`` (text, lang), of a size that does not
    depend on the number of rows.

    Rows with a null text or lang teach nothing, nor do texts without letters.
    About ``rows`` documents of each language are used, so rare ones are learned
    as well as frequent ones; they are chosen by a hash of their text.
    """
    labelled = labelled.select("text", "lang").filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 40))
    # The text with the lowest hash is always in, however few different ones there are.
    shares = labelled.groupBy("lang").agg(F.greatest(F.min(place) + 1, (rows / F.count("*") * (1 << 40)).cast("long")).alias("below"))
    chosen = labelled.join(F.broadcast(shares), "lang").filter(place < F.col("below")).select("text", "lang")

    def count(batches):
        counts = Counter()
        for batch in batches:
            for text, lang in zip(*(c.to_pylist() for c in batch.columns)):
                for word, n in Counter(WORD.findall(text.lower())).items():
                    counts[lang, 0, word] += n
            if len(counts) > REMEMBERED:
                yield packed(with_grams(counts))
                counts = Counter()
        yield packed(with_grams(counts))

    def with_grams(words):
        counts = Counter(words)
        for (lang, _, word), n in words.items():
            for length in LENGTHS:
                for gram in _grams(word, length):
                    counts[lang, length, gram] += n
        return counts

    def packed(counts):
        keys = list(zip(*counts)) or [[]] * 3
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string()),
             pa.array(list(counts.values()), pa.int64())], ["lang", "length", "gram", "n"])

    counted = chosen.mapInArrow(count, "lang string, length int, gram string, n long").groupBy("length", "gram", "lang").agg(
        F.sum("n").alias("n"))
    whole = counted.groupBy("length", "gram").agg(F.sum("n").alias("n"), F.collect_list(F.struct("lang", "n")).alias("by")).cache()
    model = {"langs": sorted(r[0] for r in whole.select(F.explode("by.lang")).distinct().collect()), "tables": {}}
    place = {lang: k for k, lang in enumerate(model["langs"])}
    for length in (0, *LENGTHS):
        found = whole.filter((F.col("length") == length) & (F.col("n") > 1)).orderBy(F.desc("n"), "gram").limit(kept).collect()
        counts = np.zeros((len(found), len(place)))
        for k, row in enumerate(found):
            for one in row["by"]:
                counts[k, place[one["lang"]]] = one["n"]
        scores = np.log((counts + 0.5) / (counts.sum(axis=0) + 0.5 * len(found) + 1)).astype(np.float32)
        model["tables"][length] = ({row["gram"]: k for k, row in enumerate(found)}, scores)
    whole.unpersist()
    return model


class _Scores(dict):
    """The row of scores of each word, found when first asked for."""

    def __init__(self, model: dict):
        self.model, self.rows = model, np.zeros((REMEMBERED, len(model["langs"])), dtype=np.float32)

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.rows[place] = self.scored(word)
        return place

    def scored(self, word: str) -> np.ndarray:
        known, scores = self.model["tables"][0]
        if word in known:
            return scores[known[word]]
        for length in LENGTHS:
            known, scores = self.model["tables"][length]
            found = [known[g] for g in _grams(word, length) if g in known]
            if found:
                return scores[found].mean(axis=0)
        return np.zeros(scores.shape[1], dtype=np.float32)


def identified(documents: DataFrame, model: dict) -> DataFrame:
    """``documents`` with lang_pred and score (0 to 1), from the whole text alone.

    A text that is null or has no letter is ``und`` with score 0.  Ties go to the
    first language by name.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    at, names = documents.columns.index("text"), [*documents.columns, "lang_pred", "score"]

    def identify(batches):
        langs, scores = shared.value["langs"], _Scores(shared.value)
        for batch in batches:
            found, sure = [], []
            for text in batch.column(at):
                words = WORD.findall((text.as_py() or "").lower())
                # Number signs such as \u00bd count as parts of words, but are no letters.
                if not langs or not any(sign.isalpha() for word in words for sign in word):
                    found.append(UNDETERMINED)
                    sure.append(0.0)
                    continue
                total = np.zeros(len(langs))
                for k in range(0, len(words), 100_000):
                    part = words[k:k + 100_000]
                    if len(scores) + len(part) > REMEMBERED:
                        scores.clear()
                    total += scores.rows[list(map(scores.__getitem__, part))].sum(axis=0, dtype=np.float64)
                # More words than these do not make it surer.
                total *= min(len(words), 20) / len(words)
                odds = np.exp(total - total.max())
                best = int(odds.argmax())
                found.append(langs[best])
                sure.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string()), pa.array(sure, pa.float64())], names)

    schema = documents.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return documents.mapInArrow(identify, schema)
