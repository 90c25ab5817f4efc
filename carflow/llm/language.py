"""Language identification by known words first, then by ever shorter character n-grams.

A known word counts with its log frequency in each language.  A word that
training didn't show, or too rarely, counts with its longest n-grams that are
known, and only if there are none with shorter ones.  A text gets the language
with the largest sum over all its words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carflow.llm.tables import map_batches, materialize
from carflow.llm.words import sums

ALPHANUMERIC = re.compile(r"[^\W\d_]+")
LONGEST = 5  # characters of an n-gram
TRAINING_DOCS = 30_000  # about as many labelled documents teach the model, whatever their number
KNOWN = 20_000  # words, and n-grams of each length, that the model keeps of a language
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    languages: list[str]
    words: dict[str, int]  # row of ``scores``
    grams: dict[str, int]
    scores: np.ndarray  # log frequency by language


def letter_runs(text: str) -> list[str]:
    """Runs of letters in ``text``; numerals such as ½ or Ⅷ are none."""
    runs = ALPHANUMERIC.findall(text)
    if all(map(str.isalpha, runs)):
        return runs
    return "".join(x if x.isalpha() else " " for x in " ".join(runs)).split()


def grams(word: str, size: int) -> list[str]:
    """The n-grams of ``word``, whose ends are marked; a single letter has no mark."""
    marked = f" {word} " if size > 1 else word
    return [marked[k:k + size] for k in range(len(marked) - size + 1)]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, size, gram, n) of a task's texts; size 0: whole words."""
    for batch in batches:
        found: Counter = Counter()
        words: Counter = Counter()
        for text, lang in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            words.update((lang, x) for x in letter_runs(text.lower()))
        for (lang, word), n in words.items():
            found[lang, 0, word] += n
            for size in range(1, LONGEST + 1):
                for gram in grams(word, size):
                    found[lang, size, gram] += n
        keys = [[k[i] for k in found] for i in range(3)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[0], pa.string()), pa.array(keys[1], pa.int32()), pa.array(keys[2], pa.string()),
             pa.array(found.values(), pa.int64())], ["lang", "size", "gram", "n"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  training_docs: int = TRAINING_DOCS, known: int = KNOWN) -> LanguageModel:
    """Learn from rows with a text and a language; of many, from about ``training_docs`` picked by the text's hash."""
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).dropna()
    n_rows = rows.count()
    if n_rows > training_docs:
        rows = rows.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(training_docs / n_rows * (1 << 20)))
    counts = materialize(rows.mapInArrow(_counts, "lang string, size int, gram string, n long")
                         .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")), "grams")
    totals = {(x.lang, x.size): x.total for x in counts.groupBy("lang", "size").agg(F.sum("n").alias("total")).collect()}
    # At most ``known`` rows for each language and length leave a task or come to the driver.
    most = Window.partitionBy("lang", "size").orderBy(F.desc("n"), "gram")
    kept = (counts.filter("n > 1 or size > 0").withColumn("rank", F.row_number().over(most))
            .filter(F.col("rank") <= known).drop("rank").toArrow().combine_chunks())
    languages = sorted(kept["lang"].unique().to_pylist())
    words, grams_ = (kept.filter(where)["gram"].unique() for where in (pc.equal(kept["size"], 0), pc.greater(kept["size"], 0)))
    row = pc.if_else(pc.equal(kept["size"], 0), pc.index_in(kept["gram"], words),
                     pc.add(pc.index_in(kept["gram"], grams_), len(words))).to_numpy()
    n_known, size = np.zeros((len(words) + len(grams_), len(languages))), np.zeros(len(words) + len(grams_), np.int64)
    n_known[row, pc.index_in(kept["lang"], pa.array(languages, pa.string())).to_numpy()] = kept["n"].to_numpy()
    size[row] = kept["size"].to_numpy()
    total = np.array([[totals.get((lang, k), 1) for lang in languages] for k in range(LONGEST + 1)], float)
    scores = np.log((n_known + 0.5) / (total[size] + 1))
    return LanguageModel(languages, {x: k for k, x in enumerate(words.to_pylist())},
                         {x: k for k, x in enumerate(grams_.to_pylist(), len(words))}, scores)


def _score(word: str, model: LanguageModel) -> np.ndarray:
    """Log frequencies of a word that the model doesn't know."""
    for size in range(min(LONGEST, len(word) + 2), 0, -1):
        if found := [model.grams[x] for x in grams(word, size) if x in model.grams]:
            return model.scores[found].mean(0)
    return np.zeros(len(model.languages))


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the best language in the likelihoods of one word on average.

    A text that is null or has no letter gets "und" and 0; ties go to the first
    language by name.  Columns of these two names are replaced, all others kept.
    """
    own = [c for c in docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        model = shared.value
        words = [letter_runs(x.lower()) if x else [] for x in batch.column(text_col).to_pylist()]
        offsets = np.concatenate([[0], np.cumsum(list(map(len, words)), dtype=np.int64)])
        index: dict[str, int] = {}
        which = np.fromiter((index.setdefault(x, len(index)) for x in chain.from_iterable(words)), np.int64, offsets[-1])
        n_words = np.diff(offsets)
        if model.languages:
            rows = np.array([model.words.get(x, -1) for x in index], np.int64)
            scores = model.scores[rows] if len(rows) else np.zeros((0, len(model.languages)))
            for k, (word, row) in enumerate(zip(index, rows, strict=True)):
                if row < 0:
                    scores[k] = _score(word, model)
            mean = np.stack([sums(scores[which, k], offsets) for k in range(len(model.languages))], 1)
            mean /= np.maximum(n_words, 1)[:, None]
            likely = np.exp(mean - mean.max(1, keepdims=True))
            score = np.where(n_words > 0, likely.max(1) / likely.sum(1), 0)
            best = [model.languages[k] if n else UNKNOWN for k, n in zip(mean.argmax(1), n_words, strict=True)]
        else:
            score, best = np.zeros(len(words)), [UNKNOWN] * len(words)
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(best, pa.string()), pa.array(score)],
                                          [*own, "lang_pred", "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own)
    return map_batches(docs.select(*own), run, f"{schema}, lang_pred string, score double")
