"""Document quality by a factorisation machine.

A document's features are its distinct words, hashed into buckets, and steps of
structure statistics (case, symbols, repetition, line and word lengths) and of
metadata columns.  Each feature has a weight and a short vector; a pair of
features counts with the product of their vectors.  All pairs together are
half the square of the summed vectors less the sum of their squares, so a
score takes time in proportion to the features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carflow.llm.tables import map_batches, text_buffer
from carflow.llm.words import sums, word_hashes

BUCKETS = 1 << 16  # of hashed words
STEPS = 32  # of a statistic
FACTORS = 8
TRAINING_DOCS = 20_000  # about as many labelled documents teach the model, whatever their number
EPOCHS = 8
RATE = 0.05
DECAY = 1e-5

# Byte classes whose shares are statistics: upper case, digits, white space, line ends, other ASCII symbols, non-ASCII.
CLASSES = [range(65, 91), range(48, 58), (32, 9, 11, 12, 13), (10,),
           (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)), range(128, 256)]
N_STATISTICS = len(CLASSES) + 6


class QualityModel(NamedTuple):
    bias: float
    weights: np.ndarray
    factors: np.ndarray


def features(texts: pa.Array, metadata: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all ``texts`` in a row, and where each text's begin, with the end last."""
    data, at = text_buffer(texts)
    hashes, offsets = word_hashes(texts)
    n_docs, n_bytes, n_words = len(texts), np.diff(at), np.diff(offsets)
    doc = np.repeat(np.arange(n_docs), n_words)
    # Distinct words of each document, with their counts.
    keys, counts = np.unique(doc.astype(np.uint64) << np.uint64(16) | hashes & np.uint64(BUCKETS - 1), return_counts=True)
    owner, bucket = (keys >> np.uint64(16)).astype(np.int64), (keys & np.uint64(BUCKETS - 1)).astype(np.int64)
    distinct = np.bincount(owner, minlength=n_docs)
    most = np.zeros(n_docs)
    np.maximum.at(most, owner, counts)

    shares = []
    for members in CLASSES:
        table = np.zeros(256, np.uint8)
        table[list(members)] = 1
        shares.append(np.sqrt(sums(table[data], at) / np.maximum(n_bytes, 1)))  # small shares differ most
    some = np.maximum(n_words, 1)
    again = np.concatenate([hashes[1:] == hashes[:-1], [False]])[:len(hashes)]  # the next word is the same
    statistics = [*shares, np.sqrt(sums(again, offsets) / some), distinct / some, np.sqrt(most / some), n_bytes / some / 32, np.log1p(n_words) / 16,
                  np.log1p(n_bytes) / 20, *(np.where(np.isnan(x), 1, np.log1p(np.maximum(x, 0)) / 20) for x in metadata)]
    steps = np.stack([np.clip(np.nan_to_num(x) * STEPS, 0, STEPS - 1).astype(np.int64) for x in statistics], 1)
    steps += BUCKETS + STEPS * np.arange(len(statistics))

    number = np.concatenate([bucket, steps.ravel()])
    value = np.concatenate([1 / np.sqrt(distinct[owner]), np.full(steps.size, 1 / np.sqrt(len(statistics)))])
    owner = np.concatenate([owner, np.repeat(np.arange(n_docs), len(statistics))])
    order = np.argsort(owner, kind="stable")
    ends = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n_docs))])
    return number[order], value[order], ends


def predict(model: QualityModel, number: np.ndarray, value: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Probability of good quality of each document."""
    total = model.bias + sums(model.weights[number] * value, ends)
    for factor in model.factors.T:
        x = factor[number] * value
        total += (sums(x, ends) ** 2 - sums(x * x, ends)) / 2
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _train(number: np.ndarray, value: np.ndarray, ends: np.ndarray, label: np.ndarray, n_features: int) -> QualityModel:
    """Log loss by AdaGrad over small groups of documents."""
    pick = np.random.default_rng(0)
    weights, factors = np.zeros(n_features), pick.normal(0, 0.05, (n_features, FACTORS))
    seen_w, seen_v, bias, seen_b = np.full(n_features, 1e-4), np.full(factors.shape, 1e-4), 0.0, 1e-4
    for _ in range(EPOCHS if len(label) else 0):
        for group in np.array_split(pick.permutation(len(label)), max(1, len(label) // 64)):
            sizes = ends[group + 1] - ends[group]
            at = np.concatenate([np.arange(ends[k], ends[k + 1]) for k in group])
            idx, x, own = number[at], value[at][:, None], np.concatenate([[0], np.cumsum(sizes)])
            error = predict(QualityModel(bias, weights, factors), idx, x[:, 0], own) - label[group]
            error_of = np.repeat(error, sizes)[:, None]
            vx = factors[idx] * x
            summed = np.repeat(np.add.reduceat(vx, own[:-1]), sizes, 0)
            used, back = np.unique(idx, return_inverse=True)
            to_w, to_v = np.zeros(len(used)), np.zeros((len(used), FACTORS))
            np.add.at(to_w, back, (error_of * x)[:, 0])
            np.add.at(to_v, back, error_of * x * (summed - vx))
            to_w, to_v = to_w / len(group) + DECAY * weights[used], to_v / len(group) + DECAY * factors[used]
            seen_w[used] += to_w ** 2
            seen_v[used] += to_v ** 2
            seen_b += error.mean() ** 2
            weights[used] -= RATE * to_w / np.sqrt(seen_w[used])
            factors[used] -= RATE * to_v / np.sqrt(seen_v[used])
            bias -= RATE * error.mean() / np.sqrt(seen_b)
    return QualityModel(float(bias), weights.astype(np.float32), factors.astype(np.float32))


def _columns(batch: pa.RecordBatch, text_col: str, metadata: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = [batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in metadata]
    return features(batch.column(text_col), values)


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                metadata: tuple[str, ...] = ()) -> QualityModel:
    """Learn from rows with a label of 0 or 1; the caller bounds how many there are (see :func:`sample_labels`).

    ``metadata`` names numeric columns.  Without both labels, all documents get the same score.
    """
    names = list(metadata)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        number, value, ends = _columns(batch, text_col, names)
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in
                 (number.astype(np.int32), value.astype(np.float32))]
        return pa.RecordBatch.from_arrays([batch.column(label_col).cast(pa.float64()), *lists], ["label", "number", "value"])

    rows = labelled.filter(F.col(label_col).isin(0, 1)).select(text_col, label_col, *names)
    found = map_batches(rows, run, "label double, number array<int>, value array<float>").toArrow().combine_chunks()
    found = found.sort_by("label")  # the same order for any partitioning, but for equal labels
    label, sizes = found["label"].to_numpy(), pc.list_value_length(found["number"]).to_numpy()
    number, value = (pc.list_flatten(found[c]).to_numpy() for c in ("number", "value"))
    return _train(number, value, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]), label,
                  BUCKETS + STEPS * (N_STATISTICS + len(names)))


def sample_labels(labels: DataFrame, training_docs: int = TRAINING_DOCS, id_col: str = "doc_id") -> DataFrame:
    """All ``labels``, or about ``training_docs`` of many, picked by hash; small enough to broadcast."""
    n = labels.count()
    if n <= training_docs:
        return labels
    return labels.filter(F.pmod(F.xxhash64(id_col), F.lit(1 << 20)) < int(training_docs / n * (1 << 20)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  metadata: tuple[str, ...] = ()) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted``, 1 from a half on, else 0.

    Null and empty texts are scored alike, by their lack of words.  Columns of
    these two names are replaced, all others kept.
    """
    own = [c for c in docs.columns if c not in ("score", "predicted")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        score = predict(shared.value, *_columns(batch, text_col, list(metadata)))
        return pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), pa.array(score),
                                           pa.array((score >= 0.5).astype(np.int32))], [*own, "score", "predicted"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in own)
    return map_batches(docs.select(*own), run, f"{schema}, score double, predicted int")
