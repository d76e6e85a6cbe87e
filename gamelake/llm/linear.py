"""Logistic regression over hashed word n-grams, fitted by follow-the-regularised-leader updates.

Texts become sets of hashed n-grams.  The update keeps a learning rate for
each coordinate and an L1 term that holds most weights at exactly zero, so a
fitted model is a short list of (feature, weight) pairs: small enough to go to
every task, where a score is the sum of the weights that a text meets.

Fitting uses a bounded sample of labelled rows: their features are made in
parallel, then one task updates the weights row by row.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamelake.llm.words import TOKENS, gram_hashes, mix, slices, split_words


@dataclass(frozen=True)
class LinearSpec:
    """What a model sees and how it learns.

    grams: word distances of each feature kind, (0, 1) for pairs, (0, 2) for skip-grams.
    stems: also take each word's first so many bytes as a word, which joins its inflected forms.
    mark_repeats: a word equal to the one before it is read as a repeat mark.
    bits: features are hashed into 2**bits coordinates.
    sample_rows: at most so many labelled rows are learnt from.
    """

    grams: tuple[tuple[int, ...], ...]
    mark_repeats: bool = False
    stems: tuple[int, ...] = ()
    bits: int = 20
    sample_rows: int = 12_000
    epochs: int = 2
    alpha: float = 0.1
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 1.0


@dataclass(frozen=True)
class LinearModel:
    """Non-zero weights by coordinate, in ascending order, and the constant term."""

    spec: LinearSpec
    bias: float = 0.0
    index: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int32))
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0))


def features(texts: pa.Array, spec: LinearSpec) -> tuple[np.ndarray, np.ndarray]:
    """Text index and coordinate of every n-gram, repeats included."""
    words = split_words(texts, TOKENS)
    hashes = words.hash
    if spec.mark_repeats and len(hashes):
        again = np.zeros(len(hashes), bool)
        again[1:] = (hashes[1:] == hashes[:-1]) & (words.text[1:] == words.text[:-1])
        hashes = np.where(again, np.uint64(1), hashes)
    found = [gram_hashes(words, places, hashes) for places in spec.grams]
    found += [(mix(words.stems(size) + np.uint64(size)), words.text) for size in spec.stems]
    shift = np.uint64(64 - spec.bits)
    return np.concatenate([t for _, t in found]), np.concatenate([(h >> shift).astype(np.int32) for h, _ in found])


def _feature_sets(spec: LinearSpec) -> Callable:
    @F.arrow_udf("binary")
    def feature_set(texts: pa.Array) -> pa.Array:
        rows = []
        for _, part in slices(texts):
            text, index = features(part, spec)
            pairs = np.unique(text.astype(np.int64) << 32 | index)
            cuts = np.searchsorted(pairs >> 32, np.arange(1, len(part)))
            rows += [x.astype(np.int32).tobytes() for x in np.split(pairs & 0xFFFFFFFF, cuts)]
        return pa.array(rows, pa.binary())

    return feature_set


def _updates(spec: LinearSpec) -> Callable:
    """Fit one model to the rows of the only partition; yields its non-zero weights."""

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bias = 1 << spec.bits
        rows = [
            (np.append(np.frombuffer(x, np.int32), np.int32(bias)), y)
            for b in batches
            for x, y in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True)
        ]
        z, n = np.zeros(bias + 1), np.zeros(bias + 1)
        l1 = np.full(bias + 1, spec.l1)
        l1[bias] = 0.0

        def weights(i: np.ndarray | slice) -> np.ndarray:
            pull = np.maximum(np.abs(z[i]) - l1[i], 0.0) * np.sign(z[i])
            return -pull / ((spec.beta + np.sqrt(n[i])) / spec.alpha + spec.l2)

        for _ in range(spec.epochs if rows else 0):
            for i, y in rows:
                w = weights(i)
                error = 1.0 / (1.0 + np.exp(-np.clip(w.sum(), -35, 35))) - y
                grown = np.sqrt(n[i] + error * error)
                z[i] += error - (grown - np.sqrt(n[i])) / spec.alpha * w
                n[i] += error * error
        w = weights(slice(None))
        kept = np.flatnonzero(w)
        yield pa.RecordBatch.from_arrays([pa.array(kept.astype(np.int32)), pa.array(w[kept])], names=["index", "weight"])

    return fit


def fit_model(docs: DataFrame, labels: DataFrame, label: str, spec: LinearSpec, text: str = "text", key: str = "doc_id") -> LinearModel:
    """Learn ``labels[label]`` (0 or 1) from the texts of ``docs`` with the same key.

    Keys are taken in the order of their hash, up to ``spec.sample_rows``.  Null
    keys and labels, and keys with both labels, teach nothing.  Without any
    labelled row the model scores every text 0.5.
    """
    order = F.xxhash64("key")
    sample = (
        labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
        .where(F.col("key").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("key")
        .agg(F.min("label").alias("label"), F.max("label").alias("other"))
        .where("label = other")
        .orderBy(order, "key")
        .limit(spec.sample_rows)
        .select("key", "label")
    )
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key")
    made = (
        rows.select("key", "label", _feature_sets(spec)("text").alias("features"))
        .orderBy(order, "key", "features")
        .limit(spec.sample_rows)
        .coalesce(1)
        .select("features", "label")
    )
    found = made.mapInArrow(_updates(spec), "index int, weight double").toArrow().sort_by("index")
    index, weight = found["index"].to_numpy(), found["weight"].to_numpy()
    real = index < 1 << spec.bits
    return LinearModel(spec, float(weight[~real].sum()), index[real], weight[real])


def score(model: LinearModel, text: str | Column) -> Column:
    """Probability of label 1 for each whole text; null counts as empty."""
    size = 1 << model.spec.bits

    @F.arrow_udf("double")
    def probability(texts: pa.Array) -> pa.Array:
        table = np.zeros(size)
        table[model.index] = model.weight
        out = np.zeros(len(texts))
        for at, part in slices(texts):
            row, index = features(part, model.spec)
            hit = np.flatnonzero(table[index])
            pairs = np.unique(row[hit].astype(np.int64) << 32 | index[hit])
            out[at : at + len(part)] = np.bincount(pairs >> 32, table[pairs & 0xFFFFFFFF], len(part))
        return pa.array(1.0 / (1.0 + np.exp(-np.clip(out + model.bias, -35, 35))))

    return probability(text)
