"""Text quality classifier: a linear support vector machine over Naive Bayes features.

The features of a text are indicators of hashed character trigrams and of the
patterns in which neighbouring words repeat.  Each indicator is scaled by the
log ratio of its smoothed class frequencies, the vector is brought to unit
length, and a hinge-loss model with an L2 penalty is fitted by dual coordinate
descent.  Fitting uses a bounded sample of labelled texts; every text is scored
whole, in one pass without a shuffle.

Null and empty texts have no features and get the score of the bias alone.
Rows are never merged: repeated documents are scored alike, one row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.text_hash import word_hashes

BUCKETS = 1 << 18
_SLICE = 1 << 20


def features(text: str | None) -> np.ndarray:
    """Sorted buckets of the text's indicators."""
    data = (text or "").encode("utf-8", "surrogatepass")
    seen = np.zeros(BUCKETS, bool)
    for at in range(0, len(data), _SLICE):
        b = np.frombuffer(data, np.uint8, min(_SLICE + 2, len(data) - at), at).astype(np.uint32)
        if len(b) > 2:
            gram = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
            seen[(gram * np.uint32(2654435761)) >> np.uint32(14)] = True
    words, _ = word_hashes(data, fold_case=False)
    same = (words[1:] == words[:-1]).astype(np.int64)
    if len(same) > 2:
        seen[same[:-2] * 4 + same[1:-1] * 2 + same[2:]] = True
    return np.flatnonzero(seen).astype(np.int32)


def log_count_ratios(rows: list[np.ndarray], labels: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """Per bucket: log of its share among positive texts over that among negative ones."""
    counts = np.full((2, BUCKETS), smoothing)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    shares = counts / (np.bincount(labels, minlength=2)[:, None] + 2 * smoothing)
    return np.log(shares[1] / shares[0])


def fit_hinge(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, penalty: float = 1.0,
              epochs: int = 30, seed: int = 0) -> tuple[np.ndarray, float]:
    """Weights and bias of min |w|^2/2 + penalty * sum(hinge), by dual coordinate descent.

    Errors on either class weigh the same in total, however many texts it has."""
    values = [_unit(ratios[row]) for row in rows]
    sign = np.where(labels == 1, 1.0, -1.0)
    size = np.bincount(labels, minlength=2)
    upper = penalty * len(labels) / (2.0 * np.maximum(size[labels], 1))
    weights, bias, alpha = np.zeros(BUCKETS), 0.0, np.zeros(len(rows))
    norms = np.array([v @ v + 1.0 for v in values])
    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        largest = 0.0
        for i in rng.permutation(len(rows)):
            slope = sign[i] * (weights[rows[i]] @ values[i] + bias) - 1.0
            new = min(max(alpha[i] - slope / norms[i], 0.0), upper[i])
            if new != alpha[i]:
                step = (new - alpha[i]) * sign[i]
                weights[rows[i]] += step * values[i]
                bias += step
                largest = max(largest, abs(new - alpha[i]))
                alpha[i] = new
        if largest < 1e-3:
            break
    return weights, bias


def _unit(v: np.ndarray) -> np.ndarray:
    length = np.sqrt(v @ v)
    return v / length if length else v


def fit(labelled: DataFrame, text: str = "text", label: str = "label",
        seed: int = 0) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit on all rows of ``labelled``, which the caller has bounded.

    Without texts of both classes the model scores every text 0.5.  Featurising is distributed; one task fits the model on the bucket lists."""
    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [features(t).tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["row", "label"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, labels = [], []
        for batch in batches:
            rows += batch.column(0).to_pylist()
            labels += batch.column(1).to_pylist()
        order = sorted(range(len(rows)), key=lambda i: (rows[i], labels[i]))  # whatever order tasks deliver
        kept = [np.frombuffer(rows[i], np.int32) for i in order]
        marks = np.array([labels[i] for i in order], np.int64)
        if len(np.unique(marks)) < 2:
            return
        ratios = log_count_ratios(kept, marks)
        weights, bias = fit_hinge(kept, marks, ratios, seed=seed)
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.astype(np.float32).tobytes()], pa.binary()) for x in (ratios, weights)]
            + [pa.array([bias], pa.float64())], ["ratios", "weights", "bias"])

    rows = (labelled.select(F.col(text).alias("text"), F.col(label).cast("int").alias("label"))
            .mapInArrow(featurise, "row binary, label int").repartition(1))
    model = rows.mapInArrow(train, "ratios binary, weights binary, bias double").first()
    if model is None:
        return np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32), 0.0
    return np.frombuffer(model[0], np.float32), np.frombuffer(model[1], np.float32), model[2]


def bounded_sample(docs: DataFrame, labels: DataFrame, max_per_class: int, key: str = "doc_id",
                   label: str = "label", text: str = "text") -> DataFrame:
    """(text, label) of up to ``max_per_class`` texts a class, chosen by a hash of the key.

    Keys labelled both ways are left out.  Only the chosen keys are broadcast."""
    sure = (labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1)).groupBy(key)
            .agg(F.min(label).alias("label"), F.max(label).alias("_other"))
            .where("label = _other").select(F.col(key).alias("_key"), "label"))
    chosen = None
    for value in (0, 1):
        part = sure.where(F.col("label") == value).orderBy(F.xxhash64("_key"), "_key").limit(max_per_class)
        chosen = part if chosen is None else chosen.union(part)
    texts = docs.select(F.col(key).alias("_doc"), F.col(text).alias("text"))
    return texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_key")).select("text", "label")


def score(docs: DataFrame, model: tuple[np.ndarray, np.ndarray, float], text: Column | str = "text",
          output: str = "score") -> DataFrame:
    """``docs`` with column ``output``: the logistic function of the margin, 0 to 1.

    A column of that name in ``docs`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def margin_score(texts):
        ratios, weights, bias = shared.value
        product, square = weights * ratios, ratios * ratios
        out = np.empty(len(texts))
        for i, t in enumerate(texts):
            row = features(t)
            length = np.sqrt(square[row].sum(dtype=np.float64))
            out[i] = bias + (product[row].sum(dtype=np.float64) / length if length else 0.0)
        return texts.__class__(1 / (1 + np.exp(-4 * np.clip(out, -20, 20))))

    return docs.withColumn(output, margin_score(F.col(text) if isinstance(text, str) else text))
