"""A document quality score learned from labelled documents.

A text is described by a dozen statistics (length, repetition, kinds of characters).
Random Fourier features of these approximate a Gaussian kernel, ridge regression on the
features gives a raw score, and isotonic regression on labelled rows kept apart from the
fit turns it into a probability.

The statistics are computed once for all documents and stored, since they are small.
Fitting needs sums only: every task adds up its normal equations, Spark adds up the tasks,
and the driver receives a matrix whose size depends on the number of features alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.operators.storage import store

STATISTICS = ("log_chars", "log_words", "word_length", "distinct_words", "distinct_pairs", "echoes", "capitals",
              "digits", "symbols", "sentence_marks", "other_bytes", "line_breaks", "distinct_lines")
_CLASSES = np.zeros((5, 256))
for _row, _bytes in enumerate((range(65, 91), range(48, 58), b"#*$%&|<>!@^~_=+/\\{}[]", b".,;:?", range(128, 256))):
    _CLASSES[_row, list(_bytes)] = 1


def text_statistics(text: str | None) -> list[float]:
    """The values named in ``STATISTICS``; null counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), [line for line in data.split(b"\n") if line]
    n, size = max(1, len(words)), max(1, len(data))
    kinds = _CLASSES @ np.bincount(np.frombuffer(data, np.uint8), minlength=256) / size
    return [np.log1p(len(data)), np.log1p(len(words)), len(data) / n, len(set(words)) / n, len(set(zip(words, words[1:]))) / n,
            sum(map(eq, words, words[1:])) / n, *kinds, data.count(b"\n") / n, len(set(lines)) / max(1, len(lines))]


def statistics(text: Column) -> Column:
    @F.pandas_udf("array<double>")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return of_texts(text)


def sum_vectors(vectors: DataFrame, column: str) -> np.ndarray:
    """The sum over all rows of an array column; the driver receives one row per position."""
    rows = vectors.select(F.posexplode(column).alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    return rows.sort_values("at")["x"].to_numpy()


class FourierRidge:
    """Random Fourier features of standardized statistics, and ridge weights on them."""

    def __init__(self, mean: np.ndarray, deviation: np.ndarray, features: int, width: float, seed: int):
        rng = np.random.default_rng(seed)
        self.mean, self.deviation = mean, np.where(deviation > 1e-9, deviation, 1.0)
        self.directions = rng.normal(size=(len(mean), features)) / (width * np.sqrt(len(mean)))
        self.phases = rng.uniform(0, 2 * np.pi, features)
        self.weights = np.zeros(features + 1)

    def features(self, statistics: pd.Series) -> np.ndarray:
        x = np.clip((np.stack(statistics.to_numpy()) - self.mean) / self.deviation, -4, 4)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])

    def fit(self, labelled: DataFrame, ridge: float) -> None:
        """``labelled`` has ``statistics`` and ``label``."""

        def equations(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = None
            for batch in batches:
                z = self.features(batch["statistics"])
                part = np.vstack([z.T @ z, batch["label"].to_numpy(float) @ z])
                total = part if total is None else total + part
            if total is not None:
                yield pd.DataFrame({"sums": [total.ravel()]})

        size = len(self.weights)
        sums = sum_vectors(labelled.mapInPandas(equations, "sums array<double>"), "sums").reshape(size + 1, size)
        self.weights = np.linalg.solve(sums[:-1] + ridge * np.eye(size), sums[-1])

    def raw(self, statistics: pd.Series) -> np.ndarray:
        return self.features(statistics) @ self.weights


def isotonic(x: np.ndarray, mean: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Non-decreasing values closest to ``mean``, by pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, size in zip(mean[np.argsort(x)], weight[np.argsort(x)]):
        pools.append([value, size, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([p[0] for p in pools], [p[2] for p in pools])


def quality_scores(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    features: int = 256,
    width: float = 1.0,
    ridge: float = 1e-2,
    seed: int = 7,
    bins: int = 1000,
) -> DataFrame:
    """``id, score`` for every row of ``docs``; ``score`` estimates the chance of label 1.

    ``learn_from`` is a condition on ``id`` that admits a document's label to learning. A
    fifth of those, by a hash of the id, calibrates and the others fit. Null and empty texts are
    scored like any other. Repeated labels of an id are averaged and rounded, null ones
    ignored. Without labels of both values every score is the labels' mean, or 0.5.
    """
    described = store(docs.select(F.col(f"`{id_col}`").alias("id"), statistics(F.col(f"`{text_col}`")).alias("statistics")),
                      "text-statistics")
    votes = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").cast("double").alias("label")).dropna()
    votes = votes.where(learn_from).groupBy("id").agg(F.round(F.avg("label")).alias("label"))
    labelled = store(described.join(votes, "id").withColumn("calibrates", F.pmod(F.xxhash64("id"), F.lit(5)) == 0), "labelled-statistics")

    seen = labelled.agg(F.avg("label").alias("mean")).first()["mean"]
    if seen is None or seen in (0.0, 1.0):
        return described.select("id", F.lit(0.5 if seen is None else seen).alias("score"))
    moments = described.agg(*[f(F.col("statistics")[i]) for f in (F.avg, F.stddev_pop) for i in range(len(STATISTICS))]).first()
    model = FourierRidge(np.array(moments[: len(STATISTICS)]), np.array(moments[len(STATISTICS) :]), features, width, seed)
    fitted_on = labelled.where(~F.col("calibrates"))
    model.fit(fitted_on if not fitted_on.isEmpty() else labelled, ridge)

    @F.pandas_udf("double")
    def raw_score(statistics: pd.Series) -> pd.Series:
        return pd.Series(np.clip(model.raw(statistics), -0.5, 1.5))

    held = labelled.where("calibrates")
    binned = (held if not held.isEmpty() else labelled).select("label", F.floor(raw_score("statistics") * bins / 2).alias("bin"))
    binned = binned.groupBy("bin").agg(F.avg("label").alias("mean"), F.count("*").alias("n")).toPandas().sort_values("bin")
    at = (binned["bin"].to_numpy() + 0.5) * 2 / bins
    level = isotonic(at, binned["mean"].to_numpy(), binned["n"].to_numpy(float))

    @F.pandas_udf("double")
    def calibrated(raw: pd.Series) -> pd.Series:
        # A trace of the raw score keeps the order of documents on the same step.
        return pd.Series(0.99 * np.interp(raw, at, level) + 0.01 * (raw + 0.5) / 2)

    return described.select("id", calibrated(raw_score("statistics")).alias("score"))
