"""Quality score of texts by a factorisation machine.

Features are a text's distinct words, hashed, and measures of its structure.
Besides a weight, each feature has a short vector; the product of two vectors
weighs their pair.  The sum over all pairs takes linear time, as half of the
squared sum of the vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.labelled import held_out, quality_labels, training_texts
from fleetpulse.llm.tables import documents
from fleetpulse.llm.words import word_hashes, word_spans

# Labelled documents that the model is fitted on, at most.
TRAINING_ROWS = 4000
WORD_FEATURES = 1 << 13
RANK = 4
KEEP_SCORE = 0.3

_KINDS = {
    "upper": range(0x41, 0x5B),
    "lower": range(0x61, 0x7B),
    "digits": range(0x30, 0x3A),
    "symbols": b"#*$%&|<>@^~_=+\\{}[]",
    "ends": b".!?",
    "shouts": b"!",
    "bars": b"|",
}
_KIND_TABLE = np.zeros((256, len(_KINDS)))
for _column, _members in enumerate(_KINDS.values()):
    _KIND_TABLE[list(_members), _column] = 1
N_FEATURES = WORD_FEATURES + len(_KINDS) + 5


def features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of a text.  Values lie between 0 and about 1;
    null counts as empty, and an empty text has structure alone."""
    data = (text or "").encode()
    spans = word_spans(data)
    words = word_hashes(data, spans)
    distinct = np.unique(words)
    numbers = np.unique((distinct % np.uint64(WORD_FEATURES)).astype(np.int64))
    shares = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ _KIND_TABLE / max(1, len(data))
    lines = data.split(b"\n")
    n = max(1, len(words))
    structure = [
        1.0,
        np.log1p(len(words)) / 10,
        len(distinct) / n,
        (spans[1] - spans[0]).sum() / n / 10,
        len(set(lines)) / len(lines),
    ]
    return (
        np.concatenate([numbers, np.arange(WORD_FEATURES, N_FEATURES)]),
        np.concatenate([np.full(len(numbers), len(numbers) ** -0.5 if len(numbers) else 0.0), shares, structure]),
    )


@dataclass
class FactorisationMachine:
    """Weights and vectors of all features; scores are probabilities."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def _sums(self, numbers, values, starts):
        scaled = self.vectors[numbers] * values[:, None]
        total = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled**2, starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        margin = self.bias + linear + 0.5 * (total**2 - squares).sum(axis=1)
        return scaled, total, 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def score(self, rows: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Probability of good quality for each text's features."""
        return self._sums(*_joined(rows))[2] if rows else np.zeros(0)


def _joined(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(numbers) for numbers, _ in rows])
    return np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), np.cumsum(sizes) - sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, steps: int = 750, rate: float = 0.1) -> FactorisationMachine:
    """Fit by logistic loss with at least ``steps`` AdaGrad steps of 64 rows.
    Without rows, all scores are 0.5."""
    random = np.random.default_rng(5)
    model = FactorisationMachine(0.0, np.zeros(N_FEATURES), random.normal(0, 0.05, (N_FEATURES, RANK)))
    if not rows:
        return FactorisationMachine(0.0, model.weights, np.zeros_like(model.vectors))
    seen_bias, seen_weights, seen_vectors = 1.0, np.ones(N_FEATURES), np.ones((N_FEATURES, RANK))
    batches = -(-len(rows) // 64)
    for _ in range(-(-steps // batches)):
        for batch in np.array_split(random.permutation(len(rows)), batches):
            numbers, values, starts = _joined([rows[i] for i in batch])
            scaled, total, score = model._sums(numbers, values, starts)
            error = (score - labels[batch]) / len(batch) * 8
            row = np.repeat(np.arange(len(batch)), np.diff(np.append(starts, len(numbers))))
            weight_step = np.zeros(N_FEATURES)
            np.add.at(weight_step, numbers, error[row] * values)
            vector_step = np.zeros((N_FEATURES, RANK))
            np.add.at(vector_step, numbers, (error[row] * values)[:, None] * (total[row] - scaled))
            weight_step += 1e-4 * model.weights
            seen_bias += error.sum() ** 2
            seen_weights += weight_step**2
            seen_vectors += vector_step**2
            model.bias -= rate * error.sum() / seen_bias**0.5
            model.weights -= rate * weight_step / np.sqrt(seen_weights)
            model.vectors -= rate * vector_step / np.sqrt(seen_vectors)
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents outside the held-out fold."""

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].to_numpy(),
                    "quality": batch["quality"].to_numpy(),
                    "numbers": [numbers.astype(np.int16) for numbers, _ in found],
                    "values": [values.astype(np.float32) for _, values in found],
                }
            )

    schema = "doc_id long, quality int, numbers array<short>, values array<float>"
    sample = training_texts(docs, labels, rows).mapInPandas(extract, schema).toArrow().to_pandas()
    sample = sample.sort_values("doc_id", kind="stable")
    pairs = [(n.astype(np.int64), v.astype(np.float64)) for n, v in zip(sample["numbers"], sample["values"])]
    return fit(pairs, sample["quality"].to_numpy(dtype=np.float64))


def quality_score(model: FactorisationMachine):
    """A column function that scores texts."""

    def score(texts: pd.Series) -> pd.Series:
        found = []
        for start in range(0, len(texts), 256):
            found.append(model.score([features(text) for text in texts.iloc[start : start + 256]]))
        return pd.Series(np.concatenate(found) if found else np.zeros(0))

    return F.pandas_udf(score, "double")


def keep_good(docs: DataFrame, labels: DataFrame, least: float = KEEP_SCORE) -> DataFrame:
    """Documents that score ``least`` or more, unchanged, with all columns.
    Null and empty texts are scored like others; an empty table stays empty."""
    score = quality_score(fit_quality(docs, labels))
    return docs.select(F.struct("*").alias("row"), score("text").alias("score")).where(F.col("score") >= least).select("row.*")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document; the held-out fifth tests the model."""
    docs = documents(spark, tables_dir)
    score = quality_score(fit_quality(docs, quality_labels(spark, tables_dir)))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= KEEP_SCORE).cast("int")
    )
