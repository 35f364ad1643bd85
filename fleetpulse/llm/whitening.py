"""Whitening of embeddings: uncorrelated components of variance one.

Vectors are rounded to integers, so their scatter is an exact matrix, whatever
order Spark adds it up in.  Its eigenvalues and eigenvectors (see ``eigen``)
turn each vector into components with the largest variance first.  Repeated
vectors count once in the fit, so copies do not tilt it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.config import table_path
from fleetpulse.llm.eigen import characteristic_polynomial, largest_roots, unit_eigenvectors
from fleetpulse.llm.tables import stored

COMPONENTS = 16
# An entry c becomes floor(STEPS * c) + OFFSET.
STEPS, OFFSET = 64, 1_000_000
# Entries must fit a 64-bit integer after rounding.
MAX_ENTRY = 1e16
# Products of pieces of 20 bits add up exactly in doubles over this many rows.
PIECE_BITS, EXACT_ROWS = 20, 4096
# Sums leave the tasks in digits of this size.
DIGIT_BITS = 40
OUTPUT = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"


@dataclass(frozen=True)
class Whitening:
    """What turns a rounded vector into components: the number of fitted vectors,
    their sum, unit directions (one a row), variances and shares of the total."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray


def rounded(vector: Column) -> Column:
    """A vector in whole steps; null if it is null or holds an entry that is
    null, not finite or of magnitude ``MAX_ENTRY`` or more."""
    usable = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < MAX_ENTRY, F.lit(False)))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)
    return F.when(usable, steps)


def _gram(rows: np.ndarray) -> np.ndarray:
    """Exact sums of products of all pairs of columns of an integer matrix."""
    total = np.zeros((rows.shape[1],) * 2, dtype=object)
    for start in range(0, len(rows), EXACT_ROWS):
        left, pieces = rows[start : start + EXACT_ROWS], []
        while left.any():
            piece = np.fmod(left, 1 << PIECE_BITS)
            pieces.append(piece.astype(np.float64))
            left = (left - piece) >> PIECE_BITS
        for i, a in enumerate(pieces):
            for j, b in enumerate(pieces):
                total += (a.T @ b).astype(np.int64).astype(object) << (PIECE_BITS * (i + j))
    return total


def _sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A task's sums of products of its vectors' entries, and of a column of ones
    before them, in digits: row i, column j, place and digit."""
    total = 0
    for batch in batches:
        if len(batch):
            steps = np.stack(batch["steps"].to_numpy()).astype(np.int64) - OFFSET
            total = total + _gram(np.column_stack([np.ones(len(steps), dtype=np.int64), steps]))
    out = []
    for (i, j), left in np.ndenumerate(total) if isinstance(total, np.ndarray) else ():
        place = 0
        while i <= j and (left or not place):
            digit = left & ((1 << DIGIT_BITS) - 1) if left > 0 else -(-left & ((1 << DIGIT_BITS) - 1))
            out.append((i, j, place, digit))
            left = (left - digit) >> DIGIT_BITS
            place += 1
    yield pd.DataFrame(out, columns=["i", "j", "place", "digit"], dtype="int64")


def fit_whitening(distinct: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit to a table of distinct rounded vectors (column ``steps``) of one
    length.  Directions without variance are left out.  None if there is no
    vector.  Only the matrix of sums reaches the driver."""
    digits = distinct.select("steps").mapInPandas(_sums, "i int, j int, place int, digit long")
    sums = digits.groupBy("i", "j", "place").agg(F.sum("digit").alias("digit")).collect()
    if not sums:
        return None
    size = max(row["j"] for row in sums)
    gram = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, place, digit in sums:
        gram[i, j] += digit << (DIGIT_BITS * place)
        gram[j, i] = gram[i, j]
    n, total = gram[0, 0], gram[0, 1:]
    # n times the scatter around the mean, that is n * n times the covariance.
    scatter = n * gram[1:, 1:] - np.outer(total, total)
    trace = int(np.trace(scatter))
    roots = largest_roots(characteristic_polynomial(distinct.sparkSession, scatter), components) if trace else []
    return Whitening(
        n,
        total + n * OFFSET,
        unit_eigenvectors(scatter, roots),
        np.array([float(root) / n**2 for root in roots]),
        np.array([float(root / trace) for root in roots]),
    )


def apply_whitening(steps: pd.Series, fit: Whitening) -> tuple[np.ndarray, np.ndarray]:
    """For rounded vectors, n times the exact difference to the mean, and the
    components; one vector a row."""
    rows = np.stack(steps.to_numpy()).astype(np.int64)
    largest = int(np.abs(rows).max()) * fit.n + max(abs(int(c)) for c in fit.total)
    exact = np.int64 if largest < 2**63 else object
    centred = rows.astype(exact) * fit.n - fit.total.astype(exact)
    return centred, (centred.astype(np.float64) / fit.n) @ fit.directions.T / np.sqrt(fit.variances)


def _squared_lengths(centred: np.ndarray) -> list[Decimal | None]:
    """Exact squared length of each row; None beyond 38 digits."""
    if int(np.abs(centred).max()) ** 2 * centred.shape[1] >= 2**63:
        centred = centred.astype(object)
    return [Decimal(int(found)) if found < 10**38 else None for found in (centred * centred).sum(axis=1)]


def _identity_error(distinct: DataFrame, fit: Whitening) -> float:
    """Largest difference between the components' covariance over the fitted
    vectors, as computed from the components themselves, and the identity."""
    size = len(fit.variances)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size + 1, size + 1))
        for batch in batches:
            if len(batch):
                rows = np.column_stack([np.ones(len(batch)), apply_whitening(batch["steps"], fit)[1]])
                total += rows.T @ rows
        yield pd.DataFrame([(i, j, found) for (i, j), found in np.ndenumerate(total)], columns=["i", "j", "found"])

    sums = np.zeros((size + 1, size + 1))
    summed = distinct.select("steps").mapInPandas(products, "i int, j int, found double")
    for i, j, found in summed.groupBy("i", "j").agg(F.sum("found")).collect():
        sums[i, j] = found / fit.n
    return float(np.abs(sums[1:, 1:] - np.outer(sums[0, 1:], sums[0, 1:]) - np.eye(size)).max())


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened components of every vector.

    ``vectors`` has vec_id and embedding.  Returns a row per vector and component
    (numbered from 1 by falling variance): vec_id, component, n (distinct vectors
    fitted), deviation (n * n times the rounded vector's squared distance to the
    mean, exact), whitened, explained (the component's share of all variance) and
    identity_error (how far the components are from uncorrelated ones of variance
    one).

    Vectors that are null, empty, hold a null, non-finite or huge entry, or are
    not as long as most others give no rows.  Neither do components without
    variance, so a table of equal vectors, or an empty one, gives none.  Repeated
    rows and ids are rows like any others.
    """
    usable = vectors.select("vec_id", rounded(F.col("embedding")).alias("steps")).where("size(steps) > 0")
    lengths = usable.groupBy(F.size("steps").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    if common is not None:
        usable = usable.where(F.size("steps") == common["length"])
    distinct = stored(usable.select("steps").distinct(), "distinct_vectors")
    fit = fit_whitening(distinct, components)
    error = _identity_error(distinct, fit) if fit and len(fit.variances) else None

    if error is None:
        return usable.sparkSession.createDataFrame([], OUTPUT)

    @F.pandas_udf("deviation decimal(38,0), whitened array<double>")
    def project(steps: pd.Series) -> pd.DataFrame:
        centred, found = apply_whitening(steps, fit)
        return pd.DataFrame({"deviation": _squared_lengths(centred), "whitened": list(found)})

    return (
        usable.select("vec_id", F.inline(F.array(project("steps"))))
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(int(fit.n)).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(F.array(*map(F.lit, fit.explained.tolist())), F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 16 whitened components of all embeddings."""
    whitened = whiten(spark.read.parquet(table_path(tables_dir, "embeddings")))
    return whitened.withColumn("deviation", F.col("deviation").try_cast("long"))
