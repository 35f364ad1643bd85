"""Eigenvalues and eigenvectors of large-integer symmetric matrices.

The characteristic polynomial is exact: it is computed modulo many primes, each
by a reduction to Hessenberg form, and put together by Chinese remaindering.
The primes are independent, so Spark deals them over its tasks.  All roots of
the polynomial are real, so the changes of sign after a shift count the roots
beyond it exactly, equal ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal, localcontext
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import SparkSession

# Bits to which an eigenvalue is known, and decimal digits of the vectors' arithmetic.
ROOT_BITS = 80
DIGITS = 60
INVERSE_STEPS = 2


def _is_prime(number: int) -> bool:
    """Miller-Rabin with bases that decide every number below 3.2 billion."""
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 3, 5, 7):
        value = pow(base, odd, number)
        if value not in (1, number - 1) and all(pow(value, 2**k, number) != number - 1 for k in range(1, twos)):
            return False
    return True


def _primes(bits: int) -> list[int]:
    """Primes below 2 ** 31 whose product has more than ``bits`` bits."""
    found, number = [], 2**31 - 1
    while 30 * len(found) <= bits:
        if _is_prime(number):
            found.append(number)
        number -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """Characteristic polynomial of an integer matrix modulo a prime below
    2 ** 31, lowest power first."""
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for j in range(size - 2):
        below = np.flatnonzero(h[j + 1 :, j])
        if not len(below):
            continue
        pivot, row = j + 1, j + 1 + int(below[0])
        h[[pivot, row]] = h[[row, pivot]]
        h[:, [pivot, row]] = h[:, [row, pivot]]
        factors = h[j + 2 :, j] * pow(int(h[pivot, j]), -1, prime) % prime
        h[j + 2 :] = (h[j + 2 :] - factors[:, None] * h[pivot] % prime) % prime
        h[:, pivot] = (h[:, pivot] + (h[:, j + 2 :] * factors % prime).sum(axis=1)) % prime
    # Row k is the polynomial of the leading k by k block.
    leading = np.zeros((size + 1, size + 1), dtype=np.int64)
    leading[0, 0] = 1
    for k in range(size):
        weights, product = np.zeros(k + 1, dtype=np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = h[i, k] * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
        leading[k + 1, 1:] = leading[k, :-1]
        leading[k + 1] = (leading[k + 1] - (weights[:, None] * leading[: k + 1] % prime).sum(axis=0)) % prime
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Characteristic polynomial of a symmetric, positive semidefinite matrix of
    Python integers, lowest power first."""
    size = len(matrix)
    # The coefficients' magnitudes add up to the product of (1 + eigenvalue).
    primes = _primes(size * (int(np.trace(matrix)) // size + 2).bit_length() + 1)

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "found": [polynomial_modulo(matrix, primes[i]) for i in batch["id"]]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    parts = spark.range(0, len(primes), 1, tasks).mapInPandas(reduce, "id long, found array<long>").collect()
    total, modulus = np.zeros(size + 1, dtype=object), 1
    for row in parts:
        prime = primes[row["id"]]
        missing = (np.array(row["found"], dtype=object) - total) * pow(modulus, -1, prime) % prime
        total, modulus = total + missing * modulus, modulus * prime
    return [int(c if 2 * c < modulus else c - modulus) for c in total]


def largest_roots(polynomial: list[int], count: int, bits: int = ROOT_BITS) -> list[Decimal]:
    """The largest positive roots, falling, of an integer polynomial that has
    only real roots; equal roots are repeated.  Each is known to ``bits`` bits."""
    degree = len(polynomial) - 1
    scale = bits
    while True:
        # Roots of the scaled polynomial are those of the original times 2 ** scale.
        scaled = [c << (scale * (degree - k)) for k, c in enumerate(polynomial)]

        @lru_cache(maxsize=None)
        def beyond(point: int) -> int:
            """Number of roots greater than a point."""
            shifted = scaled[::-1]
            for k in range(degree, 0, -1):
                shifted[: k + 1] = accumulate(shifted[: k + 1], lambda carried, c: carried * point + c)
            signs = [c > 0 for c in shifted if c]
            return sum(a != b for a, b in zip(signs, signs[1:]))

        def is_positive(point: int) -> bool:
            """Whether the polynomial is positive at a point."""
            value = 0
            for c in reversed(scaled):
                value = value * point + c
            return value > 0

        top = abs(scaled[-2]) + 1  # no root exceeds the sum of all
        found = []
        for k in range(min(count, beyond(0))):
            low, high, alone = 0, top, False
            while high - low > max(1, low >> bits):
                middle = (low + high) // 2
                # Once no other root is left, the sign alone tells the root's side.
                alone = alone or (beyond(low) == k + 1 and beyond(high) == k)
                is_beyond = is_positive(middle) != (k % 2 == 0) if alone else beyond(middle) > k
                low, high = (middle, high) if is_beyond else (low, middle)
            found.append((low, high))
        if not found or found[-1][0] >> (bits // 2):
            with localcontext() as context:
                context.prec = DIGITS
                return [Decimal(low + high) / 2 / (1 << scale) for low, high in found]
        scale *= 2  # the smallest root is too small for this scale


def _solve(matrix: np.ndarray, right: np.ndarray, smallest: Decimal) -> np.ndarray:
    """Solve a nearly singular system by elimination with row pivots; a pivot of
    zero counts as ``smallest``."""
    rows = np.column_stack([matrix, right])
    size = len(matrix)
    for j in range(size):
        pivot = max(range(j, size), key=lambda i: abs(rows[i, j]))
        rows[[j, pivot]] = rows[[pivot, j]]
        if not rows[j, j]:
            rows[j, j] = smallest
        rows[j + 1 :, j:] -= np.outer(rows[j + 1 :, j] / rows[j, j], rows[j, j:])
    solution = rows[:, size].copy()
    for j in range(size - 1, -1, -1):
        solution[j] = (solution[j] - rows[j, j + 1 : size] @ solution[j + 1 :]) / rows[j, j]
    return solution


def unit_eigenvectors(matrix: np.ndarray, roots: list[Decimal]) -> np.ndarray:
    """Orthogonal unit eigenvectors, one a row, for falling eigenvalues of a
    symmetric matrix of Python integers.  Inverse iteration finds the null space
    of the matrix less the eigenvalue; equal eigenvalues share one and get
    vectors at right angles.  The entry of largest magnitude is positive."""
    size = len(matrix)
    with localcontext() as context:
        context.prec = DIGITS
        exact = np.array([[Decimal(int(c)) for c in row] for row in matrix], dtype=object).reshape(size, size)
        found: list[np.ndarray] = []
        for k, root in enumerate(roots):
            shifted = exact.copy()
            shifted[range(size), range(size)] -= root
            # Any start will do that has a share of every direction.
            vector = np.array([Decimal(1 + (i * (2 * k + 1)) % (size + 3)) / (i + k + 1) for i in range(size)], dtype=object)
            for _ in range(INVERSE_STEPS):
                vector = _solve(shifted, vector, root.scaleb(-DIGITS))
                for _ in range(2):
                    vector /= (vector @ vector).sqrt()
                    for other in found:
                        vector = vector - (vector @ other) * other
                vector /= (vector @ vector).sqrt()
            found.append(vector if vector[np.abs(vector).argmax()] > 0 else -vector)
    return np.array(found, dtype=np.float64).reshape(len(roots), size)
