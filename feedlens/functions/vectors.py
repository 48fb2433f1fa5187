"""Fixed-length vector arithmetic as unrolled, code-generated expressions.

Latent vectors have a fixed length, so a dot product is written as an
explicit sum of element products. Catalyst compiles that into the
whole-stage generated code, unlike an interpreted array lambda.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

FACTORS = 32


def dot(a: Column, b: Column, n: int = FACTORS) -> Column:
    """Dot product in double of two length-``n`` float arrays; NULL if either is NULL."""
    terms = [a[i].cast("double") * b[i].cast("double") for i in range(n)]
    return reduce(lambda x, y: x + y, terms)


def norm(a: Column, n: int = FACTORS) -> Column:
    return F.sqrt(dot(a, a, n))


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def is_zero_vector(a: Column, n: int = FACTORS) -> Column:
    return dot(a, a, n) == F.lit(0.0)
