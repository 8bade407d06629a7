"""Dense factor arrays as columns.

Dot products are computed with higher-order functions, so scoring a review
against stored factors stays inside the JVM; float factors are widened to
double before they are multiplied and summed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    """Sum of element-wise products in double precision."""
    products = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(products, F.lit(0.0), lambda acc, v: acc + v)


def norm(a: Column) -> Column:
    """Euclidean length in double precision."""
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of the angle between two arrays; NULL when either is all zero."""
    denominator = norm(a) * norm(b)
    return F.when(denominator > 0, dot(a, b) / denominator)
