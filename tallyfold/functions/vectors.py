"""Expressions on `array<double>` columns that stay within generated code."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyfold.functions.numeric import INFINITY


def is_finite_vector(vector: Column | str, size: int) -> Column:
    """True for exactly `size` values that are all finite and not null; false for anything else."""
    # NaN sorts above infinity, and `array_contains` gives null for an array that holds a null.
    finite = (F.array_max(vector) < INFINITY) & ~F.array_contains(vector, -INFINITY)
    return F.coalesce(
        (F.size(vector) == size) & (finite if size else True), F.lit(False)
    )


def require_length(vector: str, size: int) -> Column:
    """The named column, failing the job on a vector of another length."""
    refusal = F.raise_error(f"the vectors in {vector} must all be equally long")
    return F.when(F.size(vector) == size, F.col(vector)).otherwise(refusal)


def dot(vector: str, coefficients: Sequence[float]) -> Column:
    """The inner product of the named column with fixed coefficients."""
    return F.expr(
        " + ".join(
            f"get(`{vector}`, {i}) * {float(c)!r}D" for i, c in enumerate(coefficients)
        )
    )
