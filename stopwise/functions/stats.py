"""Statistical column expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    exp,
    lit,
    shiftrightunsigned,
    sqrt,
    try_divide,
    when,
    xxhash64,
)

# Hart's rational approximation of the normal tail (Computer Approximations, 1968), highest
# power first. Its absolute error is below 1e-14.
_TAIL_NUMERATOR = (
    0.0352624965998911,
    0.700383064443688,
    6.37396220353165,
    33.912866078383,
    112.079291497871,
    221.213596169931,
    220.206867912376,
)
_TAIL_DENOMINATOR = (
    0.0883883476483184,
    1.75566716318264,
    16.064177579207,
    86.7807322029461,
    296.564248779674,
    637.333633378831,
    793.826512519948,
    440.413735824752,
)


def _evaluate_polynomial(coefficients: Sequence[float], x: Column) -> Column:
    return reduce(
        lambda acc, coef: acc * x + coef, coefficients[1:], lit(coefficients[0])
    )


def normal_cdf(z: Column) -> Column:
    """Evaluate the standard normal cumulative distribution function at `z`."""
    abs_z = F.abs(z)
    tail = (
        exp(abs_z * abs_z / -2)
        * _evaluate_polynomial(_TAIL_NUMERATOR, abs_z)
        / _evaluate_polynomial(_TAIL_DENOMINATOR, abs_z)
    )
    return F.abs((z > 0).cast("double") - tail)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def std_from_sums(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the sample standard deviation of integers from their count, sum and sum of squares.

    The sums are additive across groups and the subtraction is exact, so identical values give
    exactly 0 regardless of partitioning. Also returns 0 for fewer than two values.
    """
    count, total, sum_squares = (
        value.cast("decimal(19,0)") for value in (count, total, sum_squares)
    )
    variance_numerator = (count * sum_squares - total * total).cast("double")
    return sqrt(ratio_or_zero(variance_numerator, (count * (count - 1)).cast("double")))


def band_label(
    value: Column, upper_bounds: Mapping[str, float], overflow_label: str | None
) -> Column:
    """Return the label of the first bucket whose upper bound is at least `value`.

    Values above all bounds get `overflow_label`; nulls stay null.
    """
    label = when(value.isNull(), lit(None).cast("string"))
    for name, bound in upper_bounds.items():
        label = label.when(value <= bound, name)
    return label.otherwise(overflow_label)


def stable_uniform(columns: Sequence[Column | str], seed: int) -> Column:
    """Return a deterministic pseudo-random number in [0, 1) by hashing the columns and the seed.

    Unlike `rand`, the result is stable across repartitioning and task retries.
    """
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 11)
    return hash_bits / float(2**53)
