"""Column expressions for the flight data.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own SQL
functions -- no Python UDF -- so the expressions are code-generated and can be
pushed around freely by the optimizer.
"""

from __future__ import annotations

from decimal import Decimal
from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One statute mile in kilometres, the factor the distance conversion uses.
MILE_TO_KM = Decimal("1.60934")

# A departure is late when it leaves this many minutes or more after schedule.
LATE_THRESHOLD_MINUTES = 15

# Split points of the eight three-hour departure bins of the day.
DEPARTURE_SPLITS = (0.0, 3.0, 6.0, 9.0, 12.0, 15.0, 18.0, 21.0, 24.0)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def miles_to_km(mile, factor: Decimal = MILE_TO_KM, digits: int = 0) -> Column:
    """``mile * factor`` computed exactly in decimal, rounded half away from zero.

    A binary double product could land a hair below an exact half and round the
    wrong way; a decimal product cannot.  The result is a double, NULL when the
    input is NULL.
    """
    scale = max(-Decimal(factor).as_tuple().exponent, 0)
    product = _col(mile).cast("decimal(20,0)") * F.lit(factor).cast(f"decimal(20,{scale})")
    return F.round(product, digits).cast("double")


def late_label(delay, threshold: int = LATE_THRESHOLD_MINUTES) -> Column:
    """1 when ``delay >= threshold``, 0 when below, NULL when the delay is unknown."""
    d = _col(delay)
    return F.when(d >= threshold, F.lit(1)).when(d < threshold, F.lit(0)).cast("int")


def valid_hour(depart, low: float = 0.0, high: float = 24.0) -> Column:
    """True for a departure hour inside ``[low, high]``; false for NaN, NULL-safe false."""
    d = _col(depart)
    return F.coalesce(d.isNotNull() & ~F.isnan(d) & (d >= low) & (d <= high), F.lit(False))


def keyed_hash(key, salt: str) -> Column:
    """The first eight hex digits of MD5(salt + key as decimal text), as an unsigned number.

    It depends only on the key, so a row lands on the same side of a split or
    in the same fold on any cluster layout and in any run.
    """
    text = F.concat(F.lit(salt), _col(key).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_split(
    key, salt: str = "43:", train_fraction: float = 0.8, modulus: int = 10000
) -> Column:
    """'train' when ``keyed_hash(key) mod modulus < train_fraction * modulus``, else 'test'."""
    cut = int(round(train_fraction * modulus))
    return F.when(keyed_hash(key, salt) % modulus < cut, F.lit("train")).otherwise(F.lit("test"))


def bucket_index(value, splits: Sequence[float] = DEPARTURE_SPLITS) -> Column:
    """Index ``i`` of the half-open bin ``[splits[i], splits[i+1])``; the last bin is closed.

    NULL stays NULL.  NaN or a value outside the splits raises an error, as an
    invalid bin must not be silently invented.
    """
    v = _col(value)
    expr = F.when(v.isNull(), F.lit(None).cast("double"))
    expr = expr.when(
        F.isnan(v) | (v < splits[0]) | (v > splits[-1]),
        F.raise_error(F.concat(F.lit("value outside the bucket splits: "), v.cast("string"))).cast(
            "double"
        ),
    )
    for i, hi in enumerate(splits[1:-1]):
        expr = expr.when(v < hi, F.lit(float(i)))
    return expr.otherwise(F.lit(float(len(splits) - 2)))


def indicator_array(index, levels) -> Column:
    """``levels - 1`` doubles, 1.0 at position ``index``; the last level is all zeros.

    ``levels`` is an int or an integer column (for a per-group level count).
    """
    idx = _col(index)
    count = F.lit(max(levels - 1, 0)) if isinstance(levels, int) else F.greatest(levels - 1, F.lit(0))
    zeros = F.array_repeat(F.lit(0.0), count)
    return F.transform(zeros, lambda x, i: F.when(i == idx, F.lit(1.0)).otherwise(x))
