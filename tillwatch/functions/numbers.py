"""Numeric expressions that treat null, NaN and infinity as missing values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Escape and backtick-quote a column name for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null_sql(expression: str) -> str:
    """Return SQL that casts a number or boolean to double, replacing non-finite values with null."""
    value = f"double({expression})"
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"if(abs({value}) < double('Infinity'), {value}, null)"


def finite_or_null(name: str) -> Column:
    """Cast the column to double, replacing non-finite values with null."""
    return F.expr(finite_or_null_sql(quoted(name)))


def is_finite(name: str) -> Column:
    """Return a predicate for finite values that can be pushed down to the Parquet scan."""
    return (F.col(name) > float("-inf")) & (F.col(name) < float("inf"))


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def or_zero(value: Column | str) -> Column:
    """Coalesce a null value to 0."""
    return F.coalesce(value, F.lit(0))


def to_microdollars(name: str) -> Column:
    """Convert a dollar amount to microdollars, replacing null and non-finite values with 0.

    Typical amounts become whole numbers, which doubles sum exactly in any order, so the rounded
    total does not depend on how the rows were partitioned.
    """
    return or_zero(F.rint(finite_or_null(name) * 1e9) / 1e3)


def microdollars_to_dollars(total_microdollars: Column) -> Column:
    """Convert a sum of :func:`to_microdollars` values to dollars, rounded half up to cents."""
    return F.round(total_microdollars / 1e6, 2)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that orders fractions in [0, 1] exactly, for counts up to 10**17.

    Doubles can no longer distinguish such fractions at about 10**8 rows. The key holds the first 34 digits.
    """
    scale_factor = F.lit(10**17).cast("decimal(18,0)")
    scaled = numerator.cast("decimal(18,0)") * scale_factor
    remainder = (scaled % denominator).cast("decimal(18,0)") * scale_factor
    return F.array(
        *[
            F.call_function("div", dividend, denominator)
            for dividend in (scaled, remainder)
        ]
    )


def uniform_hash(*cols: Column) -> Column:
    """Hash ``cols`` to a deterministic uniform value in [0, 1), independent of row order and partitioning."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / float(2**53)


def double_sql(value: float | None) -> str:
    """Return a full-precision SQL literal for a Python float."""
    return "double(null)" if value is None else f"double('{value!r}')"


def sample_std_sql(value: str) -> str:
    """Return SQL for the sample standard deviation: exactly 0 for constant values, null for fewer than two."""
    return f"if(min({value}) = max({value}), 0 * stddev_samp({value}), stddev_samp({value}))"
