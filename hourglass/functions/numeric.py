"""Numeric cleaning and the log-hours scale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def clean_double(x: Column) -> Column:
    """NaN becomes NULL.  In Spark NaN is a value that sorts above every number,
    so it is removed on entry and only NULL means "missing" afterwards."""
    return F.nanvl(x.cast("double"), F.lit(None).cast("double"))


def is_valid_number(x: Column) -> Column:
    """True when ``x`` is neither NULL nor NaN."""
    return x.isNotNull() & ~F.isnan(x)


def coerce_numeric(x: Column) -> Column:
    """A number, or NULL when the text is not a plain decimal number.

    ``try_cast`` alone would accept ``'NaN'``, ``'Infinity'`` and the Java suffix
    form ``'1d'``, so the text is checked first.
    """
    text = F.trim(x.cast("string"))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def flag_to_int(flag: Column) -> Column:
    """Boolean to 0/1, NULL stays NULL."""
    return flag.cast("int")


def log_target(hours: Column) -> Column:
    """``log2(hours + 1)``, the scale the recommender and the log model fit."""
    return F.log2(hours + F.lit(1.0))


def inverse_log_target(log_hours: Column) -> Column:
    """``2^p - 1``: back from the log scale to hours, without clipping or bias correction."""
    return F.pow(F.lit(2.0), log_hours) - F.lit(1.0)
