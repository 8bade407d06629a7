"""Column expressions.  Everything here is a built-in Spark expression, so it runs
inside whole-stage code generation and never leaves the JVM."""

from hourglass.functions.dates import month_of_date, valid_year, year_prefix
from hourglass.functions.numeric import (
    clean_double,
    coerce_numeric,
    flag_to_int,
    inverse_log_target,
    is_valid_number,
    log_target,
)
from hourglass.functions.text import WHITESPACE_CLASS, word_count
from hourglass.functions.vectors import cosine, dot, norm

__all__ = [
    "WHITESPACE_CLASS",
    "clean_double",
    "coerce_numeric",
    "cosine",
    "dot",
    "flag_to_int",
    "inverse_log_target",
    "is_valid_number",
    "log_target",
    "month_of_date",
    "norm",
    "valid_year",
    "word_count",
    "year_prefix",
]
