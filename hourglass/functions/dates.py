"""Review dates.

Dates arrive as free text.  A date is valid only when it is written
``yyyy-MM-dd`` with ASCII digits and names a day that exists; anything else
(``2015-02-30``, ``2016/07/04``, ``0000-00-00``, empty) has no year.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def valid_date(date: Column) -> Column:
    """The calendar date, or NULL unless ``date`` is a real yyyy-MM-dd date."""
    return F.when(date.rlike(_ISO_DATE), F.try_to_date(date, "yyyy-MM-dd"))


def valid_year(date: Column) -> Column:
    """Year of a validated yyyy-MM-dd date, else NULL."""
    return F.year(valid_date(date))


def month_of_date(date: Column) -> Column:
    """``yyyy-MM`` of a validated date, else NULL."""
    return F.when(valid_date(date).isNotNull(), F.substring(date, 1, 7))


def year_prefix(date: Column) -> Column:
    """First four characters as an integer when they are four ASCII digits.

    No validation of the rest: ``0000-00-00`` gives 0 and ``2016/07/04`` gives 2016.
    """
    head = F.substring(date, 1, 4)
    return F.when(head.rlike("^[0-9]{4}$"), head.cast("int"))
