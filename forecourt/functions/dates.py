"""Listing date text.

Feeds write dates as year-month-day with one- or two-digit month and day,
sometimes followed by a time; other shapes (``02/13/2020``, ``n/a``) and
impossible days (``2021-02-30``) carry no date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions._util import as_column

# Four-digit year, month and day, then optionally a space or 'T' and a clock time.
DATE_TEXT_PATTERN = (
    r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"
    r"([ T][0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}([.,][0-9]+)?)?)?\z"
)


def parse_listing_date(col) -> Column:
    """Date text to DATE; NULL for any other text, impossible days and NULL.

    Text that does not match gives an empty day part, which ``try_to_date``
    turns into NULL; the result is the same whether or not the session runs in
    ANSI mode.
    """
    day_part = F.regexp_extract(as_column(col), DATE_TEXT_PATTERN, 1)
    return F.try_to_date(day_part, "yyyy-M-d")
