"""Number text as typed into feeds and forms.

Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation and never leaves the JVM.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from forecourt.functions._util import as_column

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# A whole number, optionally written with a trailing '.' and zeros ('3', '3.', '3.00').
WHOLE_PATTERN = r"^[+-]?[0-9]+([.]0*)?\z"

# The one spelling of not-a-number that feeds use for an unknown price.
NAN_TEXT = "NaN"

# White space trimmed from both ends of form and feed fields.
WHITE_SPACE = " \t\n\r\f\u000b"


def empty_as_null(col) -> Column:
    """NULL for empty text; any other text unchanged."""
    c = as_column(col)
    return F.when(c != F.lit(""), c)


def strip_space(col) -> Column:
    """Remove white space (spaces, tabs, line ends) from both ends."""
    return F.btrim(as_column(col), F.lit(WHITE_SPACE))


def is_number_text(col) -> Column:
    """True when the text, trimmed, is a plain decimal number: exactly the text
    :func:`parse_decimal` turns into a number that is neither NULL nor NaN."""
    return strip_space(col).rlike(DECIMAL_PATTERN)


def parse_decimal(col) -> Column:
    """Parse feed number text to a double.

    Surrounding white space is ignored and ``NaN`` gives NaN. Anything that is
    not a plain decimal number (``$32,500``, ``call``, ``inf``, empty) is NULL.
    """
    text = strip_space(col)
    return (
        F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
        .when(text == F.lit(NAN_TEXT), F.lit(float("nan")))
    )


def finite_decimal(col) -> Column:
    """Parse form number text to a finite double, else NULL.

    Unlike :func:`parse_decimal`, ``NaN`` and values that overflow to infinity
    are rejected, as a form must not accept them.
    """
    text = strip_space(col)
    value = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def whole_number(col) -> Column:
    """Parse form text to a whole number (``3``, ``3.0``) that fits an INT, else NULL."""
    text = strip_space(col)
    digits = F.regexp_replace(text, r"[.]0*$", "")
    return F.when(text.rlike(WHOLE_PATTERN), digits.try_cast("int"))
