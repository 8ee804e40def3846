"""Strict parsing of strings into typed values, and title normalisation.

Spark's casts trim whitespace and accept values such as ``1d`` or ``NaN``. The file formats don't
allow these, so strings are validated against a regex before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lower, regexp_replace, trim, when
from pyspark.sql.types import DataType, IntegralType, StringType

INTEGER = r"[+-]?[0-9]++"
PLAIN_DECIMAL = INTEGER + r"(?:\.[0-9]++)?"
NUMBER = PLAIN_DECIMAL + r"(?:[eE][+-]?[0-9]++)?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the regex, with ``.`` also matching newlines."""
    return text.rlike(rf"(?s)\A(?:{pattern})\z")


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse an integer, plain decimal or string. Return null if invalid for ``data_type``."""
    if isinstance(data_type, StringType):
        return text
    pattern = INTEGER if isinstance(data_type, IntegralType) else PLAIN_DECIMAL
    return when(matches(text, pattern), text.try_cast(data_type))


def parse_finite(text: Column) -> Column:
    """Parse a finite double, allowing scientific notation. Return null for anything else."""
    value = text.try_cast("double")
    return when(matches(text, NUMBER) & (F.abs(value) < float("inf")), value)


def title_key(column: str = "title") -> Column:
    """Normalise a title by lowercasing it and collapsing and trimming whitespace."""
    return trim(regexp_replace(lower(column), r"[ \t\n\r]+", " "))
