"""Literal columns for computed constants, such as model parameters."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Create a constant array column.

    The array is sent to the JVM as one JSON string rather than element by element. Generated code
    references it instead of inlining it, so a loop that only changes the values compiles it once.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
