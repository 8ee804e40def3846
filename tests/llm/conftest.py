import pytest
from pyspark.sql.functions import lit

# Names of the operators' internal columns, plus one name that needs escaping.
CONFLICTING_COLUMN_NAMES = [
    "Spans",
    "fields",
    "partners",
    "plan",
    "key",
    "measured",
    "label",
    "row",
    "a.b`c",
]


@pytest.fixture
def scattered(set_conf):
    """Disable partition coalescing and auto-broadcast so small inputs shuffle like large ones."""
    set_conf("spark.sql.shuffle.partitions", "3")
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def with_clashing_columns():
    """Return a helper that runs an operator and asserts that conflicting columns pass through."""

    def run(operator, docs):
        result = operator(
            docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})
        )
        assert len({name.lower() for name in result.columns}) == len(result.columns)
        rows = result.collect()
        assert rows and all(
            row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
        )
        return rows

    return run
