"""SQL predicates for validation rules. They never evaluate to null, so they are safe to negate."""

from collections.abc import Iterable


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_present(columns: Iterable[str]) -> str:
    """Check that all columns are non-null. Empty strings count as present."""
    return "(" + " AND ".join(f"{column} IS NOT NULL" for column in columns) + ")"


def at_least(column: str, min_value: int) -> str:
    """Check that the column is non-null and at least `min_value`."""
    return f"coalesce({column} >= {min_value}, false)"


def one_of(column: str, values: Iterable[str]) -> str:
    """Check that the column exactly matches one of `values`."""
    return f"({column} IS NOT NULL AND {column} IN ({', '.join(map(quoted, values))}))"
