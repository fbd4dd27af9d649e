"""Small helpers for composing Spark SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expression strings to Columns for use in ``agg``."""
    return [F.expr(expression) for expression in expressions]


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping ``${...}`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def quoted_list(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated string literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(map(quoted, values))


def let(name: str, value: str, body: str) -> str:
    """Evaluate ``value`` once and bind it to ``name`` inside ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def evaluate_once(expression: str) -> str:
    """Wrap a select expression so it is evaluated once per row, however often it is referenced downstream.

    Catalyst inlines a plain projection into every filter that it pushes down, which would reparse a
    document for each predicate. It never inlines a generator.
    """
    return f"explode(array({expression}))"
