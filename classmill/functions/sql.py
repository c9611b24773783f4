"""Helpers for identifiers and literals in Spark SQL expressions."""

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import array, col, expr, transform


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, without interpreting special characters."""
    return col(quoted(name))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once per row.

    A named column does not guarantee this: the optimiser may inline it into a filter, or into a
    lambda that runs once per array element.
    """
    return transform(array(value), lambda x: func(x))[0]


def constant_sql(values: Sequence, data_type: str) -> str:
    """Build an array expression from arbitrary values that Spark constant-folds into a literal."""
    # JSON-escape quotes and dollar signs so they cannot end the string or trigger variable substitution.
    escaped_json = json.dumps(values).replace("'", r"\u0027").replace("$", r"\u0024")
    return f"from_json(r'{escaped_json}', '{data_type}')"


def constant(values: Sequence, data_type: str) -> Column:
    return expr(constant_sql(values, data_type))


def double_sql(value: float) -> str:
    """Format a finite number as a double literal without losing precision."""
    return f"({float(value)!r}D)"


def array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def sum_sql(terms: Sequence[str]) -> str:
    """Sum one or more terms as a balanced binary tree to limit expression depth."""
    if len(terms) == 1:
        return terms[0]
    mid = len(terms) // 2
    return f"({sum_sql(terms[:mid])} + {sum_sql(terms[mid:])})"
