"""Building blocks for Spark SQL expressions."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-based row index within the task's partition: the lower 33 bits of the generated ID.
ROW_IN_TASK = f"(monotonically_increasing_id() & {2**33 - 1})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns, for methods that have no ``Expr`` variant."""
    return [F.expr(expression) for expression in expressions]


def quote(text: str) -> str:
    """Quote a SQL string literal, escaping ``${name}`` to prevent Spark variable substitution."""
    return "'" + re.sub(r"['\\]|(?<=\$)\{", r"\\\g<0>", text) + "'"


def identifier(name: str) -> str:
    """Quote a column name with backticks so it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def typed_literal(value: list | dict, data_type: str) -> str:
    """Build a nested literal of the given type. The optimizer constant-folds it during planning."""
    return f"from_json({quote(json.dumps(value))}, {quote(data_type)})"


def struct_of(fields: Mapping[str, str]) -> str:
    pairs = (f"{quote(name)}, {value}" for name, value in fields.items())
    return f"named_struct({', '.join(pairs)})"


def is_one_of(value: str, choices: Iterable[int | str]) -> str:
    literals = [
        quote(choice) if isinstance(choice, str) else str(choice) for choice in choices
    ]
    return f"{value} IN ({', '.join(literals)})" if literals else "false"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``, evaluating ``value`` once per row.

    Spark does not eliminate common subexpressions across conditional branches or inside lambdas.
    """
    return f"transform(array({value}), {name} -> {body})[0]"


def total(column: str) -> str:
    """Sum a column, returning 0 instead of null if it has no non-null values."""
    return f"coalesce(sum({column}), 0)"


def count_non_null(values: Iterable[str]) -> str:
    """Count the non-null ``values`` in each row."""
    return (
        "("
        + " + ".join(["0", *(f"int({value} IS NOT NULL)" for value in values)])
        + ")"
    )
