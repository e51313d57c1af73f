"""Build and evaluate Spark data source filters on record headers."""

from __future__ import annotations

import operator
from collections.abc import Mapping

from pyspark.sql import datasource

# Operators accepted by build_filter. Prefix any of them with "not " to negate it.
OPERATORS = {
    "=": datasource.EqualTo,
    ">": datasource.GreaterThan,
    ">=": datasource.GreaterThanOrEqual,
    "<": datasource.LessThan,
    "<=": datasource.LessThanOrEqual,
    "starts with": datasource.StringStartsWith,
    "ends with": datasource.StringEndsWith,
    "contains": datasource.StringContains,
    "in": datasource.In,
    "null": datasource.IsNull,
}

_COMPARISONS = {
    datasource.EqualTo: operator.eq,
    datasource.GreaterThan: operator.gt,
    datasource.GreaterThanOrEqual: operator.ge,
    datasource.LessThan: operator.lt,
    datasource.LessThanOrEqual: operator.le,
    datasource.StringStartsWith: str.startswith,
    datasource.StringEndsWith: str.endswith,
    datasource.StringContains: operator.contains,
    datasource.In: lambda value, options: value in options
    or (None if None in options else False),
}

_NULL_FILTERS = (datasource.IsNull, datasource.IsNotNull)


def build_filter(column: str, op_name: str, *operands: object) -> datasource.Filter:
    """Build a filter such as ``("content_length", "<", 1000)`` or ``("refers_to", "not null")``."""
    if op_name.startswith("not "):
        return datasource.Not(
            build_filter(column, op_name.removeprefix("not "), *operands)
        )
    if op_name not in OPERATORS:
        raise ValueError(f"{op_name!r} is none of the operators {', '.join(OPERATORS)}")
    return OPERATORS[op_name]((column,), *operands)


def column_of(condition: datasource.Filter) -> str | None:
    """Return the filter's column, or ``None`` if ``evaluate_filter`` does not support the filter."""
    if isinstance(condition, datasource.Not):
        return column_of(condition.child)
    return (
        condition.attribute[0]
        if isinstance(condition, (*_COMPARISONS, *_NULL_FILTERS))
        else None
    )


def evaluate_filter(condition: datasource.Filter, row: Mapping) -> bool | None:
    """Evaluate a filter against a row using SQL three-valued logic."""
    if isinstance(condition, datasource.Not):
        child_result = evaluate_filter(condition.child, row)
        return None if child_result is None else not child_result
    value = row[condition.attribute[0]]
    if isinstance(condition, _NULL_FILTERS):
        return (value is None) == isinstance(condition, datasource.IsNull)
    return (
        None if value is None else _COMPARISONS[type(condition)](value, condition.value)
    )
