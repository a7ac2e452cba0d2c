"""Helpers for composing column expressions.

Spark does not eliminate common subexpressions inside lambdas, and predicate pushdown inlines a
column's definition into every filter. Both cause repeated evaluation of expressions that traverse
a whole tree; `let` and `evaluate_once` prevent that.
"""

import json
from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    struct,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return aggregate(array(), value, lambda acc, _: acc, body)


def evaluate_once(value: Column) -> Column:
    """Wrap `value` so downstream filters and lambdas read its result instead of recomputing it."""
    return explode(array(value))


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Let an expression builder accept a column name as its first argument, and cache such calls.

    Building a large expression takes thousands of JVM calls, which a streaming query would
    otherwise repeat for every micro-batch.
    """
    cached_build = lru_cache(maxsize=32)(lambda name, *args: build(col(name), *args))

    @wraps(build)
    def wrapper(column: Column | str, *args) -> Column:
        return (cached_build if isinstance(column, str) else build)(column, *args)

    return wrapper


def nested_literal(value: dict | list, data_type: str) -> Column:
    """Build a nested literal from one JSON string instead of passing each value to Spark."""
    return from_json(lit(json.dumps(value)), data_type)


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def prepend(value: Column, values: Column) -> Column:
    """Prepend `value` to the array `values`."""
    return concat(array(value), values)
