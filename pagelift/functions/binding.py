"""Helpers that avoid re-evaluating or rebuilding expensive expressions, such as JSON parsing."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark.sql import Column
from pyspark.sql.functions import array, col, element_at, explode, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row no matter how often ``body`` references it."""
    return element_at(transform(array(value), body), 1)


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` for use in a projection so that Catalyst cannot inline it into downstream filters."""
    return explode(array(value))


def takes_names(build: Callable[..., Column]) -> Callable[..., Column]:
    """Decorate a Column function to also accept column names, caching the expression when no Column is passed.

    Building a large expression takes hundreds of JVM calls. The cache is per process, and non-Column arguments must
    be hashable.
    """

    def build_expr(*args) -> Column:
        return build(*(col(arg) if isinstance(arg, str) else arg for arg in args))

    build_cached_expr = lru_cache(maxsize=64)(build_expr)

    @wraps(build)
    def wrapper(*args) -> Column:
        has_columns = any(isinstance(arg, Column) for arg in args)
        return build_expr(*args) if has_columns else build_cached_expr(*args)

    return wrapper
