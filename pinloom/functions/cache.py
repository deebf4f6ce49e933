"""Reuse of large column expressions within one Spark application.

Building a column expression in Python costs one gateway call per node, and
the parsing expressions have thousands of nodes; they depend on column
names only, so each is built once per Spark context and reused."""

from __future__ import annotations

import functools

from pyspark import SparkContext


def per_context(build):
    """Caches the result of a zero-argument expression builder for the
    active Spark context."""
    cache: dict[int, object] = {}

    @functools.wraps(build)
    def wrapper():
        key = id(SparkContext._active_spark_context)
        if key not in cache:
            cache.clear()
            cache[key] = build()
        return cache[key]

    return wrapper
