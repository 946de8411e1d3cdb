"""Temporary session config overrides, for settings that have no equivalent Spark hint or option."""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

# The JVM JIT-compiles the large methods Spark generates for wide rows late or never, so limit their size.
WIDE_ROW_CONF = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.maxFields": "50",
}

# Stack of overridden values per session and setting. The last override to exit restores the original value.
_PREVIOUS_CONF_VALUES: defaultdict[tuple, list[str]] = defaultdict(list)
_CONF_LOCK = Lock()


@contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override settings within a `with` block. They are visible to other threads, so they must not affect results."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_override_setting(spark, name, value))
        yield


@contextmanager
def _override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    with _CONF_LOCK:
        _PREVIOUS_CONF_VALUES[id(spark), name].append(spark.conf.get(name))
        spark.conf.set(name, value)
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(name, _PREVIOUS_CONF_VALUES[id(spark), name].pop())
