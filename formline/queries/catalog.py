"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from formline.queries import (
    cards,
    evaluation,
    features,
    form,
    ingest,
    models,
    quality,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name in pipeline order."""
    return {
        name: function
        for module in (
            ingest,
            quality,
            features,
            cards,
            evaluation,
            form,
            models,
            streams,
            steps,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
