"""SparkSession setup for the CLI and local development."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Wide tables generate a lot of code. Enlarge the codegen cache and share it between planning and tasks.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every Column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, the one passed to `spark-submit` applies.

    The library gives the same results in any session; nothing in it depends on these settings.
    """
    builder = SparkSession.builder.appName("formline").config(
        map={**_DEFAULT_CONF, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
