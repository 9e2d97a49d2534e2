"""Build a Spark session and temporarily override its configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # JVM case mapping produces the same names as ICU and saves seconds of startup time per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
    # The JVM does not JIT-compile larger methods, so skip whole-stage codegen for stages that exceed this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # One ingestion run generates more classes than the default cache holds, and streaming reuses them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every expression takes longer than building it.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "ledgerloom",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with the recommended defaults. Set resources via `spark-submit` or `settings`.

    Job results do not depend on these defaults, so any other session also works.
    """
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply `settings` within the `with` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
