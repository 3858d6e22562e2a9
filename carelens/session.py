"""SparkSession creation and default configuration for the jobs."""

from pyspark.sql import SparkSession

# None of these settings affect results, so the jobs can also run in a caller-provided session.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Capturing the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Graph traversal iterations and streaming micro-batches repeat their plans; these let them reuse generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# The only setting that affects results: when a JSON object has duplicate keys, the last value is used.
_ALLOW_DUPLICATE_KEYS_SETTING = "spark.sql.variant.allowDuplicateKeys"


def require_settings(spark: SparkSession) -> None:
    """Apply the configuration required to read the register. The session may be caller-provided."""
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_SETTING, "true")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without a `master`, the one given to `spark-submit` is used."""
    builder = SparkSession.builder.appName("carelens").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
