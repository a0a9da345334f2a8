"""SparkSession configuration for claimloom jobs."""

from pyspark.sql import SparkSession

SETTINGS = {
    # Joins on hot provider, member and claim keys rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prevent long-running streams from filling the shared folder with per-batch checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One micro-batch generates more classes than the default cache size of 100, which would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With per-session class loaders, every stream recompiles its code and queries the driver for each class name.
    "spark.sql.artifact.isolation.enabled": "false",
    # Let a task write its open and closed partitions concurrently instead of sorting by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Spark sends listeners a plan description after every stage, and the default format is slow for wide schemas.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session configured with ``SETTINGS``, overridden by ``settings``. Omit ``master`` on a cluster."""
    builder = SparkSession.builder.appName("claimloom").config(
        map=SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
