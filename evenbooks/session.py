"""SparkSession builder and default configuration for this library's jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting skewed join partitions is worth an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Reduce planning and codegen overhead, which streaming queries incur on every micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session using the `spark-submit` master, or in local mode if `local_cores` is set."""
    options = dict(DEFAULTS)
    if local_cores:
        options["spark.master"] = f"local[{local_cores}]"
        options["spark.sql.shuffle.partitions"] = str(local_cores)
        # Local files are cheap to open, so even small files are worth reading in parallel.
        options["spark.sql.files.openCostInBytes"] = "512k"
    return (
        SparkSession.builder.appName("evenbooks")
        .config(map={**options, **(conf or {})})
        .getOrCreate()
    )
