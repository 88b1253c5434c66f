"""Session defaults for running the jobs outside an existing Spark application."""

from pyspark.sql import SparkSession


def session_builder(app_name: str = "ledgerdock") -> SparkSession.Builder:
    """Return a builder with this package's default settings, which do not affect job results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether all executors share the driver's local disk."""
    return spark.sparkContext.master.startswith("local")


def is_single_process(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"
