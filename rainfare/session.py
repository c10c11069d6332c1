"""SparkSession setup for the jobs. The library itself works with any session, in any time zone."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Snapshot files are tiny. The default open cost would limit each task to 32 files.
    "spark.sql.files.openCostInBytes": "512k",
    # Recording the Python call site of every column operator triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ObjectStore:
    """Connection settings for an S3-compatible object store accessed through `s3a://` paths.

    If no keys are set, Hadoop's default credential providers are used. The endpoint's scheme controls TLS.
    """

    endpoint: str
    access_key: str | None = None
    secret_key: str | None = field(default=None, repr=False)
    path_style: bool = True

    def settings(self) -> dict[str, str]:
        """Return the Spark settings that configure S3A for this store."""
        options = {
            "endpoint": self.endpoint,
            "access.key": self.access_key,
            "secret.key": self.secret_key,
            "path.style.access": str(self.path_style).lower(),
            "connection.ssl.enabled": str(
                not self.endpoint.startswith("http://")
            ).lower(),
        }
        return {
            f"spark.hadoop.fs.s3a.{key}": value
            for key, value in options.items()
            if value
        }


def build_session(
    app_name: str = "rainfare",
    master: str | None = None,
    object_store: ObjectStore | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    store_settings = object_store.settings() if object_store else {}
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**SESSION_SETTINGS, **store_settings, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_isolated_session(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Bind a batch or streaming DataFrame to a cloned session so that `settings` do not affect other jobs."""
    shared_session = df.sparkSession
    view_name = f"rows_{uuid4().hex}"
    # Unlike `newSession`, cloning preserves added JARs and settings that can only be set through a builder.
    isolated_session = SparkSession(
        shared_session.sparkContext, shared_session._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        isolated_session.conf.set(key, value)
    # Dropping a view uncaches its plan. The no-op filter makes the plan distinct, preserving the caller's cache.
    df.filter("true").createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
