"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from rainfare.sources.storage import Location, TemporaryFolder

# Measured as compressed Parquet.
MAX_BROADCAST_BYTES = 8 * 1024 * 1024

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, as named by `spark.checkpoint.dir`.

    A session on one machine that has none gets a temporary folder until it ends. A cluster has to name a shared one.
    """
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(
        TemporaryFolder(
            Location(spark, f"file://{tempfile.gettempdir()}"), "rainfare-"
        ).uri
    )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> Location:
    """Create an empty directory that is deleted when the enclosing `scratch_scope`, or else the application, exits."""
    scratch_dir = TemporaryFolder(
        Location(spark, get_checkpoint_root(spark)), f"{prefix}-"
    )
    if scope := _SCOPE.get():
        scope.callback(scratch_dir.remove)
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories this thread created in the scope. Required for long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to scratch storage and read it back, computing it once and truncating its lineage."""
    return df.sparkSession.read.schema(df.schema).parquet(_write_to_scratch(df).uri)


class JoinSide:
    """A join input stored as Parquet, whose size on disk determines whether it can be broadcast.

    Spark cannot predict that an aggregate of a large table is small, and would shuffle both sides.
    """

    def __init__(self, location: Location, schema: StructType):
        self.rows = location.spark.read.schema(schema).parquet(location.uri)
        self.is_small = location.size_bytes() <= MAX_BROADCAST_BYTES

    @classmethod
    def store(cls, df: DataFrame) -> "JoinSide":
        """Materialize `df`, rebalancing first so that small-file overhead doesn't inflate the measured size."""
        return cls(_write_to_scratch(df.hint("rebalance")), df.schema)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize `df` and add a broadcast hint if it is small enough. For skewed join keys, use `join_lookup`."""
    join_side = JoinSide.store(df)
    return broadcast(join_side.rows) if join_side.is_small else join_side.rows


def _write_to_scratch(df: DataFrame) -> Location:
    output_dir = create_scratch_folder(df.sparkSession, "result") / "rows"
    df.write.parquet(output_dir.uri)
    return output_dir
