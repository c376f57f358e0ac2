"""Spark session configuration, and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.files import Location

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"
STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Static configs that must be set before the session starts. Both only reduce planning time.
STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that the jobs rely on at scale. Values set by the deployment or the caller take precedence.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.streaming.stateStore.providerClass": f"{STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking ``numRowsTotal`` would cost an extra RocksDB lookup before every write or delete.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# For small local runs: an in-memory state store and a checkpoint file manager that spawns fewer subprocesses.
SMALL_RUN_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{STREAMING_PACKAGE}.state.HDFSBackedStateStoreProvider",
    "spark.sql.streaming.checkpointFileManagerClass": f"{STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager",
}

_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_session(
    name: str = "clickweir", settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or create one that defaults to UTC, with the default settings applied.

    The master URL and resource sizing are left to the deployment.
    """
    if active_session := SparkSession.getActiveSession():
        return configure_session(active_session)
    spark = (
        SparkSession.builder.appName(name)
        .config(map=STARTUP_SETTINGS | (settings or {}))
        .getOrCreate()
    )
    _set_defaults(spark, {"spark.sql.session.timeZone": "UTC"})
    return configure_session(spark)


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply ``DEFAULT_SETTINGS`` to a session without overriding explicitly set values."""
    _set_defaults(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark config, restoring its previous value on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, which tends to be too high when statistics are missing."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a step that multiplies rows.

    Adaptive query execution would otherwise coalesce partitions by their current size, ignoring the later fan-out.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under the shared checkpoint directory, deleted when the scope or application ends."""
    scope_dir = _scratch_scope.get()
    scratch_dir = (
        scope_dir or Location(spark, _get_shared_dir(spark))
    ) / f"clickweir-{uuid.uuid4().hex}"
    scratch_dir.make_folder()
    if scope_dir is None:
        scratch_dir.remove_at_exit()
    return scratch_dir.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch directories created in this block on exit, so long-running jobs do not accumulate them."""
    scope_dir = (
        Location(spark, _get_shared_dir(spark)) / f"clickweir-{uuid.uuid4().hex}"
    )
    token = _scratch_scope.set(scope_dir)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        scope_dir.remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows`` by writing them to shared storage, and clean up upstream shuffle files.

    Unlike an RDD checkpoint, a Parquet table supports column pruning and gives the optimizer its actual size,
    which determines whether the next step uses a broadcast or a shuffle.
    """
    return _write_and_reload(rows, create_scratch_dir(rows.sparkSession))


def materialized[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate an operator to materialize its result and then delete its intermediate scratch tables.

    The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = [*args, *kwargs.values()][0].sparkSession
        output_dir = create_scratch_dir(spark)
        with scratch_scope(spark):
            return _write_and_reload(operator(*args, **kwargs), output_dir)

    return wrapper


def measured_broadcasts[**P](
    operator: Callable[P, DataFrame],
) -> Callable[P, DataFrame]:
    """Decorate a ``materialized`` operator to choose broadcast joins from runtime shuffle statistics only.

    The optimizer's static estimate is based on compressed file sizes and ignores the fan-out of ``explode``. It can
    be hundreds of times too low, which is risky because a broadcast collects all rows on the driver.
    """

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = [*args, *kwargs.values()][0].sparkSession
        threshold = spark.conf.get(
            ADAPTIVE_BROADCAST_THRESHOLD_KEY, None
        ) or spark.conf.get(BROADCAST_THRESHOLD_KEY)
        with (
            setting(spark, ADAPTIVE_BROADCAST_THRESHOLD_KEY, threshold),
            setting(spark, BROADCAST_THRESHOLD_KEY, "-1"),
        ):
            return operator(*args, **kwargs)

    return wrapper


def _write_and_reload(rows: DataFrame, output_dir: str) -> DataFrame:
    spark = rows.sparkSession
    path = f"{output_dir}/rows"
    with setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _set_defaults(spark: SparkSession, settings: dict[str, str]) -> None:
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def _get_shared_dir(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="clickweir-")
