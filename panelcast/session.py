"""Spark session helpers and shared storage for intermediate data."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_MAX_CONCURRENT_ACTIONS = 6
_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every column expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    _STATE_STORE_SETTING: _ROCKSDB_PROVIDER,
    "spark.ui.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Resource sizing is left to ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("panelcast").config(
        map=_SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def stateful_session(spark: SparkSession, n_partitions: int) -> SparkSession:
    """Create a separate session for one stateful stream, using RocksDB unless another state store is configured.

    The number of state partitions is fixed when the stream first starts; adaptive query execution cannot change it.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", n_partitions)
    session.conf.set(
        _STATE_STORE_SETTING, spark.conf.get(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    )
    return session


def sql_settings(spark: SparkSession):
    """Return the session's ``SQLConf``, which applies defaults and parses sizes such as ``10m``."""
    return spark._jsparkSession.sessionState().conf()


def shuffle_partitions(spark: SparkSession) -> int:
    return sql_settings(spark).numShufflePartitions()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = _temporary_folder()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def _temporary_folder() -> str:
    folder = tempfile.mkdtemp(prefix="panelcast-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, prefix: str) -> DataFrame:
    """Write ``frame`` to a new Parquet table in the shared directory and read it back.

    Unlike a checkpoint, the table has accurate size statistics. A join therefore broadcasts it only if it is small,
    and otherwise reshuffles both sides, which lets adaptive query execution split skewed partitions.
    """
    folder = new_work_folder(frame.sparkSession, prefix)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> list:
    """Run independent Spark actions concurrently under the caller's job group and return their results."""
    with ThreadPoolExecutor(max_workers=_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
