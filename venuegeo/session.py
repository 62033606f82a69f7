"""Session settings and shared-storage helpers."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: adaptive execution re-plans joins and splits
# skewed partitions at run time, Arrow moves batches to pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str = "local[*]", app: str = "venuegeo",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Local sessions get 8 shuffle partitions; on a cluster its own setting holds
    unless ``shuffle_partitions`` is given."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions or master.startswith("local["):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
    conf["spark.ui.enabled"] = "false"
    conf["spark.driver.memory"] = "8g"
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write intermediate tables and streaming state there, so the folder
    must be visible to every executor.  It is read from the session; see
    :func:`ensure_checkpoint_dir` for sessions started without one."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder, or ``fallback`` when it has none
    (local runs and tests)."""
    root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    spark.sparkContext.setCheckpointDir(root or fallback)
    return checkpoint_root(spark)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_once(df: DataFrame, path: str, mode: str = "error", part_by: str | None = None, parts: int = 4) -> None:
    """Write ``df`` as Parquet and free the shuffle files of that run at once.

    Otherwise they stay on the executors' disks until the driver happens to collect its garbage, so a job of
    many steps would hold those of all its steps.  With the column ``part_by``, rows are written in ``parts`` goes by
    its hash, each of which frees its shuffle files before the next; that suits joins on this column that move much."""
    goes = [df.where(F.pmod(F.xxhash64(part_by), F.lit(parts)) == i) for i in range(parts)] if part_by else [df]
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        for i, rows in enumerate(goes):
            rows.write.mode("append" if i else mode).option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)


#: Folders of the steps stored so far within the innermost :func:`settled`.
_STEPS: ContextVar[list[str] | None] = ContextVar("steps", default=None)


def cut_lineage(df: DataFrame, part_by: str | None = None) -> DataFrame:
    """Store ``df`` in the shared checkpoint folder and read it back; for ``part_by`` see :func:`write_once`.

    Iterative jobs call this between rounds so a lost executor recomputes
    from the stored round instead of the whole chain.  Columnar files take
    less room there than checkpointed rows.
    """
    path = scratch_path(df.sparkSession, "step")
    write_once(df, path, part_by=part_by)
    if _STEPS.get() is not None:
        _STEPS.get().append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settled(build: Callable[[], DataFrame], part_by: str | None = None) -> DataFrame:
    """Store the table that ``build`` returns, then delete the steps that :func:`cut_lineage` stored on the way to it.

    Nothing else may read these steps afterwards."""
    steps: list[str] = []
    outer = _STEPS.set(steps)
    try:
        result = build()
    finally:
        _STEPS.reset(outer)
    result = cut_lineage(result, part_by)
    context = result.sparkSession.sparkContext
    for step in steps:
        folder = context._jvm.org.apache.hadoop.fs.Path(step)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
    return result


def sent_if_small(stored: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """A stored table of few columns as one side of a join: with at most ``limit`` rows (some tens of MB) it goes to all
    executors, so that the other side stays where it is; beyond that both are shuffled."""
    return F.broadcast(stored) if stored.limit(limit + 1).count() <= limit else stored


_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the executors' Python workers.

    Pandas UDFs run in worker processes on every executor; when the package
    is not installed there, a zip of it is written once per application to
    the shared checkpoint folder and added with ``addPyFile``."""
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    import os
    import shutil
    import tempfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    try:
        root = checkpoint_root(spark)
    except RuntimeError:
        root = None
    staging = tempfile.mkdtemp(prefix="venuegeo-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "venuegeo"), "zip",
                                  root_dir=os.path.dirname(pkg_dir), base_dir="venuegeo")
    if root and root.startswith(("file:", "/")):
        target_dir = root.replace("file:", "", 1) + f"/pkg-{uuid.uuid4().hex[:8]}"
        os.makedirs(target_dir, exist_ok=True)
        target = os.path.join(target_dir, "venuegeo.zip")
        shutil.copyfile(archive, target)
        shutil.rmtree(staging)
        archive = target
    sc.addPyFile(archive)
