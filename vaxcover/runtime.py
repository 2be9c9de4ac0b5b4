"""Session-level helpers: reading input tables, scratch space and guarded broadcasts."""

from __future__ import annotations

import tempfile
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables stay far below this many rows (the country has about 5,570
# municipalities, the schedule a few dozen vaccines, ages run 0 to 130).
DEFAULT_BROADCAST_ROWS = 2_000_000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy access to the input tables of one folder, by table name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.root, name)
        return self._cache[name]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage every executor can reach. Only a
    local session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="vaxcover-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on whichever file system ``path`` names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back, for loops of many rounds.

    A checkpoint keeps all that is known of its columns, equal ones and the like. From round to
    round that grows, until planning takes longer than the work; stored rows begin anew.
    """
    folder = scratch_dir(df.sparkSession, "stored")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


# Counts are forgotten with their DataFrame, so a long session doesn't gather them.
_ROW_COUNTS: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def row_count(df: DataFrame) -> int:
    """Rows of ``df``, counted once per DataFrame object (dimension tables are counted from
    Parquet metadata)."""
    if df not in _ROW_COUNTS:
        _ROW_COUNTS[df] = df.count()
    return _ROW_COUNTS[df]


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it; larger inputs keep a shuffle join."""
    return broadcast_if_small_known(df, row_count(df), max_rows)


def broadcast_bounded_by(df: DataFrame, source: DataFrame, factor: int = 1,
                         max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df``, derived from ``source`` with at most ``factor`` rows per source row,
    when that bound is small; the source's count proves the bound."""
    return broadcast_if_small_known(df, factor * row_count(source), max_rows)


def broadcast_if_small_known(df: DataFrame, rows: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when an already known upper bound of its rows allows it."""
    return F.broadcast(df) if rows <= max_rows else df


def materialized(df: DataFrame) -> tuple[DataFrame, int]:
    """Cache a small derived table and count it in one job. Its lineage is one scan and
    one aggregate, so a lost executor only recomputes that."""
    cached = df.cache()
    return cached, cached.count()


def small_lookup(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Materialise a small derived lookup once, then broadcast it if its size allows."""
    cached, rows = materialized(df)
    return broadcast_if_small_known(cached, rows, max_rows)


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value, so Python workers run them
    without having this package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
