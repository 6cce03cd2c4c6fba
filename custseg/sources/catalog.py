"""Locating input tables and the shared working folder."""

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def file_glob(path: str) -> str:
    """A glob matching exactly ``path``.

    The streaming file source wants a folder or a glob; a one-file glob lets
    a single Parquet file be replayed as a stream.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def shared_dir(spark: SparkSession) -> str:
    """The folder all executors share for checkpoints and written tables.

    This is the cluster's ``spark.checkpoint.dir``. Only a local session
    without one gets a fresh temporary folder (as tests do); on a cluster a
    missing setting is an error, since a machine-local folder would not be
    visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="custseg-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def tables_root(spark: SparkSession) -> str:
    """Where published tables keep their versions: under the shared folder."""
    return f"{shared_dir(spark)}/custseg/tables"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the shared folder."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/custseg/{job}/{stamp}-{uuid.uuid4().hex[:8]}"


def written_once(rows: DataFrame, job: str) -> DataFrame:
    """The same rows, computed once and read back from the shared folder.

    For results that several passes use: they do not compute them anew, and
    neither does the query that returns after the passes are over.
    """
    path = run_folder(rows.sparkSession, job)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
