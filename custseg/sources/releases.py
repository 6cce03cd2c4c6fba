"""Several tables that change together, in one step.

A release names the version folder of each of its tables. It becomes current
when one small file appears, so a reader gets all tables of one release, never
the new version of one beside the old version of another. A job that dies
before leaves the release before it current. Earlier releases stay readable.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LAYOUT = "release BIGINT, tables MAP<STRING, STRING>"


def _newest(spark: SparkSession, root: str) -> tuple[int, dict[str, str]]:
    try:
        listed = spark.read.schema(_LAYOUT).option("recursiveFileLookup", True).json(f"{root.rstrip('/')}/releases")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0, {}
    row = listed.orderBy(listed.release.desc()).first()
    return (row["release"], row["tables"]) if row else (0, {})


def release_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The version folder of each table of the current release; nothing before the first one."""
    return _newest(spark, root)[1]


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The tables of the current release by name."""
    return {name: spark.read.parquet(folder) for name, folder in release_folders(spark, root).items()}


def publish_release(spark: SparkSession, folders: dict[str, str], root: str) -> int:
    """Make written version folders the current release; returns its number.

    Of two jobs that publish at once the later one fails, since its release
    would not build on that of the other.
    """
    number = _newest(spark, root)[0] + 1
    commit = spark.createDataFrame([(number, folders)], _LAYOUT).coalesce(1)
    commit.write.mode("errorifexists").json(f"{root.rstrip('/')}/releases/{number:012d}")
    return number
