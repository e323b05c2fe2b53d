"""Where jobs keep their intermediate and output files, and how tables are named.

Jobs write into the shared folder that the cluster names in ``spark.checkpoint.dir``.
Only a local session without that setting gets a fresh folder of its own, which is then
registered as the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    value = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions that lack one."""
    root = _configured_checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster run needs a shared folder for job files"
        )
    root = tempfile.mkdtemp(prefix="roadwise-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once into a new work folder and read back, so that Spark knows its size
    when it plans a join."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_name(prefix: str) -> str:
    """A catalog-safe name that no earlier run used."""
    return f"{prefix}_{uuid.uuid4().hex[:10]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system the session can reach."""
    files, place = _file_system(spark, path)
    return files.exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, on any file system the session can reach."""
    files, place = _file_system(spark, path)
    return files.getFileStatus(place).isDirectory()


def _file_system(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def data_version(spark: SparkSession, path: str) -> str:
    """A text that changes when the files at ``path`` do, from their sizes, number and time
    of change. Reads no data."""
    files, place = _file_system(spark, path)
    summary, changed = files.getContentSummary(place), files.getFileStatus(place).getModificationTime()
    return f"{summary.getLength()}-{summary.getFileCount()}-{changed}"


def replace_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small file in one step, so that readers find the old text or the new one."""
    sc = spark.sparkContext
    files, draft = _file_system(spark, f"{path}.{uuid.uuid4().hex}")
    stream = files.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    hadoop = sc._jvm.org.apache.hadoop.fs
    kind = getattr(hadoop, "Options$Rename")
    options = sc._gateway.new_array(kind, 1)
    options[0] = kind.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), sc._jsc.hadoopConfiguration()).rename(draft, hadoop.Path(path), options)


class with_conf:
    """Temporarily set session settings, restoring the earlier values on exit."""

    def __init__(self, spark: SparkSession, settings: dict[str, str]):
        self.spark = spark
        self.settings = dict(settings)
        self.saved: dict[str, str | None] = {}

    def __enter__(self):
        for key, value in self.settings.items():
            self.saved[key] = self.spark.conf.get(key, None)
            self.spark.conf.set(key, value)
        return self

    def __exit__(self, *exc):
        for key, value in self.saved.items():
            if value is None:
                self.spark.conf.unset(key)
            else:
                self.spark.conf.set(key, value)
        return False
