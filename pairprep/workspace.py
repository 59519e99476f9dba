"""Where jobs put files they stage: a fresh folder in the shared checkpoint dir.

Jobs that need durable intermediate files (staged outputs, stream
checkpoints, load logs) place them under the folder the cluster names in
``spark.checkpoint.dir``, so that every executor sees them and they survive
the loss of an executor. No machine-local folder is ever used.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Names of the folders that this process has staged.
_staged_folders: set[str] = set()


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, or else one in its warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:  # the warehouse is shared too, and always set
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_staged"
    return root.rstrip("/")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/pairprep/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write to the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def unique_table_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df``, written once to the shared root and read from there.

    Later steps then read the files instead of computing ``df`` again, and a
    lost executor loses none of them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    _staged_folders.add(path.rsplit("/", 1)[1])
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a frame that ``staged`` returned in this run, once nothing reads them any more."""
    spark = df.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in df.inputFiles()}:
        if folder.rsplit("/", 1)[1] in _staged_folders:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
