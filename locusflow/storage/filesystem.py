"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the sorted names of the subfolders of ``parent`` that have a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve(spark, f"{parent}/*/_SUCCESS")
    statuses = fs.globStatus(marker_glob) or []
    return sorted(status.getPath().getParent().getName() for status in statuses)


def create_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a folder that is deleted when the application exits. It must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def remove_temp_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that this application created and named."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move the folder ``source`` to ``target``, which must not already exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"cannot move {source} to {target}")
