"""Hadoop file system helpers for small files such as run summaries and model settings."""

import json
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if ``folder`` is missing."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a text file or a directory's first file, decompressing if needed."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        names = list_names(spark, path)
        return first_line(spark, f"{path}/{names[0]}") if names else ""
    jvm = spark.sparkContext._jvm
    stream = fs.open(hadoop_path)
    try:
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        if codec := codec_factory(fs.getConf()).getCodec(hadoop_path):
            stream = codec.createInputStream(stream)
        reader = getattr(jvm, "java.io.InputStreamReader")(stream, "UTF-8")
        return getattr(jvm, "java.io.BufferedReader")(reader).readLine() or ""
    finally:
        stream.close()


class TemporaryFolder:
    """A uniquely named temporary directory, deleted by ``remove`` or on application exit.

    This is the only place the library deletes files, and it only deletes directories it created.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = f"{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise if ``folder`` holds anything but Spark output, to avoid overwriting unrelated data."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return
    output_filter = _get_hadoop_fs_package(spark).GlobFilter(
        "{part-*,_SUCCESS,_temporary}"
    )
    n_unexpected = len(fs.listStatus(hadoop_path)) - len(
        fs.listStatus(hadoop_path, output_filter)
    )
    if n_unexpected:
        raise FileExistsError(
            f"{folder} holds more than an earlier result and is not replaced."
        )


def read_json(spark: SparkSession, path: str) -> dict:
    """Read one JSON object."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, record: dict, replace: bool = True
) -> None:
    """Write one JSON object atomically, so readers never see a partial file.

    Dates are serialized as ISO strings. Fails if the file exists and ``replace`` is false.
    """
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder or '.'}/.{name}.{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_path(spark, temp_path)
    stream = fs.create(hadoop_path)
    try:
        stream.write((json.dumps(record, indent=2, default=str) + "\n").encode())
    finally:
        stream.close()
    publish(spark, temp_path, path, replace)


def publish(spark: SparkSession, draft: str, path: str, replace: bool = False) -> None:
    """Atomically rename a staged file or directory to its final path."""
    sc = spark.sparkContext
    hadoop = _get_hadoop_fs_package(spark)
    fs, source = _resolve_path(spark, draft)
    _, target = _resolve_path(spark, path)
    fs.mkdirs(target.getParent())
    options = sc._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = (
        hadoop.Options.Rename.OVERWRITE if replace else hadoop.Options.Rename.NONE
    )
    file_context = hadoop.FileContext.getFileContext(
        target.toUri(), sc._jsc.hadoopConfiguration()
    )
    file_context.rename(source, target, options)


def _get_hadoop_fs_package(spark: SparkSession):
    return getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs")


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_fs_package(spark).Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
