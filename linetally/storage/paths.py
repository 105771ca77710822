"""File utilities for any file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession

_JOB_OUTPUT = "{part-*,*=*,_SUCCESS,_temporary,.*.crc}"


def join(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve(spark, path)
    return file_system.exists(hadoop_path)


def set_success_marker(spark: SparkSession, folder: str, success_marker: bool) -> None:
    """Create or delete the ``_SUCCESS`` marker in a newly written directory, regardless of the session default."""
    file_system, marker_path = resolve(spark, join(folder, "_SUCCESS"))
    if not success_marker:
        file_system.delete(marker_path, False)
    elif not file_system.exists(marker_path):
        file_system.create(marker_path).close()


def require_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is safe to overwrite: absent, or a directory containing only Spark job output."""
    file_system, hadoop_path = resolve(spark, path)
    if not file_system.exists(hadoop_path):
        return
    job_output = file_system.globStatus(resolve(spark, join(path, _JOB_OUTPUT))[1])
    if len(job_output) < len(file_system.listStatus(hadoop_path)):
        raise FileExistsError(
            f"will not replace {path}: it holds something other than a job's output"
        )


def require_disjoint(spark: SparkSession, source: str, output: str) -> None:
    """Raise if the paths overlap, since the output would overwrite the input or be read as input by the next run."""
    source_prefix, output_prefix = (
        resolve(spark, path)[1].toString().rstrip("/") + "/"
        for path in (source, output)
    )
    if source_prefix.startswith(output_prefix) or output_prefix.startswith(
        source_prefix
    ):
        raise ValueError(f"input {source} and output {output} overlap")


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path matching a glob pattern, or ``None`` if nothing matches."""
    file_system, hadoop_path = resolve(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = resolve(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a small file atomically by writing a temporary file and renaming it."""
    require_absent(spark, join(folder, name))
    file_system, temp_path = resolve(spark, join(folder, f"_draft-{uuid.uuid4().hex}"))
    stream = file_system.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, resolve(spark, join(folder, name))[1]):
        raise OSError(f"could not create {join(folder, name)}")
