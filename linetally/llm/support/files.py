"""Direct file I/O from Spark tasks, in a directory accessible to all executors."""

import shutil
import tempfile

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles, TaskContext
from pyspark.sql import SparkSession

from linetally.storage import paths


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the directory's fully qualified URI, so it resolves the same way on every node."""
    return paths.resolve(spark, directory)[1].toUri().toASCIIString()


def create_folder(spark: SparkSession, directory: str) -> str:
    """Create a directory, which must not already exist, and return its fully qualified URI."""
    paths.require_absent(spark, directory)
    file_system, path = paths.resolve(spark, directory)
    file_system.mkdirs(path)
    return qualify_path(spark, directory)


def make_attempt_filename(part_number: int, extension: str) -> str:
    """Return a filename unique to this task attempt. Only files reported by successful attempts are ever read."""
    task_context = TaskContext.get()
    return f"part-{part_number:07d}-{task_context.taskAttemptId()}.{extension}"


def create_file(directory: str, name: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(directory)
    return file_system.open_output_stream(paths.join(path, name), compression=None)


def open_file(directory: str, name: str) -> pa.NativeFile:
    file_system, path = fs.FileSystem.from_uri(directory)
    return file_system.open_input_file(paths.join(path, name))


def memory_map_file(directory: str, name: str) -> pa.Buffer:
    """Memory-map a local file in place, or a remote file through a temporary copy that is freed with the mapping."""
    file_system, path = fs.FileSystem.from_uri(directory)
    if isinstance(file_system, fs.LocalFileSystem):
        return _mapped(paths.join(path, name))
    with open_file(directory, name) as source, tempfile.NamedTemporaryFile(
        dir=SparkFiles.getRootDirectory()
    ) as copy:
        shutil.copyfileobj(source, copy)
        copy.flush()
        return _mapped(copy.name)


def _mapped(path: str) -> pa.Buffer:
    with pa.memory_map(path) as file:
        return file.read_buffer()
