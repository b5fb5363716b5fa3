"""Read and write manifests, receipts and other small files through the session's Hadoop file system."""

import json
import uuid
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path
from typing import Any, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession


class StoragePath:
    """A path on local disk, HDFS or an object store, accessed with the Spark session's credentials."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._path

    def __truediv__(self, child: str) -> Self:
        return type(self)(self.spark, f"{self._path}/{child}")

    @cached_property
    def hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._path)

    @cached_property
    def file_system(self) -> Any:
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def name(self) -> str:
        return self._path.rpartition("/")[2]

    @property
    def parent(self) -> Self:
        return type(self)(self.spark, self.uri.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    @property
    def mounted_path(self) -> str | None:
        """The local path for Python file I/O, or ``None`` if the storage is only accessible through Spark."""
        uri = self.file_system.makeQualified(self.hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        return self.file_system.isFile(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def children(self) -> list[str]:
        """Return sorted entry names, excluding those Spark treats as hidden. Empty if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def rename(self, target: Self) -> None:
        """Move to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(str(target))
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"Could not rename {self} to {target}")

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(self._path)
        stream = self.file_system.open(self.hadoop_path)
        try:
            # Transfer the content as a string, because Py4J decodes byte arrays one byte at a time.
            io_utils = getattr(self.spark._jvm, "org.apache.commons.io.IOUtils")
            return io_utils.toString(stream, "ISO-8859-1").encode("latin-1")
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Create this file atomically. Never overwrites an existing file."""
        temp_path = self.hidden_sibling("pending")
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_path.rename(self)

    def write_from_task(self, make_content: Callable[[], bytes]) -> None:
        """Like :meth:`write_bytes`, but on a mounted file system, generate and write the content in a Spark task."""
        local_dir = self.parent.mounted_path
        if local_dir is None:
            self.write_bytes(make_content())
            return

        def write_temp_file(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            # Use a unique file per task attempt so that a retry cannot corrupt the committed file.
            temp_path = Path(local_dir, f"_pending-{uuid.uuid4().hex}")
            temp_path.write_bytes(make_content())
            yield pa.record_batch({"name": [temp_path.name]})

        self.parent.make_folder()
        (result,) = (
            self.spark.range(1, numPartitions=1)
            .mapInArrow(write_temp_file, "name string")
            .collect()
        )
        (self.parent / result.name).rename(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, content: Any) -> None:
        self.write_bytes(json.dumps(content, indent=2, ensure_ascii=False).encode())

    def write_dataset_once(self, df: DataFrame, file_format: str = "parquet") -> bool:
        """Write ``df`` to this directory atomically. If it already exists, skip the write and return ``False``."""
        if self.exists():
            return False
        staging_dir = self.hidden_sibling("pending")
        df.write.save(str(staging_dir), file_format)
        staging_dir.rename(self)
        return True

    def hidden_sibling(self, prefix: str) -> Self:
        """Return a unique sibling path that Spark readers ignore."""
        return self.parent / f"_{prefix}-{uuid.uuid4().hex}"
