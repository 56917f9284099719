"""File operations not covered by the DataFrame API, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def get_hadoop_conf(spark: SparkSession):
    """Return the Hadoop configuration used by Spark's readers, including session settings."""
    return spark._jsparkSession.sessionState().newHadoopConf()


class Folder:
    """A directory at any path Spark supports: local, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(get_hadoop_conf(spark))
        self._location = self._files.makeQualified(hadoop_path)
        self.path: str = self._location.toString()

    def __contains__(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def real_path(self) -> str:
        """Return the path on the underlying file system, resolving ViewFS mount points."""
        if not self.path.startswith("viewfs:"):
            return self.path
        if self.exists():
            return self._files.resolvePath(self._location).toString()
        parent = Folder(self._spark, self._location.getParent().toString())
        return f"{parent.real_path()}/{self._location.getName()}"

    def child(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def create_temporary(self, prefix: str) -> "Folder":
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self.child(f"{prefix}-{uuid.uuid4().hex}")
        temp_dir.create()
        self._files.deleteOnExit(temp_dir._location)
        return temp_dir

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_name = f"_{uuid.uuid4().hex}"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._rename(self._entry(temp_name), self._entry(name))

    def hand_over(self, name: str, target_dir: "Folder") -> None:
        """Move an entry to another directory on the same file system."""
        target_dir.create()
        self._rename(self._entry(name), target_dir._entry(name))

    def _entry(self, name: str):
        return self._location.suffix(f"/{name}")

    def _rename(self, source, target) -> None:
        if self._files.exists(target):
            raise FileExistsError(target.toString())
        if not self._files.rename(source, target):
            raise OSError(f"cannot rename {source.toString()} to {target.toString()}")
