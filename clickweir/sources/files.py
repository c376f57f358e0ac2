"""Minimal file system utilities for any storage that Spark supports."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def numbers(self, prefix: str) -> list[int]:
        """Return the numeric suffixes of entries named ``<prefix><number>``, in ascending order."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(
            int(name.removeprefix(prefix)) for name in names if name.startswith(prefix)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def rename(self, path: str) -> None:
        target = Location(self.spark, path)._path
        if not self._fs.exists(target.getParent()):
            self._fs.mkdirs(target.getParent())
        if not self._fs.rename(self._path, target):
            raise OSError(f"cannot rename {self.path} to {path}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create or overwrite a small file in this directory, so readers never see a partial write."""
        temp_file = self / f".{name}.draft"
        target = self / name
        stream = self._fs.create(temp_file._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        # On HDFS, renaming over an existing file requires the newer FileContext API.
        if not self._fs.rename(temp_file._path, target._path):
            hadoop_fs = self.spark._jvm.org.apache.hadoop.fs
            rename_options = self.spark.sparkContext._gateway.new_array(
                hadoop_fs.Options.Rename, 1
            )
            rename_options[0] = hadoop_fs.Options.Rename.OVERWRITE
            file_context = hadoop_fs.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            file_context.rename(temp_file._path, target._path, rename_options)

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the caller created during this run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete this directory on application exit. Use only on directories the caller created during this run."""
        self._fs.deleteOnExit(self._path)
