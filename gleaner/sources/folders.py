"""Small file-system steps on table folders, by whatever file system a path names."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: The most tasks that Spark lists folders with.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def listed_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Readers opened within list their folders in four tasks a core at most.

    By default Spark starts a task for each of up to 10,000 folders, which costs
    far more than listing them.
    """
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(LISTING, before)


class Folder:
    """A table folder, as readers see it: names with a leading underscore or dot are passed over."""

    def __init__(self, spark: SparkSession, path: str):
        self.new_path = spark._jvm.org.apache.hadoop.fs.Path
        self.path = path
        self.files = self.new_path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def visible(self, within: str = ".") -> list[str]:
        """Names in a folder; none if it does not exist."""
        where = self.new_path(f"{self.path}/{within}")
        names = [f.getPath().getName() for f in self.files.listStatus(where)] if self.files.exists(where) else []
        return [n for n in names if n[0] not in "_."]

    def note(self, *names: str) -> None:
        """Leave a mark: an empty folder."""
        self.files.mkdirs(self.new_path("/".join([self.path, *names])))

    def move(self, origin: str, target: str) -> None:
        """Move what readers see in folder ``origin`` into folder ``target``."""
        self.note(target)
        for name in self.visible(origin):
            if not self.files.rename(self.new_path(f"{self.path}/{origin}/{name}"), self.new_path(f"{self.path}/{target}/{name}")):
                raise OSError(f"cannot move {self.path}/{origin}/{name}")
