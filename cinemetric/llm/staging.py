"""Written tables between the steps of a long job.

Each step is written to the shared folder of :mod:`cinemetric.workspace` and
read again, so a lost executor costs a step's tasks, not the job.  Shuffle
files of a finished step are dropped at once, and a step's own table as soon
as nothing reads it any more, which keeps the disk need near one step's.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinemetric import workspace
from cinemetric.workspace import shuffle_files_dropped

class Scratch:
    """Tables that one job writes for itself."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._paths: dict[int, str] = {}

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` and return a reader of the written rows."""
        path = workspace.table_path(self.spark, name)
        with shuffle_files_dropped(self.spark):
            df.write.option("compression", "zstd").parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, *tables: DataFrame) -> None:
        """Delete tables that this object wrote; nothing may read them later."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for df in tables:
            path = jvm.org.apache.hadoop.fs.Path(self._paths.pop(id(df)))
            path.getFileSystem(conf).delete(path, True)
