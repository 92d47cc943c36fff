"""Materialize the intermediate tables of a multi-step job and clean them up when it ends."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from barrelhouse.session import configured, new_scratch_path

# A materialized step is never recomputed, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows may hold large arrays, so row groups are kept small and their size is checked often.
_SMALL_ROW_GROUPS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
    "parquet.page.size.row.check.max": "256",
}


class Steps:
    """Context manager for temporary tables in shared scratch storage, deleted on exit.

    The tables survive executor loss. Use ``result`` for anything read after the ``with`` block.
    ``compression`` overrides the session's Parquet codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self._spark = spark
        self._compression = compression
        self._folder = new_scratch_path(spark, "steps")
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Steps":
        return self

    def __exit__(self, *exc_info) -> None:
        self._remove(self._folder)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table for use within the block."""
        path = f"{self._folder}/{uuid4().hex}"
        stored_df = self._write(df, path)
        self._paths[stored_df] = path
        return stored_df

    def advance(
        self, stored_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Materialize ``transform(stored_df)``, then delete the temporary table ``stored_df``."""
        next_df = self.store(transform(stored_df))
        self.discard(stored_df)
        return next_df

    def split(
        self, stored_df: DataFrame, group_id: Column, num_groups: int
    ) -> list[DataFrame]:
        """Replace a temporary table with one table per ``group_id`` in ``range(num_groups)``."""
        if num_groups == 1:
            return [stored_df]
        group_dfs = [
            self.store(stored_df.filter(group_id == i)) for i in range(num_groups)
        ]
        self.discard(stored_df)
        return group_dfs

    def discard(self, stored_df: DataFrame) -> None:
        """Delete one of this block's temporary tables. It must not be read again."""
        self._remove(self._paths.pop(stored_df))

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a table that remains readable after the block exits."""
        return self._write(df, new_scratch_path(self._spark, "result"))

    def _remove(self, temp_dir: str) -> None:
        path = self._spark._jvm.org.apache.hadoop.fs.Path(temp_dir)
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        with configured(self._spark, _SHUFFLE_CLEANUP_KEY, "true"):
            df.write.options(**_SMALL_ROW_GROUPS).parquet(
                path, compression=self._compression
            )
        return self._spark.read.schema(df.schema).parquet(path)
