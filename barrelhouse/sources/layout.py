"""Physical table layout: partitioning and sort order."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, xxhash64

# Spark's partition name for null partition values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Sentinel for a directory that may contain rows from any partition.
MIXED = ""

# Divisors that convert yyyymmdd to a period key, such as 2020, 202007 or 20200715.
GRAINS = {"year": 10_000, "month": 100, "day": 1}
MAX_BUCKETS = 1000

# Clustered writes add one split per table partition for every this many shuffle partitions.
_SHUFFLE_PARTITIONS_PER_PART = 256

# Used unless the session sets a codec. Spark's default produces much larger files.
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_CODEC = "zstd"


@dataclass(frozen=True)
class Layout:
    """The physical layout of a Parquet table.

    Attributes:
        order: Sort columns, applied within each partition if the table is partitioned.
        partition_name: Partition column name, as used in ``name=value`` directories.
        partition_value: SQL expression that computes a row's partition value.
        clustered: Whether to only sort within files and colocate rows by the first ``order``
            column. Unlike a global sort, this needs no sampling pass, so the input is computed
            only once.
        sparse: Whether each task has few rows to write, in which case they are rebalanced to
            avoid small files. Sorted output is consolidated regardless of this flag.
        gathered: Whether the input is read directly from a few files with this same layout. If so,
            each task sorts and writes the rows it reads, without a shuffle.
    """

    order: tuple[str, ...] = ()
    partition_name: str | None = None
    partition_value: str | None = None
    clustered: bool = False
    sparse: bool = False
    gathered: bool = False

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` as Parquet to ``path``, which must not already exist."""
        partition_cols = [self.partition_name] if self.partition_name else []
        df = self.with_partition(df)
        if not self.gathered:
            df = self._gather(df, partition_cols)
        if self.order:
            df = df.sortWithinPartitions(*partition_cols, *self.order)
        codec = df.sparkSession.conf.get(_CODEC_SETTING, None) or _CODEC
        df.write.partitionBy(*partition_cols).parquet(path, compression=codec)

    def _gather(self, df: DataFrame, partition_cols: list[str]) -> DataFrame:
        if self.clustered:
            shuffle_partitions = int(
                df.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            num_splits = 1 + shuffle_partitions // _SHUFFLE_PARTITIONS_PER_PART
            df = df.withColumn("_part", pmod(xxhash64(self.order[0]), lit(num_splits)))
            # AQE coalesces small shuffle partitions and splits skewed ones.
            df = df.hint("rebalance", *partition_cols, "_part").drop("_part")
        elif self.order:
            df = df.repartitionByRange(*partition_cols, *self.order)
        elif self.sparse:
            df = df.hint("rebalance", *partition_cols)
        return df

    def with_partition(self, df: DataFrame) -> DataFrame:
        """Add the partition column if the layout is partitioned."""
        if not self.partition_name:
            return df
        return df.withColumn(self.partition_name, F.expr(self.partition_value))

    def partition_of_folder(self, path: str) -> str:
        """Return a directory's partition value, or ``MIXED`` if it uses a different layout."""
        name, _, value = path.rpartition("/")[2].partition("=")
        return unquote(value) if name == self.partition_name else MIXED

    def partitions_of(self, df: DataFrame) -> set[str] | None:
        """Return the distinct partition values in ``df``, or None for an unpartitioned layout."""
        if not self.partition_name:
            return None
        values_df = df.selectExpr(f"cast({self.partition_value} AS string)").distinct()
        return {value or NULL_PARTITION for (value,) in values_df.collect()}


@dataclass(frozen=True)
class FactPartitions:
    """Fact table partitioning by production date, clustered by field and operator.

    Choose the coarsest ``grain`` whose partitions are still small enough to rewrite: a finer grain
    only creates more small files. Late-arriving rows tend to cover few fields but many years.
    ``buckets`` subpartitions each period by a hash of the field, so those rows affect only part of
    each year. For example, bucket 7 of 2020 has the partition value 2020007.
    """

    grain: str = "year"
    buckets: int = 1

    def __post_init__(self) -> None:
        if self.grain not in GRAINS:
            raise ValueError(
                f"The grain must be one of {', '.join(GRAINS)}, not {self.grain!r}"
            )
        if not 1 <= self.buckets <= MAX_BUCKETS:
            raise ValueError(f"There must be from 1 to {MAX_BUCKETS} buckets")

    @property
    def layout(self) -> Layout:
        name = f"prod_{self.grain}"
        expr = self._period_of("prod_date")
        if self.buckets > 1:
            name = f"{name}_bucket{self.buckets}"
            expr = f"({expr}) * {self._stride} + pmod(hash(field), {self.buckets})"
        return Layout(("field", "operator", "prod_date"), name, expr, clustered=True)

    def covering(self, start: date, end: date) -> Column:
        """Build a partition filter for the dates from ``start`` to ``end``, inclusive."""
        partition_col = col(self.layout.partition_name)
        return partition_col.between(
            self._first_of(start), self._first_of(end) + self.buckets - 1
        )

    def prunable_by_date(self, df: DataFrame, partitions: set[str]) -> DataFrame:
        """Enable dynamic partition pruning for ``prod_date`` filters on a scan of ``partitions``.

        Spark cannot derive a partition value from a date, so the scan is semi-joined to a calendar
        that maps dates to periods. Spark pushes the filter down to the calendar and scans only the
        matching periods. The calendar is broadcast and has at most 366 rows per stored year.
        """
        date_partitions = {
            name for name in partitions if name.isdigit() and self.year_of(name) > 0
        }
        if not date_partitions:
            return df
        years = explode(lit(sorted(set(map(self.year_of, date_partitions))))).alias(
            "year"
        )
        days_expr = (
            "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS _day"
        )
        calendar_df = (
            df.sparkSession.range(1, numPartitions=1)
            .select(years)
            .selectExpr(days_expr)
        )
        calendar_df = calendar_df.withColumn("_period", F.expr(self._period_of("_day")))

        partition_col = self.layout.partition_name
        join_cond = F.expr(
            f"{partition_col} div {self._stride} = _period AND prod_date = _day"
        )
        joined_df = df.join(broadcast(calendar_df), join_cond, "left_semi")
        if date_partitions == partitions:
            return joined_df
        return joined_df.union(
            df.filter(f"coalesce({partition_col}, 0) < {self._first_of(date.min)}")
        )

    def of_periods(self, date_ranges: Iterable[tuple[date, date]]) -> set[str]:
        """Return the partitions covering the given inclusive ``(start, end)`` date ranges."""
        day_ranges = (
            range(start.toordinal(), end.toordinal() + 1) for start, end in date_ranges
        )
        days = (day for day_range in day_ranges for day in day_range)
        base_partitions = {self._first_of(date.fromordinal(day)) for day in days}
        return {
            str(base + bucket)
            for base in base_partitions
            for bucket in range(self.buckets)
        }

    def year_of(self, partition: str) -> int:
        return int(partition) // self._stride * GRAINS[self.grain] // GRAINS["year"]

    @property
    def _stride(self) -> int:
        return MAX_BUCKETS if self.buckets > 1 else 1

    def _period_of(self, column: str) -> str:
        date_key = f"year({column}) * 10000 + month({column}) * 100 + day({column})"
        return f"({date_key}) div {GRAINS[self.grain]}"

    def _first_of(self, day: date) -> int:
        return (
            (day.year * 10000 + day.month * 100 + day.day)
            // GRAINS[self.grain]
            * self._stride
        )
