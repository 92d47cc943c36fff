"""Cast raw string columns to their target types and handle rows that fail to parse."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)
from pyspark.sql.types import StringType

from barrelhouse.feeds import Feed
from barrelhouse.functions.parsing import to_date, to_measure
from barrelhouse.functions.predicates import any_negative, all_not_null
from barrelhouse.operators.cleaning import drop_computed_nulls
from barrelhouse.runs import Run
from barrelhouse.schemas import MEASURE_TYPE


def parse_dates(df: DataFrame, column: str = "prod_date") -> DataFrame:
    """Parse a mixed-format date column. Invalid dates become null."""
    is_string = isinstance(df.schema[column].dataType, StringType)
    value = col(column)
    return df.withColumn(
        column, to_date(value) if is_string else value.try_cast("date")
    )


def parse_measures(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse measures as exact decimals. Invalid text becomes null; zeros and negatives are kept."""
    return df.withColumns(
        {name: to_measure(col(name).cast("string")) for name in columns}
    )


def drop_unparsed_rows(
    parsed_df: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Drop rows in which any required column is null after parsing."""
    return drop_computed_nulls(parsed_df, required_columns)


def get_valid_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed rows that have a valid date and main measure."""
    parsed_df = parse_measures(parse_dates(raw_df), feed.measures)
    return drop_unparsed_rows(parsed_df, ["prod_date", feed.main_measure])


def get_rejected_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that ``get_valid_rows`` drops, unparsed and with a ``reject_reason``."""
    reason = _reject_reason(
        to_date(col("prod_date")), to_measure(col(feed.main_measure))
    )
    return raw_df.withColumn("reject_reason", reason).filter(
        "reject_reason IS NOT NULL"
    )


def add_lineage_columns(df: DataFrame, run: Run) -> DataFrame:
    """Add the ``run_id`` and ``ingested_at`` of the run that writes the rows."""
    return df.withColumns({"run_id": lit(run.id), "ingested_at": lit(run.at)})


def classify_rows(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each raw row's source file, reject reason (if any) and data quality flags."""
    return parse_measures(parse_dates(raw_df), feed.measures).select(
        lit(feed.domain).alias("domain"),
        "source_file",
        _reject_reason(col("prod_date"), col(feed.main_measure)).alias("reject_reason"),
        any_negative(feed.measures).alias("negative"),
        (~all_not_null(["field", "operator"])).alias("unlabeled"),
    )


def file_quality(classified_df: DataFrame) -> DataFrame:
    """Aggregate classified rows into per-file quality metrics. Supports batch and streaming."""
    reason = col("reject_reason")
    return classified_df.groupBy("domain", "source_file").agg(
        count("*").alias("rows_read"),
        count_if(reason == "bad_date").alias("bad_dates"),
        count_if(reason == "bad_measure").alias("bad_measures"),
        count_if(reason.isNull()).alias("rows_accepted"),
        count_if(reason.isNull() & col("negative")).alias("negative_rows"),
        count_if(reason.isNull() & col("unlabeled")).alias("unlabeled_rows"),
    )


def profile_casts(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Count the nulls, successful casts and failed casts in each column."""
    cast_exprs = _build_cast_expressions(feed)
    expected_types = {
        "prod_date": "date",
        **dict.fromkeys(feed.measures, MEASURE_TYPE.simpleString()),
    }
    parsed_df = raw_df.withColumns(
        {f"{name}_typed": expr for name, expr in cast_exprs.items()}
    )

    def build_column_stats(name: str) -> Column:
        converted_count = count(f"{name}_typed" if name in cast_exprs else name)
        return struct(
            lit(feed.domain).alias("domain"),
            lit(name).alias("column_name"),
            lit(expected_types.get(name, "string")).alias("expected_type"),
            (count("*") - count(name)).alias("null_cells"),
            converted_count.alias("converted_cells"),
            (count(name) - converted_count).alias("failed_cells"),
        )

    column_stats = array([build_column_stats(name) for name in feed.columns])
    return parsed_df.agg(column_stats.alias("columns")).select(inline("columns"))


def find_unparseable_values(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each column's distinct unparseable values, with a count and an example file."""
    cast_exprs = _build_cast_expressions(feed)
    failures = [
        when(cast_exprs[name].isNull(), col(name)).alias(name) for name in cast_exprs
    ]
    unpivoted_df = raw_df.select("source_file", *failures).unpivot(
        "source_file", None, "column_name", "text"
    )
    return (
        unpivoted_df.filter("text IS NOT NULL")
        .groupBy(lit(feed.domain).alias("domain"), "column_name", "text")
        .agg(count("*").alias("cell_count"), F.min("source_file").alias("example_file"))
    )


def cast_strict(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Cast every row, preserving nulls, and fail the job on any unparseable value."""

    def cast_or_raise(name: str, expr: Column) -> Column:
        return coalesce(
            expr, when(isnotnull(name), raise_error(_cast_error_message(name)))
        )

    return raw_df.withColumns(
        {
            name: cast_or_raise(name, expr)
            for name, expr in _build_cast_expressions(feed).items()
        }
    )


def validate_files(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Report whether each file would pass ``cast_strict``, with an example error if not."""
    error_messages = [
        when(isnotnull(name) & expr.isNull(), _cast_error_message(name))
        for name, expr in _build_cast_expressions(feed).items()
    ]
    # Pre-aggregating by message collapses a file's valid rows into one, which avoids sorting them.
    counts_df = raw_df.groupBy(
        "source_file", coalesce(*error_messages).alias("error_message")
    ).count()
    return counts_df.groupBy("source_file").agg(
        F.sum("count").alias("row_count"),
        F.sum(when(isnull("error_message"), 0).otherwise(col("count"))).alias(
            "bad_rows"
        ),
        (count("error_message") == 0).alias("accepted"),
        F.min("error_message").alias("error_message"),
    )


def _build_cast_expressions(feed: Feed) -> dict[str, Column]:
    measures = {name: to_measure(col(name)) for name in feed.measures}
    return {"prod_date": to_date(col("prod_date")), **measures}


def _reject_reason(prod_date: Column, main_measure: Column) -> Column:
    return when(prod_date.isNull(), "bad_date").when(
        main_measure.isNull(), "bad_measure"
    )


def _cast_error_message(column: str) -> Column:
    return concat(lit(f"Unreadable {column}: '"), col(column), lit("'"))
