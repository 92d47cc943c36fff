"""Explicit table schemas. Loads never rely on schema inference."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from barrelhouse.feeds import LABEL_COLUMNS, Feed

# Reported rates have up to nine decimal places, so measures use exact decimals, not doubles.
MEASURE_TYPE = DecimalType(38, 9)

_TEXT = StringType()
_TIME = TimestampType()
_COUNT = LongType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


INVENTORY = _schema(
    source_file=_TEXT, domain=_TEXT, file_modified_at=_TIME, md5_hash=_TEXT
)

MANIFEST_SCHEMA = _schema(
    source_file=_TEXT,
    domain=_TEXT,
    file_modified_at=_TIME,
    md5_hash=_TEXT,
    status=_TEXT,
    run_id=_TEXT,
    claimed_at=_TIME,
    processed_at=_TIME,
    row_count_loaded=_COUNT,
    error_message=_TEXT,
)

RUN_LOG_SCHEMA = _schema(
    run_id=_TEXT,
    domain=_TEXT,
    files_claimed=_COUNT,
    files_processed=_COUNT,
    files_rejected=_COUNT,
    rows_loaded=_COUNT,
    run_status=_TEXT,
    event_timestamp=_TIME,
)

BUILD_PROGRESS_SCHEMA = _schema(oil=_COUNT, gas=_COUNT)

CATALOG_SCHEMA = _schema(basin=_TEXT, location=_TEXT, field=_TEXT)

UPLOADS_SCHEMA = _schema(
    source_file=_TEXT, domain=_TEXT, file_modified_at=_TIME, content=_TEXT
)


def raw(feed: Feed) -> StructType:
    """Return a feed's raw schema, in which every column is a string."""
    return _schema(source_file=_TEXT, **dict.fromkeys(feed.columns, _TEXT))


def bronze(feed: Feed) -> StructType:
    """Return a feed's bronze schema: typed data columns plus lineage columns."""
    return _build_fact_schema(
        feed, source_file=_TEXT, file_modified_at=_TIME, run_id=_TEXT, ingested_at=_TIME
    )


def silver(feed: Feed) -> StructType:
    """Return a feed's silver schema: the business key and measures."""
    return _build_fact_schema(feed)


def corrected(feed: Feed) -> StructType:
    """Return a feed's corrected schema: silver plus source file version and merge audit columns."""
    return _build_fact_schema(
        feed, file_modified_at=_TIME, last_change=_TEXT, changed_by=_TEXT
    )


def _build_fact_schema(feed: Feed, **extra_columns: DataType) -> StructType:
    labels = dict.fromkeys(LABEL_COLUMNS, _TEXT)
    measures = dict.fromkeys(feed.measures, MEASURE_TYPE)
    return _schema(prod_date=DateType(), **labels, **measures, **extra_columns)
