"""Pipeline stages from raw documents to token ids, and a runner that materializes each output.

Each stage takes a Spark session, the previous stage's output and the data directory.
All stages except the last preserve their input columns.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from barrelhouse.llm.decontamination import drop_contaminated
from barrelhouse.llm.documents import temp_column_name
from barrelhouse.llm.jaccard import drop_near_duplicates
from barrelhouse.llm.pieces import encode_pieces
from barrelhouse.llm.quality import drop_low_quality
from barrelhouse.llm.queries import PIECE_MODEL
from barrelhouse.llm.secrets import redact_secrets
from barrelhouse.llm.tables import read_table, read_trusted_ids
from barrelhouse.steps import Steps

type Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_fluent(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null, empty and blank texts."""
    return drop_low_quality(docs, read_trusted_ids(spark, data_dir))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near-duplicates, keeping a single row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed. No rows are dropped."""
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    old_length_col = temp_column_name("length")
    redacted_df = redact_secrets(docs.withColumn(old_length_col, length("text")))
    new_length = length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(length("text") != col(old_length_col), new_length).otherwise(
        col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(old_length_col)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add SentencePiece ``ids`` and ``n_tokens``. Null and empty texts have no tokens."""
    return encode_pieces(docs, PIECE_MODEL).withColumn(
        "n_tokens", size("ids").cast("long")
    )


def run_stages(
    spark: SparkSession, stages: Sequence[tuple[str, Stage]], data_dir: str
) -> DataFrame:
    """Run named stages on the documents, each reading the previous stage's Parquet output."""
    docs = read_table(spark, data_dir, "documents")
    with Steps(spark) as steps:
        for stage_number, (_, stage) in enumerate(stages, 1):
            materialize = steps.store if stage_number < len(stages) else steps.result
            docs = materialize(stage(spark, docs, data_dir))
    return docs
