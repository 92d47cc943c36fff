"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize."""

from pyspark.sql import DataFrame, SparkSession

from barrelhouse.llm import stages

STAGES = [
    ("quality_classifier", stages.keep_fluent),
    ("near_duplicates", stages.keep_one_of_each),
    ("decontamination", stages.keep_uncontaminated),
    ("secret_scan", stages.hide_secrets),
    ("sentencepiece", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in ``sf_dir`` that pass every stage, with their token ids."""
    return stages.run_stages(spark, STAGES, sf_dir)
