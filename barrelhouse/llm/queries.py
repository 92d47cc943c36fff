"""Predefined reports that apply each corpus operator to a directory of Parquet tables.

See ``tables`` for the directory layout. Long outputs such as texts and token ids are reported as
digests, so that two runs are easy to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    replace,
    sha2,
    size,
    to_json,
    transform,
    trim,
)

from barrelhouse.llm.decontamination import find_contamination
from barrelhouse.llm.documents import text_bytes, text_or_empty
from barrelhouse.llm.jaccard import near_duplicate_classes
from barrelhouse.llm.licenses import scan_licenses
from barrelhouse.llm.pieces import decode_pieces, encode_pieces
from barrelhouse.llm.quality import classify_quality
from barrelhouse.llm.search import quantize, top_k
from barrelhouse.llm.secrets import scan_secrets
from barrelhouse.llm.sharding import assign_shards
from barrelhouse.llm.substrings import remove_repeated_passages
from barrelhouse.llm.tables import read_table, read_trusted_ids
from barrelhouse.llm.token_counts import count_tokens

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or edited, and their location."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items)


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each license text or notice found in a document, with its coverage and span."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's perplexity under a model of trusted text, and whether it is kept."""
    docs = read_table(spark, data_dir, "documents")
    scored = classify_quality(docs, read_trusted_ids(spark, data_dir))
    return scored.select(
        "doc_id", "lang", "n_words", "n_echoes", "perplexity", "score", "limit", "keep"
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count and digests of its ids and decoded text."""
    encoded = encode_pieces(read_table(spark, data_dir, "documents"), PIECE_MODEL)
    ids_csv = replace(replace(to_json("ids"), lit("[")), lit("]"))
    return decode_pieces(encoded, PIECE_MODEL).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest of the pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    pattern_kinds = ("assign", "access", "hex")
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(format_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster (5-word shingles, Jaccard >= 0.75)."""
    return near_duplicate_classes(
        read_table(spark, data_dir, "documents"), percent=75, width=5
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds a 2048-token context."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), WORD_TOKENIZER
    ).select(
        "doc_id",
        text_bytes().alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight size-balanced shards and report each slot and text checksum."""
    docs = read_table(spark, data_dir, "documents")
    checksummed = docs.withColumn("text_crc32", crc32(text_or_empty().cast("binary")))
    return assign_shards(checksummed, shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows; report word counts and a digest of each remaining text."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    retained_text = trim(regexp_replace(text_or_empty(), r"[ \t-\r]{2,}|[\t-\r]", " "))
    return cleaned.select(
        "doc_id", "n_words", "n_removed", sha2(retained_text, 256).alias("kept_sha256")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbors of every twentieth embedding by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), 64).alias("vector")
    )
    return top_k(
        vectors, vectors.filter("vec_id % 20 = 0").toDF("query_id", "vector"), k=20
    )
