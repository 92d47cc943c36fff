"""Helpers for building small synthetic test corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

type Rows = list[tuple[int | None, str | None]]

_SYLLABLES = [
    "ka",
    "lo",
    "mi",
    "ren",
    "tu",
    "sha",
    "vel",
    "or",
    "pé",
    "zun",
    "di",
    "fra",
]


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words whose n-grams are unlikely to repeat."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def zipf_texts(seed: int, count: int) -> list[str]:
    """Generate texts from a shared vocabulary with Zipf-distributed word frequencies."""
    rng = random.Random(seed)
    vocab = random_words(0, 400)
    weights = [1 / rank for rank in range(1, 401)]
    return [
        " ".join(rng.choices(vocab, weights, k=rng.randint(1, 80)))
        for _ in range(count)
    ]


def apply_random_edits(words: list[str], seed: int, num_edits: int) -> list[str]:
    """Return a copy of ``words`` with random substitutions, insertions and deletions."""
    rng, words = random.Random(seed), list(words)
    for i in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"edit{seed}x{i}"][: rng.randint(0, 3)]
    return words


def with_ids(texts: list[str | None]) -> Rows:
    return list(enumerate(texts))


def edge_case_rows() -> Rows:
    """Return null, empty, blank, Unicode and long texts, null ids, and duplicate ids and rows."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f "),
        (9003, "one"),
        (9004, "Ünḯcode 😀 漢字 no break\x00nul ▁mark İß"),
        (9005, text(9005, 30_000)),
        (9006, "x" * 20_000),
        (None, text(9007, 60)),
        (None, text(9008, 60)),
        (None, None),
        (9009, text(9009, 60)),
        (9009, text(9009, 60)),
        (9010, text(9010, 60)),
        (9010, text(9011, 60)),
        (-(2**63), "least id"),
        (2**63 - 1, "greatest id"),
    ]


def documents(spark: SparkSession, rows: Rows, *conflicting_columns: str) -> DataFrame:
    """Build a three-partition DataFrame with each of ``conflicting_columns`` set to "stale"."""
    docs_df = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs_df.withColumns({name: lit("stale") for name in conflicting_columns})


def read_sample_rows(folder: Path, table: str = "documents") -> list[dict]:
    return pq.read_table(folder / f"{table}.parquet").to_pylist()
