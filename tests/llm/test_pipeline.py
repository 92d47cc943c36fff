"""End-to-end tests for the corpus pipeline. The password used here is fake."""

from pathlib import Path

import pytest
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from barrelhouse.llm.queries import PIECE_MODEL
from barrelhouse.llm.stages import run_stages
from tests.llm.corpus import text, zipf_texts
from tests.support import collect_tuples, write_parquet

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, ids string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    for name, ddl in SCHEMAS.items():
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        write_parquet(data_dir / f"{name}.parquet", records, schema)
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer_dir):
    clean_texts = list(
        dict.fromkeys(
            doc_text for doc_text in zipf_texts(1, 200) if len(doc_text.split()) > 50
        )
    )
    benchmark_text = clean_texts.pop()
    secret_prefix = clean_texts.pop()
    long_text = text(1, 30_000)
    retained_rows = {
        (doc_id, doc_text, "xx") for doc_id, doc_text in enumerate(clean_texts)
    }
    retained_rows |= {(None, text(2, 30), None), (900, long_text, None)}
    dropped_rows = [
        (500, " ".join(f"#{i}" for i in range(99)), "xx"),
        (501, None, "xx"),
        (502, "", None),
        (0, clean_texts[0], "xx"),
        (503, clean_texts[1], "xx"),
        (504, clean_texts[2] + " more", "xx"),
        (505, f"{clean_texts[3]}\n{benchmark_text}", "xx"),
    ]
    rows = [
        *retained_rows,
        *dropped_rows,
        (600, f"{secret_prefix} password: not.a.real.password", "xx"),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[(*row, None, len(row[1] or ""), "stale") for row in rows],
        labels=[(doc_id, 1, 0) for doc_id in range(len(clean_texts))]
        + [(500, 0, None), (None, 1, 0)],
        benchmark=[(1, benchmark_text), (None, None)],
    )

    result = corpus_pipeline.run(spark, data_dir)

    actual = collect_tuples(
        result.select("doc_id", "text", "lang", "n_chars", "ids", "n_tokens")
    )
    expected = retained_rows | {(600, f"{secret_prefix} password: [SECRET]", "xx")}
    assert len(actual) == len(expected) and {row[:3] for row in actual} == expected
    tokenizer = SentencePieceProcessor(model_file=str(tokenizer_dir / PIECE_MODEL))
    for _, content, _, n_chars, ids, n_tokens in actual:
        assert (n_chars, list(ids), n_tokens) == (
            len(content),
            tokenizer.encode(content),
            len(ids),
        )


def test_first_stage_trains_on_all_trusted_texts(spark, tmp_path):
    topics = [text(seed, 200) for seed in range(1, 10)]
    trusted_texts = zipf_texts(1, 200) + topics[:8]
    rows = [
        *enumerate(trusted_texts),
        *enumerate((f"{topic} more" for topic in topics), 500),
    ]
    data_dir = write_tables(
        tmp_path,
        documents=[(*row, "xx") for row in rows],
        labels=[(doc_id, 1, 0) for doc_id in range(len(trusted_texts))],
    )

    retained_df = run_stages(spark, corpus_pipeline.STAGES[:1], data_dir).filter(
        "doc_id >= 500"
    )

    assert sorted(collect_tuples(retained_df.select("doc_id"))) == [
        (doc_id,) for doc_id in range(500, 508)
    ]


@pytest.mark.usefixtures("tokenizer_dir")
def test_empty_tables(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(tmp_path))
    assert result.collect() == [] and result.columns[-2:] == ["ids", "n_tokens"]
