"""Test that each stage's output propagates to the packed sequences. The email address is fake."""

import pytest

import corpus_pipeline
from myolake.llm.corpus import DOCUMENT_SCHEMA
from myolake.llm.packing import assemble_sequences
from tests.llm.corpora import (
    create_documents_df,
    make_documents,
    generate_prose,
    with_conflicting_columns,
    write_documents,
)
from tests.support import collect_sorted_rows


def test_each_stage_removes_its_injected_defects(spark, tmp_path):
    original = generate_prose(0, 3000)
    passage = generate_prose(1, 60)
    clean = generate_prose(2, 100)
    texts = [original, original, f"{original} end", "12345", None, clean]
    texts += [
        f"First.{passage}!",
        f"Second:{passage}?",
        "Write to ann@example.com today",
    ]
    output_dir = str(tmp_path / "out")
    packed_df = corpus_pipeline.run(
        spark, write_documents(tmp_path, make_documents(texts)), output_dir
    )

    def read_stage_output(stage: str) -> dict:
        return dict(
            collect_sorted_rows(
                spark.read.parquet(f"{output_dir}/{stage}"), "doc_id", "text"
            )
        )

    assert set(read_stage_output("language_id")) == {0, 1, 2, 5, 6, 7, 8}
    expected = {n: texts[n] for n in (0, 5, 6, 7, 8)}
    assert read_stage_output("simhash_near_dedup") == expected
    expected |= {6: "First.!", 7: "Second:?"}
    assert read_stage_output("suffix_array_dedup") == expected
    assert read_stage_output("pii_redaction") == expected | {
        8: "Write to [EMAIL] today"
    }
    assert collect_sorted_rows(packed_df.filter("piece = 0"), "doc_id") == [
        (n,) for n in expected
    ]
    assert all(
        len(row.ids) == 4 * row.length
        for row in assemble_sequences(packed_df).collect()
    )


def test_intermediate_stages_preserve_document_schema(spark, corpus_dir, tmp_path):
    packed_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.schema == DOCUMENT_SCHEMA for df in stage_dfs)
    assert collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id"
    ) == collect_sorted_rows(stage_dfs[-1], "doc_id")


@pytest.mark.parametrize(("number", "rows"), list(enumerate([2, 2, 5, 5, 5])))
def test_each_stage_handles_nulls_duplicates_and_conflicting_columns(
    spark, number, rows
):
    input_rows = [
        *make_documents([None, ""]),
        *[{"doc_id": 3, "text": "Twice over."}] * 2,
        {},
    ]
    docs = with_conflicting_columns(create_documents_df(spark, input_rows))
    name, stage = corpus_pipeline.STAGES[number]
    result_df = stage(spark, docs, "unused")
    assert len(result_df.collect()) == rows
    assert result_df.dtypes == docs.dtypes or name == "best_fit_packing"
