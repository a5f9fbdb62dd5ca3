"""Tests for the corpus pipeline, where each stage consumes the previous stage's output."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import assert_same_rows
from tests.llm.corpus import random_text, with_conflicting_columns
from tests.tables import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = random_text(100, 30)
PASSAGE = random_text(101, 60)


def write_inputs(spark, data_dir, texts):
    rows = [
        (doc_id, text, "xx", f"source {doc_id % 3}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows), "score", "row"
    )
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "item_id bigint, text string", [(1, ITEM)]).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, tmp_path):
    clean_docs = {doc_id: random_text(doc_id, 200) for doc_id in range(8)} | {
        8: random_text(8, 5_000),
        9: f"{random_text(9, 50)} {PASSAGE}",
    }
    dirty_docs = {
        20: None,
        21: "12345",
        22: clean_docs[0],
        23: clean_docs[8].upper() + " more",
        24: PASSAGE,
    }
    dirty_docs |= {
        25: f"{random_text(25, 50)}\n{PASSAGE}",
        26: f"{random_text(26, 100)} {ITEM}",
    }
    data_dir = write_inputs(spark, tmp_path, clean_docs | dirty_docs)

    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        clean_docs | dirty_docs
    )
    for (name, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [{20, 21}, {22, 23}, {24}, {26}]
    ):
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs_df, remaining_ids = (
            docs_df,
            spark.read.parquet(f"{data_dir}/{name}"),
            remaining_ids - removed_ids,
        )
        assert docs_df.dtypes == input_df.dtypes
        assert {row.doc_id for row in docs_df.collect()} == remaining_ids
    expected = clean_docs | {25: random_text(25, 50) + "\n"}
    assert {row.doc_id: (row.text, row.n_chars) for row in docs_df.collect()} == {
        doc_id: (text, len(text)) for doc_id, text in expected.items()
    }

    chunks = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir).collect()
    assert all(chunk.text in expected[chunk.doc_id] for chunk in chunks)
    num_words = sum(len(text.split()) for text in expected.values())
    assert abs(sum(len(chunk.text.split()) for chunk in chunks) - 1.5 * num_words) <= 2


def test_all_stages_handle_nulls_and_duplicate_rows(spark, tmp_path):
    data_dir = write_inputs(spark, tmp_path, {})
    text = random_text(0, 40)
    rows = [(1, text, None, None, None)] * 2 + [
        (None, random_text(1, 40), None, "a", 0),
        (2, None, None, "a", 0),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, [*rows, (3, "", None, "a", 0)]).coalesce(
        1
    )
    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, [[1, 1], [1, 2], [1, 1], [1, 1, 2, 3]]
    ):
        assert_same_rows(
            stage(spark, docs_df, data_dir).select("doc_id"),
            list(zip([None, *expected_ids])),
        )
    assert (
        sum(
            len(chunk.text.split())
            for chunk in mix_stage(spark, docs_df, data_dir).collect()
        )
        == 180
    )


def test_resumes_from_last_checkpoint_unless_input_changed(
    spark, tmp_path, monkeypatch
):
    data_dir = write_inputs(spark, tmp_path / "input", {1: "a", 2: "b", 3: "c"})
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs_df, sf_dir):
            calls.append(doc_id)
            return docs_df.where(
                F.raise_error("made to fail").isNull()
                if len(calls) == 2
                else F.col("doc_id") != doc_id
            )

        return f"without_{doc_id}", stage

    def run_pipeline():
        return corpus_pipeline.run_with_checkpoints(
            spark, data_dir, str(tmp_path / "stages")
        ).select("doc_id")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    with pytest.raises(PySparkException, match="made to fail"):
        run_pipeline()
    for _ in range(2):
        assert_same_rows(run_pipeline(), [(3,)])
    assert calls == [1, 2, 2]

    make_df(spark, DOCUMENTS_SCHEMA, [(4, "d", "xx", "a", 1)]).write.mode(
        "append"
    ).parquet(f"{data_dir}/documents.parquet")
    assert_same_rows(run_pipeline(), [(3,), (4,)])


def test_empty_input_produces_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_inputs(spark, tmp_path, {})).collect() == []
