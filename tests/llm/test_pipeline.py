"""Test the corpus pipeline on synthetic cases for each stage, edge-case rows and empty input."""

import pytest

import corpus_pipeline
from tallyloom.sources.store import TableStore
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import assert_rows


def write_folder(directory, **tables):
    for name, df in tables.items():
        df.write.parquet(str(directory / f"{name}.parquet"))
    return str(directory)


def test_each_stage_drops_expected_rows_and_rerun_skips_completed_stages(
    spark, odd, table, tmp_path, monkeypatch
):
    clean = {doc_id: prose(doc_id, 200) for doc_id in range(100, 160)}
    all_caps = {200: prose(200).upper().replace(" ", "!!! ")}
    # Deliberately corrupted in a way that preserves the text statistics.
    garbled = {
        doc_id: prose(doc_id).translate(str.maketrans("aeiou", "qwxzj"))
        for doc_id in range(300, 330)
    }
    duplicates = {400: clean[100], 401: clean[101] + " The end."}
    contaminated = {500: prose(500) + "\n" + prose(1000, 40)}
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in (
            clean | all_caps | garbled | duplicates | contaminated
        ).items()
    ]
    docs_df = odd.unionByName(table(DOCUMENTS_SCHEMA, rows), allowMissingColumns=True)
    labels_df = table(
        "doc_id long, quality int",
        [(doc_id, int(doc_id in clean)) for doc_id in clean | garbled],
    )
    benchmark_df = table("item_id long, text string", [(1, prose(1000, 40))])
    input_dir = write_folder(
        tmp_path, documents=docs_df, labels=labels_df, benchmark=benchmark_df
    )
    output_dir = str(tmp_path / "out")

    encoded_df = corpus_pipeline.run(spark, input_dir, output_dir)
    store = TableStore(spark, output_dir)
    retained_ids = [*clean, 5, 6, None, -9]
    expected = {
        "quality_rules": [*retained_ids, *contaminated, *duplicates, 6, 7, *garbled],
        "quality_classifier": [*retained_ids, *contaminated, *duplicates, 6, 7],
        "near_duplicates": [*retained_ids, *contaminated],
        "decontamination": retained_ids,
    }
    for stage, doc_ids in expected.items():
        assert store.read(stage).dtypes == docs_df.dtypes
        assert_rows(store.read(stage).select("doc_id"), zip(doc_ids))
    assert_rows(
        encoded_df.filter("size(ids) > 100").select("doc_id"), zip(retained_ids)
    )

    failing_stages = [
        (stage, lambda *_: pytest.fail("A finished stage ran again."))
        for stage, _ in corpus_pipeline.STAGES
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert_rows(corpus_pipeline.run(spark, input_dir, output_dir), encoded_df)


def test_handles_empty_input(spark, table, tmp_path):
    schemas = {
        "documents": DOCUMENTS_SCHEMA,
        "labels": "doc_id long, quality int",
        "benchmark": "item_id long, text string",
    }
    input_dir = write_folder(
        tmp_path, **{name: table(schema, []) for name, schema in schemas.items()}
    )
    assert corpus_pipeline.run(spark, input_dir).isEmpty()
