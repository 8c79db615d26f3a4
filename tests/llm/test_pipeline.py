"""Test the pipeline on a synthetic corpus with one targeted case per stage."""

import random
from pathlib import Path

import corpus_pipeline
from placemill.llm import unigram
from placemill.llm.tables import DOCUMENT_COLUMNS, SCHEMAS
from placemill.sources.scratch import materialize
from tests.llm.support import edited, generate_words


def write_tables(spark, output_dir, **tables: list[tuple]) -> str:
    for name in ("documents", "benchmark", "labels"):
        df = spark.createDataFrame(tables.get(name, []), SCHEMAS[name])
        df.coalesce(1).write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_every_stage_takes_effect_and_keeps_clean_documents(
    spark, tmp_path, vocabulary
):
    rng = random.Random(13)
    words = {doc_id: generate_words(rng, 200, 2_000) for doc_id in range(150)}
    toxic_ids = set(range(0, 150, 6))
    for doc_id in toxic_ids:
        words[doc_id] += ["dunce", "oaf", "dunce"]
    question = generate_words(rng, 15)
    unique_passage = generate_words(rng, 100)
    words |= {
        200: words[1],
        201: edited(rng, words[1], 2),
        202: words[2][:60] + unique_passage,
        203: words[2][100:160],
        204: generate_words(rng, 80) + question[2:12],
        205: generate_words(rng, 40_000),
    }
    texts = {doc_id: " ".join(doc_words) for doc_id, doc_words in words.items()}
    texts |= {300: None, 301: None, 302: "", 303: " "}
    rows = [
        (n, text, None, None, len(text) if text else None) for n, text in texts.items()
    ]
    tables_dir = write_tables(
        spark,
        tmp_path,
        benchmark=[(1, " ".join(question))],
        labels=[(doc_id, None, int(doc_id in toxic_ids)) for doc_id in range(150)],
    )
    rows += [rows[3], (None, "no id", "en", "a", 5)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"])
    remaining_ids = {*texts, None}
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [toxic_ids, {None, 200, 201}, {203}, {204}]
    ):
        conflicting_df = docs.selectExpr(
            "*", "1 score", "2 component_id", "3 passages", "4 contaminated"
        )
        docs, remaining_ids = (
            materialize(stage(spark, conflicting_df, tables_dir)),
            remaining_ids - dropped_ids,
        )
        assert docs.dtypes == conflicting_df.select(*DOCUMENT_COLUMNS).dtypes
        assert {row.doc_id for row in docs.collect()} == remaining_ids
    assert docs.filter("n_chars != length(text)").isEmpty()
    encoded = corpus_pipeline.STAGES[-1][1](
        spark, docs.selectExpr("*", "1 n_tokens"), tables_dir
    )
    expected = {doc_id: texts[doc_id] or "" for doc_id in remaining_ids} | {
        202: " ".join(unique_passage)
    }
    assert sorted(unigram.decode(encoded, vocabulary).collect()) == sorted(
        expected.items()
    )


def test_empty_inputs_produce_empty_output(spark, tmp_path):
    result = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert "token_ids" in result.columns and result.isEmpty()


def test_intermediate_table_is_deleted_after_next_stage_is_written(
    spark, tmp_path, monkeypatch
):
    input_files, exists_by_stage = [], []

    def passthrough_stage(spark, docs, tables_dir):
        input_files.append(Path(docs.inputFiles()[0].removeprefix("file://")))
        exists_by_stage.append([file.exists() for file in input_files])
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("copy", passthrough_stage)] * 4)
    row = (1, "one text", "en", "a", 8)
    tables_dir = write_tables(spark, tmp_path, documents=[row])
    assert corpus_pipeline.run(spark, tables_dir).collect() == [row]
    assert exists_by_stage[-1] == [True, False, False, True]
