"""End-to-end pipeline tests on a synthetic corpus with one injected case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallycast.llm.queries import default_tokenizer
from tallycast.sources.tables import table_path
from tallycast.storage.workspace import materialize
from tests.llm.corpora import (
    DOCS_SCHEMA,
    replace_random_words,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": f"{DOCS_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


def write_tables(frame, data_dir, *tables) -> str:
    for (name, schema), rows in zip(SCHEMAS.items(), tables):
        with_conflicting_columns(frame(rows, schema)).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def test_each_stage_removes_injected_case_and_preserves_clean_documents(
    spark, frame, tmp_path
):
    clean = {100 + n: generate_text(100 + n, 80) for n in range(60)}
    toxic = {
        200 + n: f"grumpfish {generate_text(200 + n, 40)} grumpfoot" for n in range(12)
    }
    benchmark_text = generate_text(300, 10)
    passage = clean[101].partition(" ")[2]
    injected = {
        300: replace_random_words(clean[100], 1, 1),
        301: f"{generate_text(301, 90)}!{passage}",
        302: f"{generate_text(302, 30)} {benchmark_text.replace(' ', ', ')}",
    }
    texts = [
        *make_edge_case_documents(),
        *clean.items(),
        *toxic.items(),
        *injected.items(),
    ]
    rows = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in texts
    ]
    labels = [(doc_id, None, int(doc_id in toxic)) for doc_id in (*clean, *toxic)]
    data_dir = write_tables(
        frame, tmp_path, rows, labels, [(1, benchmark_text), (None, None)]
    )

    docs = input_df = spark.read.parquet(table_path(data_dir, "documents"))
    expected_ids = {*clean, *toxic, *injected}
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, (toxic, [300], [], [302])
    ):
        docs = materialize(stage(spark, docs, data_dir), name)
        expected_ids = expected_ids - set(dropped_ids)
        output_rows = docs.collect()
        assert docs.dtypes == input_df.dtypes
        assert {row.doc_id for row in output_rows} & {*range(100, 400)} == expected_ids
        assert clean.items() <= {row[:2] for row in output_rows}
    by_id = {row.doc_id: row for row in output_rows}
    assert by_id[301].text == f"{generate_text(301, 90)}!" and by_id[
        301
    ].n_chars == len(by_id[301].text)
    assert (
        by_id[11].text is None and by_id[12].text == "" and by_id[21].others == "extra"
    )
    assert sum(row.doc_id is None for row in output_rows) == 2 and 3 not in by_id

    chunks = (
        corpus_pipeline.pack(spark, docs, data_dir)
        .filter("doc_id = 301")
        .orderBy("start")
    )
    *ids, eos_id = np.frombuffer(
        b"".join(chunk.ids for chunk in chunks.collect()), "<u4"
    ).tolist()
    assert (Tokenizer.from_file(default_tokenizer()).decode(ids), eos_id) == (
        by_id[301].text,
        0,
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_pipeline_handles_empty_input_and_null_text(spark, frame, tmp_path, rows):
    chunks = corpus_pipeline.run(spark, write_tables(frame, tmp_path, rows, [], []))
    assert [chunk[:3] for chunk in chunks.collect()] == [(1, 0, 1)] * len(rows)
