"""Per-stage and end-to-end tests for the corpus pipeline."""

import re

import numpy as np

import corpus_pipeline
from tests.llm.samples import create_df, edge_case_documents, read_table_rows
from tillhouse.sources.inputs import read_input
from tillhouse.sources.scratch import materialize

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"


def run_stages(spark, docs, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        yield docs.collect()


def test_each_stage_processes_previous_stage_output(spark, medium_data, encode):
    docs = read_input(spark, medium_data, "documents")
    *outputs, pieces = run_stages(spark, docs, medium_data)
    assert all(list(rows[0].asDict()) == docs.columns for rows in outputs)
    filtered, deduped, redacted, mixed = (
        {row.doc_id: row.text for row in rows} for rows in outputs
    )
    assert [len(rows) for rows in outputs] == list(
        map(len, (filtered, deduped, redacted, mixed))
    )

    labels = read_table_rows(medium_data, "labels", "doc_id", "quality")
    assert sum(
        (doc_id in filtered) == bool(label) for doc_id, label in labels
    ) > 0.9 * len(labels)
    assert deduped.items() < filtered.items() and len(set(deduped.values())) == len(
        deduped
    )
    secret_re = re.compile("[0-9a-f]{24}")
    changed_ids = {doc_id for doc_id in deduped if redacted[doc_id] != deduped[doc_id]}
    assert (
        changed_ids
        == {doc_id for doc_id, text in deduped.items() if secret_re.search(text)}
        != set()
    )
    assert not any(
        secret_re.search(row.text) or row.n_chars != len(row.text) for row in outputs[2]
    )
    assert mixed.items() < redacted.items()

    tokens_by_doc = {doc_id: [] for doc_id in mixed}
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*encode(text), 0] for doc_id, text in mixed.items()
    }


def test_each_stage_handles_edge_case_rows(spark, tmp_path):
    create_df(spark, [(None, None)], LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = [(doc_id, text, None, None, None) for doc_id, text in edge_case_documents()]
    docs = create_df(
        spark,
        rows,
        DOCUMENTS_SCHEMA,
        clashing=["kept", "_key", "spans", "epoch", "start"],
    )
    filtered, deduped, redacted, mixed, pieces = (
        stage(spark, docs, str(tmp_path)).collect()
        for _, stage in corpus_pipeline.STAGES
    )
    assert (len(filtered), len(deduped), len(redacted)) == (6, len(rows) - 4, len(rows))
    assert len(set(mixed)) == len(mixed) and set(mixed) <= set(rows)
    assert sum(piece.start == 0 for piece in pieces) == len(rows)


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "labels": LABELS_SCHEMA,
    }.items():
        create_df(spark, [], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
