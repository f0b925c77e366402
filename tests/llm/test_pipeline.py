"""End-to-end pipeline tests and empty-corpus checks for every report. The injected texts are synthetic."""

import inspect
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleettrail.llm import queries
from fleettrail.llm.tokens import DEFAULT_VOCABULARY
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    make_prose,
    table,
    write_corpus,
)

REPORTS = [
    function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
]


def test_each_stage_removes_its_target_content(spark, tmp_path):
    clean_text = make_prose(400, 1)
    pii_text = f"{make_prose(60, 2)} Write to jo@mail.example today."
    texts = [
        clean_text,
        pii_text,
        make_prose(20, 3),
        f"{clean_text} Again.",
        clean_text,
        f"{make_prose(40, 4)} {make_prose(40, 5)}",
        None,
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=make_document_rows(texts),
        benchmark=[(1, make_prose(40, 5))],
    )

    ids_by_doc = {}
    for piece in (
        corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "piece").collect()
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert decoded == {0: clean_text, 1: pii_text.replace("jo@mail.example", "[EMAIL]")}


@pytest.mark.parametrize(
    ("stage", "rows_left"), list(zip(corpus_pipeline.STAGES, [3, 9, 11, 11, 11]))
)
def test_stages_handle_edge_case_rows_and_column_name_collisions(
    spark, tmp_path, stage, rows_left
):
    rows = [
        *make_document_rows(EDGE_CASE_TEXTS),
        (None, make_prose(60, 1)),
        (20, make_prose(60, 2)),
        (20, make_prose(60, 2)),
    ]
    colliding_columns = [
        "kept",
        "n_words",
        "component_id",
        "group",
        "spans",
        "contaminated",
        "length",
        "ids",
        "a.b",
    ]
    docs_df = table(spark, "documents", rows).withColumns(
        dict.fromkeys(colliding_columns, F.lit("own"))
    )
    result_df = stage[1](spark, docs_df, write_corpus(tmp_path))
    assert len(result_df.collect()) == rows_left
    assert result_df.dtypes == docs_df.dtypes or stage == corpus_pipeline.STAGES[-1]


@pytest.mark.parametrize("report", [*REPORTS, corpus_pipeline.run])
def test_empty_corpus_returns_no_rows(spark, tmp_path, report):
    assert report(spark, write_corpus(tmp_path)).collect() == []
