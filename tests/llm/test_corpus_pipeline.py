"""Integration tests for the corpus pipeline, using synthetic bad records and edge cases."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from riskcard.llm import jobs
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    to_multiset,
    make_edge_case_documents,
    generate_text,
    write_tables,
)
from tests.test_recovery import simulate_executor_loss


def test_each_stage_removes_only_its_injected_case(spark, tmp_path):
    passage = generate_text(50, 70)
    benchmark_text = generate_text(51, 40)
    clean_docs = {doc_id: generate_text(doc_id, 300) for doc_id in range(4)}
    clean_docs |= {4: generate_text(4, 4000), 5: f"{generate_text(5, 200)}\n{passage}"}
    injected_docs = {
        10: "$$$ ".join(generate_text(10, 60).split()),
        11: clean_docs[1],
        12: clean_docs[4] + " postscript",
        13: f"{generate_text(13, 200)}\n{passage}",
        14: f"{generate_text(14, 100)} {benchmark_text}",
    }
    data_dir = write_tables(
        tmp_path, list((clean_docs | injected_docs).items()), [(1, benchmark_text)]
    )
    packed_pdf = corpus_pipeline.run(spark, data_dir, tmp_path / "out").toPandas()

    stage_outputs = [
        pd.read_parquet(tmp_path / "out" / name)
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(output.columns) == DOCUMENTS_SCHEMA.names for output in stage_outputs
    )
    remaining_ids = [set(output.doc_id) - clean_docs.keys() for output in stage_outputs]
    assert remaining_ids == [{11, 12, 13, 14}, {13, 14}, {13, 14}, {13}]
    assert (
        stage_outputs[-1].n_chars.tolist() == stage_outputs[-1].text.str.len().tolist()
    )

    tokenizer = Tokenizer.from_file(jobs.default_tokenizer_path())
    decoded_docs = {
        doc_id: tokenizer.decode(
            np.frombuffer(b"".join(group.token_ids), "<u4")[:-1].tolist()
        )
        for doc_id, group in packed_pdf.sort_values("start").groupby("doc_id")
    }
    assert decoded_docs == clean_docs | {13: generate_text(13, 200)}


@pytest.mark.parametrize(
    ("name", "n_dropped"),
    [
        ("quality_rules", 8),
        ("simhash_near_dedup", 5),
        ("substring_dedup", 1),
        ("benchmark_decontamination", 4),
        ("packing", 0),
    ],
)
def test_each_stage_handles_edge_cases_and_executor_loss(
    spark, odd_corpus, name, n_dropped
):
    extra_columns = [
        F.lit("mine").alias(column)
        for column in (*CONFLICTING_COLUMNS, "kept", "n_sentences", "start")
    ]
    docs_df = jobs.read_table(spark, odd_corpus, "documents").select(
        "*", *extra_columns
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, odd_corpus)
    rows = to_multiset(result_df)
    simulate_executor_loss(spark)
    assert to_multiset(result_df) == rows
    if name == "packing":
        assert sum(n for row, n in rows.items() if row[1] == 0) == len(
            make_edge_case_documents()
        )
    else:
        assert result_df.columns == DOCUMENTS_SCHEMA.names
        assert rows.total() == len(make_edge_case_documents()) - n_dropped


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    packed_df = corpus_pipeline.run(spark, empty_corpus)
    assert packed_df.collect() == [] and "sequence_id" in packed_df.columns
