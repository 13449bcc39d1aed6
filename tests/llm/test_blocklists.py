"""Tests for blocklist learning, using held-out labels and synthetic texts and toxic terms."""

import pytest
from pyspark.sql import functions as F

from riskcard.llm import jobs
from riskcard.llm.blocklists import learn_blocklist
from riskcard.llm.quality import evaluate_rules, rule_bitmask
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_edge_case_documents,
    generate_text,
    write_tables,
)

LABELS_SCHEMA = "doc_id long, toxic int"
CLEAN_DOCS = [(doc_id, generate_text(doc_id, 200)) for doc_id in range(100, 200)]
TOXIC_DOCS = [
    (i, f"{generate_text(i, 90)} «Zorch»! {generate_text(i + 500, 90)} blëg, {i}")
    for i in range(200, 210)
]
TOXICITY_LABELS = [(doc_id, int(doc_id >= 200)) for doc_id in range(100, 210)]


def test_learned_blocklist_flags_held_out_toxic_docs_in_every_language(spark, medium):
    docs_df, labels_df = (
        jobs.read_table(spark, medium, name) for name in ("documents", "labels")
    )
    blocklist = learn_blocklist(docs_df, labels_df.where("doc_id % 4 > 0"))
    held_out_df = docs_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id")
    results_df = evaluate_rules(held_out_df, blocklist=blocklist)
    pdf = (
        results_df.where("quality = 1")
        .select("lang", "toxic", "failure_bits")
        .toPandas()
    )
    pdf["abusive"] = pdf.failure_bits & rule_bitmask(["abusive"]) > 0
    assert pdf.query("toxic == 0").abusive.mean() < 0.01
    assert pdf.query("toxic == 1").abusive.mean() > 0.9
    assert pdf.query("toxic == 1").groupby("lang").abusive.mean().min() > 0.5


def test_near_duplicate_toxic_docs_do_not_blocklist_benign_words(spark, documents):
    duplicates = [
        (doc_id, f"{TOXIC_DOCS[0][1]} {doc_id}") for doc_id in range(300, 400)
    ]
    labels_df = spark.createDataFrame(
        TOXICITY_LABELS + [(doc_id, 1) for doc_id, _ in duplicates], LABELS_SCHEMA
    )
    assert learn_blocklist(
        documents(CLEAN_DOCS + TOXIC_DOCS + duplicates), labels_df
    ) == ["blëg", "zorch"]


def test_edge_case_rows_and_extra_columns_do_not_affect_blocklist(spark, documents):
    extra_columns = [
        F.lit("mine").alias(name)
        for name in (*CONFLICTING_COLUMNS, "id", "word", "words")
    ]
    edge_case_labels = [
        (None, 1),
        (0, None),
        (-7, 1),
        (20, 1),
        (24, 1),
        (200, 0),
        (3, 0),
        (3, 0),
    ]
    docs_df = documents(CLEAN_DOCS + TOXIC_DOCS + make_edge_case_documents()).select(
        "*", *extra_columns
    )
    labels_df = spark.createDataFrame(
        TOXICITY_LABELS + edge_case_labels, LABELS_SCHEMA
    ).select("*", *extra_columns)
    assert learn_blocklist(docs_df, labels_df) == ["blëg", "zorch"]
    assert learn_blocklist(docs_df, labels_df, max_labelled=3) == []


@pytest.mark.parametrize("judged", [[], TOXICITY_LABELS[:100], TOXICITY_LABELS[100:]])
def test_blocklist_is_empty_without_both_label_classes(spark, documents, judged):
    assert (
        learn_blocklist(
            documents(CLEAN_DOCS + TOXIC_DOCS),
            spark.createDataFrame(judged, LABELS_SCHEMA),
        )
        == []
    )


def test_blocklist_matches_whole_words_ignoring_surrounding_punctuation(documents):
    texts = ["“Idiot”, ¡IDIOTS! (idiot)…", "idiotic éidiot idiot-proof", "' s ..."]
    results = evaluate_rules(documents(enumerate(texts))).orderBy("doc_id").collect()
    assert [row.n_listed_words for row in results] == [3, 0, 0]


def test_job_rejects_unlabelled_toxic_docs_when_labels_table_exists(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        [*CLEAN_DOCS, *TOXIC_DOCS, (1, f"Zorchs! {generate_text(1, 80)} Blëg.")],
    )

    def get_rejected_ids() -> set[int]:
        verdicts = jobs.quality_verdicts(spark, data_dir).collect()
        return {row.doc_id for row in verdicts if not row.kept}

    assert get_rejected_ids() == set()
    spark.createDataFrame(TOXICITY_LABELS, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    assert get_rejected_ids() == {1, *range(200, 210)}
