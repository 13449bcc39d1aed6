"""Five-stage pipeline that turns raw documents into packed training sequences.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT_DIR``. Each stage is written to Parquet
and read back as the next stage's input, so losing an executor recomputes at most part of one stage.
No stage truncates long texts, and an empty input table produces an empty output table.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.cluster import session_builder
from riskcard.llm import jobs, quality
from riskcard.llm.decontamination import decontaminate
from riskcard.llm.sentence_spans import remove_repeated_spans
from riskcard.llm.simhash import drop_near_duplicates
from riskcard.sources.folder import Folder

# Input and output columns of every stage except the last. Other columns are dropped.
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail the corpus quality policy, including null and empty texts.

    The toxicity rule applies only if a blocklist can be learned from the folder's ``labels``. Rows
    are evaluated independently and without truncation, so duplicates are all kept or all dropped.
    """
    blocklist, policy = jobs.quality_settings(Folder(spark, str(sf_dir)))
    rule_results = quality.evaluate_rules(docs.select(*COLUMNS), blocklist=blocklist)
    return quality.apply_policy(rule_results, policy).where("kept").select(*COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near-duplicate documents, keeping the smallest id per group (nulls last).

    Exact duplicates fall into the same group, and all texts with no words form a single group.
    """
    return drop_near_duplicates(docs.select(*COLUMNS), shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen sentence spans, and drop documents that lose all their sentences.

    Null and empty texts have no sentences and are kept. Rows with the same id and text get the
    same result.
    """
    deduped = remove_repeated_spans(docs.select(*COLUMNS))
    return _recompute_n_chars(
        deduped.where("removed_sentences = 0 OR removed_sentences < n_sentences")
    )


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark text from the remaining ones.

    Null and empty texts have no words and are kept. Duplicate rows are preserved.
    """
    benchmark = jobs.read_table(spark, sf_dir, "benchmark")
    return _recompute_n_chars(decontaminate(docs.select(*COLUMNS), benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 2,048-token sequences and return the pieces with their token ids.

    A null or empty text yields only its end token, duplicate rows are packed separately, and long
    texts are split into as many pieces as needed. Pieces of equal length are placed in row order.
    """
    return jobs.packed_pieces(docs)


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_text),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Stage outputs go to ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``.
    Output from earlier runs is never overwritten. An empty input produces empty tables.
    """
    output_folder = Folder.for_output(spark, out_dir, "corpus_pipeline")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output_folder.create_table(name, stage(spark, docs, sf_dir))
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text, keeping the existing value where the text is null."""
    n_chars = F.coalesce(F.length("text").cast("long"), "n_chars")
    return docs.withColumn("n_chars", n_chars).select(*COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder that holds documents and benchmark"
    )
    parser.add_argument("out_dir", help="the folder for the stages' tables")
    arguments = parser.parse_args()
    run(
        session_builder("corpus pipeline").getOrCreate(),
        arguments.data_dir,
        arguments.out_dir,
    )
