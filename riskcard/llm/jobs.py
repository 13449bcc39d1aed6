"""Predefined jobs that each run one operator with production settings on a directory of tables.

Input tables: ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``pages`` (page_id, url), ``conversations`` (conv_id, turn, role, text) and, optionally, ``labels``
(doc_id, toxic).
"""

import os
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskcard.errors import MissingInputError
from riskcard.llm import quality
from riskcard.llm.blocklists import learn_blocklist
from riskcard.llm.chat import audit_examples, format_conversations
from riskcard.llm.collocations import mine_collocations, top_collocations
from riskcard.llm.decontamination import find_benchmark_overlap
from riskcard.llm.language_models import score_texts, train_models, unigram_spec
from riskcard.llm.license_templates import KEY_PHRASES
from riskcard.llm.licenses import scan_licenses
from riskcard.llm.minhash import SimilarityConfig, find_similar_groups
from riskcard.llm.packing import pack_documents, explode_pieces
from riskcard.llm.ppm import bits_per_byte, ppm_spec
from riskcard.llm.quality_measures import INSULTS
from riskcard.llm.resampling import draw, importance_weights
from riskcard.llm.sentence_spans import remove_repeated_spans
from riskcard.llm.sharding import interleave_shards, write_shards
from riskcard.llm.simhash import find_near_duplicate_groups
from riskcard.llm.texts import utf8_bytes
from riskcard.llm.urls import ALLOW, BLOCK, UrlRule, filter_urls
from riskcard.sources.folder import Folder

N_SHARDS = 8
N_FOLDS, HELD_OUT_FOLD = 7, 2
TOP_PHRASES_PER_LANGUAGE = 2000
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=3, min_percent=85)
TOKENIZER_FILENAME = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return Folder(spark, str(data_dir)).read_table(f"{name}.parquet")


def default_tokenizer_path() -> str:
    """Return the path of the production tokenizer file under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILENAME}"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILENAME)


def quality_settings(corpus: Folder) -> tuple[list[str], quality.QualityPolicy]:
    """Return the blocklist learned from the corpus's ``labels`` and the policy that enforces it.

    If no words are learned, fall back to common English insults and a policy that treats them as a
    soft signal only.
    """
    if corpus.has("labels.parquet"):
        docs = corpus.read_table("documents.parquet")
        labels = corpus.read_table("labels.parquet")
        if blocklist := learn_blocklist(docs, labels, suspects=INSULTS):
            return blocklist, quality.STANDARD_POLICY
    return list(INSULTS), quality.UNLABELLED_POLICY


def sharded_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_shards: int = N_SHARDS,
) -> DataFrame:
    """Write ``shards`` that preserve the corpus's source mix and count rows by shard and source."""
    sharded = interleave_shards(read_table(spark, data_dir, "documents"), n_shards)
    written = write_shards(sharded, Folder.for_output(spark, out_dir, "sharded_corpus"))
    return written.groupBy("shard", "source").count()


def chat_examples(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each conversation as a training example with its loss mask, then audit the output."""
    examples = format_conversations(read_table(spark, data_dir, "conversations"))
    output_folder = Folder.for_output(spark, out_dir, "chat_examples")
    return audit_examples(output_folder.create_table("examples", examples))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with a size and checksum for verifying the output.

    Shards are balanced by row count (``rows``). Adding a shard redistributes rows across all
    shards, so ``grown_shard`` is always null.
    """
    text_bytes = utf8_bytes("text")
    entries = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return interleave_shards(entries, N_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans from each document and report how much text was removed."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    removed_bytes = F.reduce(
        "removed_spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span.end - span.start,
    )
    return remove_repeated_spans(docs).select(
        "doc_id",
        "text",
        "n_sentences",
        "removed_sentences",
        removed_bytes.alias("removed_bytes"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of its key phrase matches.

    ``score`` is the fraction of the document's words covered by a notice or key phrase.
    """
    phrase_names = [template.name for template in KEY_PHRASES]
    phrase_matches = F.filter(
        "matches", lambda match: match.template.isin(phrase_names)
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches.start).alias("first_word"),
        F.array_max(phrase_matches.start).alias("last_word"),
        _join_sorted_distinct(phrase_matches.label).alias("base_labels"),
        _join_sorted_distinct(F.col("labels")).alias("labels"),
        F.col("coverage").alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a model learned from them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return filter_urls(pages, URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a PPM model and a unigram baseline.

    Both models are trained on six of seven folds. Documents with a null id have no fold and are
    included in the training set.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % N_FOLDS
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out"), "text"
    )
    unigram, ppm = train_models(
        docs.where(~F.col("held_out")), [unigram_spec(), ppm_spec()]
    )
    return score_texts(docs, {"words": unigram, "ppm": ppm}).select(
        "doc_id",
        "held_out",
        F.col("words.n_events").alias("n_tokens"),
        F.col("words.n_seen").alias("n_known"),
        F.lit(unigram.n_events).cast("long").alias("train_tokens"),
        F.col("words.log10").alias("base_score"),
        F.col("ppm.log10").alias("score"),
        bits_per_byte(F.col("ppm")).alias("bits_per_byte"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id of its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save the quality ledger and use it to evaluate each document under two policies.

    Also writes the rules, the blocklist, both policies and an ``ablations`` report with the impact
    of each rule under each policy. Metrics are computed once, so the texts are not read again.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    blocklist, policy = quality_settings(Folder(spark, str(data_dir)))
    output_folder = Folder.for_output(spark, out_dir, "quality_verdicts")
    evaluated = quality.evaluate_rules(docs, blocklist=blocklist)
    rule_set = quality.save_ledger(evaluated, output_folder, blocklist=blocklist)

    ledger, rules = quality.load_ledger(output_folder)
    minimal_ablations, full_ablations = (
        quality.ablate_rules(ledger, p, rules).withColumn(
            "policy_version", F.lit(p.version)
        )
        for p in (quality.MINIMAL_POLICY, policy)
    )
    output_folder.write_json(
        "policies.json", [asdict(quality.MINIMAL_POLICY), asdict(policy)]
    )
    output_folder.write_report(
        "ablations", minimal_ablations.union(full_ablations), "policy_version", "bit"
    )
    return quality.apply_policy(ledger, policy, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality.MINIMAL_POLICY.keeps(F.col("failure_bits"), rules)).alias(
            "base_failed"
        ),
        "kept",
        "failure_bits",
        "policy_version",
        F.lit(rule_set).alias("rule_set"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document overlaps with the benchmark, and with which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return find_benchmark_overlap(
        docs, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            _join_sorted_distinct(F.col("item_ids").cast("array<string>")), 256
        ).alias("items_sha256"),
        "contaminated",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece in the packed sequences."""
    docs = read_table(spark, data_dir, "documents")
    return packed_pieces(docs, tokenizer_file).drop("token_ids")


def packed_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and their checksum."""
    return explode_pieces(
        pack_documents(docs, tokenizer_file or default_tokenizer_path())
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
        "token_ids",
    )


def leading_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations per language, with the counts used to score them.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of the left and right parts of its
    weakest split, and ``n`` is the total word count.
    """
    scored = mine_collocations(read_table(spark, data_dir, "documents"))
    count_aliases = {"n_phrase": "a", "n_left": "l", "n_right": "r", "n_total": "n"}
    top_phrases = top_collocations(scored, TOP_PHRASES_PER_LANGUAGE).withColumnsRenamed(
        count_aliases
    )
    return top_phrases.select(
        "lang", "rank", "phrase", *count_aliases.values(), "score"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near duplicates by shingle similarity and flag the document to keep in each group."""
    groups = find_similar_groups(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def importance_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight each document by its similarity to the benchmark and rank those in the 25% sample."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    weighted = importance_weights(docs, read_table(spark, data_dir, "benchmark"))
    return draw(weighted.drop("text")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )


def _join_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
