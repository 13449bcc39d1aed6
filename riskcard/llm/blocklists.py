"""Learn the blocklist for the toxicity quality rule from labelled documents in any language."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskcard.cluster import broadcast_if_small, checkpoint, collect_bounded
from riskcard.llm.frames import column
from riskcard.llm.quality_measures import with_normalized_words

MAX_LABELLED_DOCS = 20_000


def learn_blocklist(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED_DOCS,
    min_contexts: int = 4,
    min_lift: float = 15.0,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    suspects: Sequence[str] = (),
) -> list[str]:
    """Return the sorted words that are at least ``min_lift`` times as frequent in toxic documents.

    Fitting samples at most ``max_labelled`` labelled ids, taking the smallest hashes, so the corpus
    is scanned once and not shuffled. In toxic documents, a word counts once per distinct preceding
    word (its context) and needs at least ``min_contexts`` contexts. This keeps duplicates of a
    toxic document from adding its harmless words to the list. In non-toxic documents every
    occurrence counts, with add-one smoothing. Words in ``suspects``, such as known insults, need
    only one context.

    An id is toxic if any of its labels is 1. Null ids, labels and texts are ignored. The list is
    empty unless both toxic and non-toxic documents are present.
    """
    sampled_labels = (
        labels.select(
            column(id_col).alias("id"), column(label_col).cast("boolean").alias("toxic")
        )
        .dropna()
        .groupBy("id")
        .agg(F.bool_or("toxic").alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(max_labelled)
    )
    texts = docs.select(column(id_col).alias("id"), column(text_col).alias("text"))
    counts = checkpoint(
        _count_words(texts.join(broadcast_if_small(sampled_labels), "id"))
    )
    total_toxic, total_other = counts.agg(F.sum("n_toxic"), F.sum("n_other")).first()
    if not total_toxic or not total_other:
        return []
    lift = (F.col("n_toxic") / total_toxic) / ((F.col("n_other") + 1) / total_other)
    min_count = F.when(F.col("word").cast("string").isin(list(suspects)), 1).otherwise(
        min_contexts
    )
    blocklisted = counts.where((F.col("n_toxic") >= min_count) & (lift >= min_lift))
    words = blocklisted.select(F.try_validate_utf8(F.col("word").cast("string")))
    return sorted(word for (word,) in collect_bounded(words, "abusive words") if word)


def _count_words(labelled_docs: DataFrame) -> DataFrame:
    """Count each word's distinct contexts in toxic texts and its occurrences in non-toxic texts."""
    previous_words = F.array_prepend("words", F.lit(b"")).alias("before")
    bigrams = F.inline(F.arrays_zip(F.col("words").alias("word"), previous_words))
    context = F.when(F.col("toxic"), F.xxhash64("before")).alias("context")
    return (
        with_normalized_words(labelled_docs)
        .select("toxic", bigrams)
        .where(F.length("word") > 0)
        .groupBy("word", context)
        .agg(F.count_if(~F.col("toxic")).alias("n_other"))
        .groupBy("word")
        .agg(F.count("context").alias("n_toxic"), F.sum("n_other").alias("n_other"))
    )
