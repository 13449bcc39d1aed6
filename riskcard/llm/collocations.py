"""Collocation mining: find phrases whose parts rarely occur apart.

Only maximum-length windows (n-grams) are counted. Each word starts a window made of itself and its
lead columns, padded at the end of its text segment. A shorter phrase's count is the sum over the
windows it is a prefix of, so one ``ROLLUP`` counts all phrases, words and per-language totals.

Most windows occur only once, so infrequent suffixes are replaced with padding before the rollup.
This does not change the count of any frequent phrase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint, get_shuffle_partitions
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import column, salted_left_join
from riskcard.llm.texts import utf8_bytes
from riskcard.llm.word_windows import count_windows

UNKNOWN_LANGUAGE = "und"
# The maximum score, given to a phrase whose parts never occur apart.
SCORE_SCALE = 1_000_000

_EXACT_DECIMAL_TYPE = "decimal(30, 0)"


def mine_collocations(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    nested_percent: int = 80,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Score every ``phrase`` of two or more words that ``count_phrases`` finds in each ``lang``.

    A phrase with ``n_phrase`` occurrences is split into two parts with counts ``n_left`` and
    ``n_right``. Its ``score`` is the minimum Dice coefficient over all splits, in integer
    millionths, with ties going to the earliest split. ``n_total`` is the language's word count. A
    phrase is dropped if a frequent superphrase has at least ``nested_percent`` of its occurrences.
    """
    counts = checkpoint(count_phrases(docs, max_words, min_count, text_col, lang_col))
    candidates = counts.where(F.col("n_words") >= 2).withColumnRenamed("n", "n_phrase")
    totals = counts.where(F.col("n_words") == 0).select(
        "lang", F.col("n").alias("n_total")
    )

    n_phrase, n_superphrase = (
        F.col(name).cast(_EXACT_DECIMAL_TYPE) for name in ("n_phrase", "n_around")
    )
    non_nested = candidates.join(
        _max_superphrase_counts(candidates, max_words), ["lang", "phrase"], "left"
    )
    non_nested = non_nested.where(
        n_superphrase.isNull() | (100 * n_superphrase < nested_percent * n_phrase)
    )
    return salted_left_join(
        checkpoint(_find_weakest_splits(non_nested, counts)),
        totals,
        "lang",
        F.col("phrase"),
    )


def top_collocations(scored: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` phrases per language, with a ``rank`` by score, count, then byte order.

    Phrases are first ranked within salted buckets, so the final task for a language receives only
    the top rows of each bucket.
    """
    order = F.desc("score"), F.desc("n_phrase"), "phrase"
    salt = F.pmod(
        F.xxhash64("phrase"), F.lit(get_shuffle_partitions(scored.sparkSession))
    )
    for partition_cols in ["lang", salt], ["lang"]:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        scored = scored.withColumn("rank", rank).where(F.col("rank") <= top)
    return scored.withColumn("rank", F.col("rank").cast("long"))


def count_phrases(
    docs: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """Return ``n_words`` and count ``n`` for each ``lang`` and ``phrase`` with ``n >= min_count``.

    Texts are split into segments at ``.,;:!?`` and line breaks, then into words at spaces and tabs,
    and ASCII letters are lowercased. Phrases never cross a segment boundary, and overlapping
    occurrences all count. The empty phrase holds the total word count. A null language becomes
    ``und``, null or empty texts have no words, and duplicate rows are each counted. Other columns
    are ignored.
    """
    if max_words < 2 or min_count < 1:
        raise InvalidInputError(
            "A phrase must be allowed two words, and occur at least once"
        )
    lang = F.coalesce(column(lang_col).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), utf8_bytes(text_col).alias("text"))
    windows = count_windows(texts, max_words, min_count)
    word_cols = windows.drop("lang", "n").columns
    # This predicate uses only grouping columns, so Spark pushes it below the aggregation.
    is_unpadded = ~F.coalesce(*reversed(word_cols)).eqNullSafe("") & F.isnotnull("lang")
    return (
        windows.rollup("lang", *word_cols)
        .agg(F.sum("n").alias("n"))
        .where(is_unpadded & (F.col("n") >= min_count))
        .select(
            "lang",
            F.concat_ws(" ", *word_cols).alias("phrase"),
            F.size(F.array_compact(F.array(*word_cols))).alias("n_words"),
            "n",
        )
    )


def _max_superphrase_counts(candidates: DataFrame, max_words: int) -> DataFrame:
    """For each subphrase, return the highest count among the longer candidates that contain it."""
    words = F.split("phrase", " ")
    n_words = F.col("n_words")
    subphrases = [
        F.when(
            (n_words > size) & (n_words >= start + size),
            F.array_join(F.slice(words, start + 1, size), " "),
        )
        for size in range(2, max_words)
        for start in range(max_words - size + 1)
    ]
    phrases = F.explode(F.array_compact(F.array(*subphrases).cast("array<string>")))
    return (
        candidates.select("lang", phrases.alias("phrase"), "n_phrase")
        .groupBy("lang", "phrase")
        .agg(F.max("n_phrase").alias("n_around"))
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each candidate.

    Both parts of a split are at least as frequent as the phrase, so they are always in ``counts``.
    """
    split_pos = F.col("cut")
    n_words = F.col("n_words")
    part_text = F.call_function(
        "substring_index", F.col("phrase"), F.lit(" "), F.col("reach")
    )
    parts = checkpoint(
        candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), n_words - 1)))
        .withColumn("reach", F.explode(F.array(split_pos, split_pos - n_words)))
        .withColumn("part", F.struct("lang", part_text.alias("phrase")))
    )
    count_lookup = counts.select(F.struct("lang", "phrase").alias("part"), "n")
    part_counts = F.map_from_entries(F.collect_list(F.struct("reach", "n")))

    def score_split(pos: Column) -> Column:
        left = F.element_at("sides", pos)
        right = F.element_at("sides", pos - n_words)
        numerator = 2 * SCORE_SCALE * F.col("n_phrase").cast(_EXACT_DECIMAL_TYPE)
        score = F.call_function(
            "div", numerator, left.cast(_EXACT_DECIMAL_TYPE) + right
        )
        return F.struct(
            score.alias("score"), pos, left.alias("n_left"), right.alias("n_right")
        )

    return (
        salted_left_join(parts, count_lookup, "part", spread_by=F.col("phrase"))
        .groupBy("lang", "phrase", "n_words", "n_phrase")
        .agg(part_counts.alias("sides"))
        .withColumn(
            "cut",
            F.array_min(F.transform(F.sequence(F.lit(1), n_words - 1), score_split)),
        )
        .select(
            "lang",
            "phrase",
            "n_words",
            "n_phrase",
            "cut.n_left",
            "cut.n_right",
            "cut.score",
        )
    )
