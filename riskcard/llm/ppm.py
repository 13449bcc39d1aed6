"""Prediction by partial matching (PPM): a pretrained byte-level model with escapes and exclusion.

A symbol is coded in the longest context in which it occurred during training. Each longer context
that exists first codes an escape, whose count is the number of distinct symbols seen there
(method C). Those symbols are then excluded, and the next shorter context is renormalised without
them. After an escape from the empty context, all remaining symbols are equally likely.

A context's symbols are always a subset of those of the next shorter context, so the exclusions
depend only on the escaping context. The trie therefore stores each escape with its renormalisation
factor applied, and a symbol's code length is a sum along a single path.
"""

import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskcard.cluster import checkpoint
from riskcard.errors import InvalidInputError
from riskcard.llm.frames import lookup_trie_path
from riskcard.llm.language_models import LanguageModel, ModelSpec, train_models
from riskcard.llm.texts import Texts

# A key packs a context followed by a symbol, at 9 bits per symbol. Bytes map to symbols 1 to 256.
# EDGE pads the start of a text and marks its end. ESCAPE never appears in a context.
SYMBOL_BITS = 9
ESCAPE, EDGE = 0, 257
N_SYMBOLS = 257
MAX_ORDER = 63 // SYMBOL_BITS - 1


def ppm_spec(order: int = 4) -> ModelSpec:
    """Return the spec of a model that predicts each UTF-8 byte from up to ``order`` preceding bytes.

    With no training rows, all symbols are equally likely.
    """
    if not 0 <= order <= MAX_ORDER:
        raise InvalidInputError(f"The order must be from 0 to {MAX_ORDER}")

    def build_from_counts(grams: DataFrame) -> LanguageModel:
        return build_ppm_model(checkpoint(build_trie(grams, order)), order)

    return ModelSpec(partial(_extract_byte_events, order), build_from_counts)


def train_ppm(docs: DataFrame, order: int = 4, text_col: str = "text") -> LanguageModel:
    """Train a single PPM model by calling ``train_models`` with ``ppm_spec``."""
    (model,) = train_models(docs, [ppm_spec(order)], text_col)
    return model


def build_ppm_model(trie: DataFrame, order: int) -> LanguageModel:
    """Build a model from the output of ``build_trie``, which may have been reloaded from a table."""
    full_order_grams = trie.where(
        F.isnotnull("n") & (F.col("key") >= 1 << SYMBOL_BITS * order)
    )
    return LanguageModel(
        events=partial(_extract_byte_events, order),
        n_events=full_order_grams.agg(F.sum("n")).first()[0] or 0,
        seen=full_order_grams.withColumnRenamed("key", "code"),
        price_unseen=partial(_score_with_backoff, trie, order),
    )


def build_trie(grams: DataFrame, order: int) -> DataFrame:
    """Build a trie from n-gram counts, with ``key``, ``log10`` and ``n`` (null for escapes).

    A context has at most 257 symbols and 257 child contexts, so there are no hot keys.
    """
    suffixes = F.array(*[_suffix(F.col("code"), length) for length in range(order + 1)])
    context_window = Window.partitionBy("escape")
    edges = checkpoint(
        grams.select(F.posexplode(suffixes).alias("length", "key"), "n")
        .groupBy("length", "key")
        .agg(F.sum("n").alias("n"))
        .withColumn("escape", _escape_key(F.col("key")))
        .withColumn(
            "mass",
            F.sum("n").over(context_window)
            + _escape_count(F.count("*").over(context_window)),
        )
    )

    backoff_edges = edges.select(
        F.col("key").alias("shorter"),
        F.col("n").alias("excluded"),
        F.col("mass").alias("whole"),
    )
    backoff_key = F.expr(f"key & (shiftleft(1L, {SYMBOL_BITS} * length) - 1)")
    # The empty context backs off to a uniform model in which every symbol has a count of one.
    with_backoff = edges.join(
        backoff_edges, backoff_key == F.col("shorter"), "left"
    ).fillna({"excluded": 1, "whole": N_SYMBOLS})
    renorm_factor = F.try_divide(F.max("whole"), F.max("whole") - F.sum("excluded"))
    escapes = with_backoff.groupBy(F.col("escape").alias("key")).agg(
        F.log10(_escape_count(F.count("*")) / F.max("mass") * renorm_factor).alias(
            "log10"
        )
    )
    symbols = edges.select(
        "key", "n", F.log10(F.col("n") / F.col("mass")).alias("log10")
    )
    return symbols.unionByName(escapes, allowMissingColumns=True)


def bits_per_byte(score: Column) -> Column:
    """Return a scored text's code length in bits per byte, counting the end marker as one byte."""
    return -score["log10"] * math.log2(10) / score["n_events"]


def _extract_byte_events(order: int, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    symbols = texts.data.astype(np.int16) + 1
    symbols[texts.bounds[1:] - 1] = EDGE
    lagged_symbols = [symbols]
    for _ in range(order):
        lagged_symbols.append(np.roll(lagged_symbols[-1], 1))
        lagged_symbols[-1][texts.bounds[:-1]] = EDGE
    grams = lagged_symbols.pop().astype(np.int64)
    while lagged_symbols:
        grams <<= SYMBOL_BITS
        grams |= lagged_symbols.pop()
    return grams, texts.bounds


def _score_with_backoff(trie: DataFrame, order: int, grams: DataFrame) -> DataFrame:
    edges = [_suffix(F.col("code"), length) for length in range(order + 1)]
    nodes = trie.select("key", F.col("log10").alias("node"))
    with_nodes = lookup_trie_path(
        grams, "code", edges + [_escape_key(edge) for edge in edges], nodes
    )
    log10 = F.lit(-math.log10(N_SYMBOLS))
    for length in range(order + 1):
        symbol_log10 = F.col("nodes")[length]
        escape_log10 = F.col("nodes")[len(edges) + length]
        log10 = F.coalesce(symbol_log10, F.coalesce(escape_log10, F.lit(0.0)) + log10)
    return with_nodes.select("code", log10.alias("log10"))


def _suffix(gram: Column, context_length: int) -> Column:
    return gram.bitwiseAND((1 << SYMBOL_BITS * (context_length + 1)) - 1)


def _escape_key(key: Column) -> Column:
    return key.bitwiseAND(-1 << SYMBOL_BITS) + ESCAPE


def _escape_count(n_distinct: Column) -> Column:
    """Return a context's escape count, which is zero if the context has seen every symbol."""
    return F.when(n_distinct < N_SYMBOLS, n_distinct).otherwise(0)
