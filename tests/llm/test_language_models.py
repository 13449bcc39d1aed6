"""Test PPM scores against a reference coder and unigram scores against direct token counts."""

import math
import zlib
from collections import Counter, defaultdict

import pytest

from riskcard.llm import jobs, language_models
from riskcard.llm.language_models import (
    score_texts,
    train_models,
    train_unigrams,
    unigram_spec,
)
from riskcard.llm.ppm import ppm_spec, train_ppm
from tests.llm.corpus import (
    assert_preserves_other_columns,
    lowered,
    generate_text,
    read_pairs,
    split_on_whitespace,
)

BOUNDARY_SYMBOL = 256


def count_byte_ngrams(text: str | bytes | None, order: int) -> Counter:
    symbols = [BOUNDARY_SYMBOL] * order + list(
        text if isinstance(text, bytes) else (text or "").encode()
    )
    return Counter(
        zip(
            *[[*symbols, BOUNDARY_SYMBOL][shift:] for shift in range(order + 1)],
            strict=False,
        )
    )


class ReferencePpmCoder:
    """Reference PPM implementation using escape method C and explicit symbol exclusion."""

    def __init__(self, texts, order: int):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for ngram, n in count_byte_ngrams(text, order).items():
                for start in range(order + 1):
                    self.following[ngram[start:-1]][ngram[-1]] += n

    def chance(self, ngram: tuple[int, ...]) -> float:
        probability, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.following.get(ngram[start:-1]):
                escapes = len(counts) if len(counts) < 257 else 0
                total = (
                    sum(n for symbol, n in counts.items() if symbol not in excluded)
                    + escapes
                )
                if ngram[-1] in counts:
                    return probability * counts[ngram[-1]] / total
                probability *= escapes / total
                excluded |= counts.keys()
        return probability / (257 - len(excluded))

    def log10(self, text) -> float:
        ngrams = count_byte_ngrams(text, self.order)
        return sum(n * math.log10(self.chance(ngram)) for ngram, n in ngrams.items())


def test_reference_coder_matches_textbook_example_and_sums_to_one():
    coder = ReferencePpmCoder(["abracadabra"], order=2)
    for counts in coder.following.values():
        del counts[BOUNDARY_SYMBOL]
    probabilities = [coder.chance((*b"ra", symbol)) for symbol in range(257)]
    assert [probabilities[ord(letter)] for letter in "cdt"] == pytest.approx(
        [1 / 2, 1 / 2 * 1 / 6, 1 / 2 * 3 / 6 * 5 / 12 / 252]
    )
    assert sum(probabilities) == pytest.approx(1)


def test_job_scores_match_reference_for_both_models(spark, any_corpus):
    def is_held_out(doc_id) -> bool:
        return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2

    def tokenize(text) -> list[str]:
        return [*split_on_whitespace(lowered(text)), ""]

    docs = read_pairs(any_corpus)
    train_texts = [text for doc_id, text in docs if not is_held_out(doc_id)]
    coder = ReferencePpmCoder(train_texts, 4)
    counts = Counter(t for text in train_texts for t in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1
    expected = []
    for doc_id, text in docs:
        token_counts = [counts[token] for token in tokenize(text)]
        exact_fields = (
            doc_id,
            is_held_out(doc_id),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        expected.append(
            (
                *exact_fields,
                sum(math.log10((n + 1) / smoothed_total) for n in token_counts),
                coder.log10(text),
            )
        )

    actual = [
        row[:7] for row in jobs.language_model_scores(spark, any_corpus).collect()
    ]
    sorted_results = [
        sorted(rows, key=lambda row: (str(row[:5]), row[6]))
        for rows in (actual, expected)
    ]
    for actual_row, expected_row in zip(*sorted_results, strict=True):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize(("order", "codes_per_task"), [(0, 0), (2, 40), (6, 10_000)])
def test_scores_are_independent_of_codes_per_task(
    documents, monkeypatch, order, codes_per_task
):
    monkeypatch.setattr(language_models, "CODES_PER_TASK", codes_per_task)
    train_texts = [generate_text(seed, 80) for seed in range(6)]
    texts = [train_texts[0], generate_text(9, 50), "Unseen \U0001f600\n\x00", None]
    model = train_ppm(documents(enumerate(train_texts)), order)
    scored_df = score_texts(
        documents(enumerate(texts)), {"ppm": model}, codes_per_task=codes_per_task
    )
    expected = dict(enumerate(map(ReferencePpmCoder(train_texts, order).log10, texts)))
    assert dict(scored_df.select("doc_id", "ppm.log10").collect()) == pytest.approx(
        expected
    )


def test_context_with_all_symbols_has_no_escape_probability(spark):
    def to_text_df(raw: bytes):
        return spark.createDataFrame([(raw,)], "text binary").selectExpr(
            "string(text) AS text"
        )

    all_bytes = bytes(range(256))
    scored_df = score_texts(
        to_text_df(b"ba"), {"ppm": train_ppm(to_text_df(all_bytes), order=1)}
    )
    assert scored_df.first().ppm.log10 == pytest.approx(
        ReferencePpmCoder([all_bytes], 1).log10(b"ba")
    )


def test_out_of_vocabulary_code_is_joined_once_per_text(documents, monkeypatch):
    lookup_inputs = []
    original_lookup = language_models.look_up_evenly
    monkeypatch.setattr(
        language_models,
        "look_up_evenly",
        lambda *args: lookup_inputs.append(args[0]) or original_lookup(*args),
    )
    model = train_unigrams(documents([(0, "known")]))
    rows = score_texts(
        documents([(1, "new " * 50_000)] * 2), {"words": model}
    ).collect()
    log10 = 50_000 * math.log10(1 / 5) + math.log10(2 / 5)
    assert [tuple(row.words) for row in rows] == [pytest.approx((log10, 50_001, 1))] * 2
    assert lookup_inputs[0].count() == 2


def test_joint_training_scans_input_once_and_matches_separate_training(
    spark, documents
):
    docs_df = documents(enumerate([generate_text(1, 60), None, "b a b"]))
    specs = [unigram_spec(), ppm_spec(2)]
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(len(batch))
            yield batch

    models = train_models(docs_df.mapInArrow(count_rows, docs_df.schema), specs)
    assert n_read.value == 3
    for model, expected_model in zip(
        models, [train_unigrams(docs_df), train_ppm(docs_df, 2)], strict=True
    ):
        assert sorted(model.seen.collect()) == sorted(expected_model.seen.collect())


def test_preserves_other_columns(few_documents):
    models = {"words": train_unigrams(few_documents)}
    assert_preserves_other_columns(
        lambda df: score_texts(df, models), few_documents, "words"
    )
