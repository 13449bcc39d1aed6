"""Test the Chosen Path similarity join against a brute-force all-pairs join on synthetic texts."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from riskcard.errors import InvalidInputError
from riskcard.llm import jobs, shingles
from riskcard.llm.minhash import SimilarityConfig, drop_similar, find_similar_groups
from riskcard.llm.path_trees import N_TOKENS, SearchConfig
from riskcard.llm.shingles import ShingleSets
from riskcard.llm.texts import Texts
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    lowered,
    generate_text,
    read_pairs,
    split_on_whitespace,
)


def shingle_set(text: str | None, size: int) -> set:
    words = split_on_whitespace(lowered(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size, 0) + 1)
        if words
    }


def brute_force_groups(
    docs: list[tuple], shingle_size: int, threshold_percent: int
) -> list[tuple]:
    sets = [shingle_set(text, shingle_size) for _, text in docs]
    labels = list(range(len(docs)))
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(sets[i] & sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(sets[i]) + len(sets[j]) - overlap
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    labeled_ids = [
        (doc_id, label)
        for (doc_id, _), label in zip(docs, labels)
        if doc_id is not None
    ]
    min_ids = {label: doc_id for doc_id, label in sorted(labeled_ids, reverse=True)}
    return [
        (doc[0], len(doc_set), min_ids.get(label))
        for doc, doc_set, label in zip(docs, sets, labels)
    ]


def replace_random_words(
    words: list[str], n_edits: int, rng: random.Random
) -> list[str]:
    positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"e{rng.random()}" if i in positions else word for i, word in enumerate(words)
    ]


def test_groups_match_brute_force(spark, any_corpus):
    expected = brute_force_groups(read_pairs(any_corpus), 3, 85)
    actual = to_multiset(jobs.similar_documents(spark, any_corpus))
    assert actual == Counter((*row, row[0] == row[2]) for row in expected)


@pytest.mark.parametrize("node_sizes", [{}, {"leaf_weight": 8, "task_weight": 40}])
def test_groups_clusters_chains_and_pairs_at_threshold(documents, node_sizes):
    rng = random.Random(3)
    dense_base, sparse_base, chain = (
        generate_text(seed, 150).split() for seed in range(3)
    )
    texts = [
        replace_random_words(dense_base, rng.choice([1, 1, 1, 4]), rng)
        for _ in range(120)
    ]
    sparse_variants = [replace_random_words(sparse_base, 3, rng) for _ in range(100)]
    texts += sparse_variants + [
        replace_random_words(words, 1, rng) for words in sparse_variants[:30]
    ]
    texts += [chain := replace_random_words(chain, 3, rng) for _ in range(25)]
    for pair in range(40):
        words = [f"w{pair}.{position}" for position in range(102)]
        texts += [words, words[: 87 - pair % 2]]
    docs = [(rng.getrandbits(40), " ".join(words)) for words in texts]
    groups = find_similar_groups(
        documents(docs), jobs.NEAR_DUPLICATE_SIMILARITY, **node_sizes
    )
    assert to_multiset(groups) == Counter(brute_force_groups(docs, 3, 85))


def test_meets_target_recall_with_few_trees(documents):
    word_lists = [
        [f"w{pair}.{position}" for position in range(40)] for pair in range(1000)
    ]
    texts = [" ".join(words[:end]) for words in word_lists for end in (40, 32)]
    groups = find_similar_groups(
        documents(enumerate(texts)), SimilarityConfig(1, 80, recall=0.9)
    ).collect()
    assert all(row.doc_id // 2 == row.component_id // 2 for row in groups)
    assert sum(row.doc_id != row.component_id for row in groups) >= 900


def test_required_tree_count_grows_with_depth():
    config = SearchConfig(0.85, 0.9999)
    n_trees = config.trees_to_add([])
    assert config.trees_to_add([3] * n_trees) == 0 < config.trees_to_add([30] * n_trees)
    assert SearchConfig(1.0, 0.9999).trees_to_add([]) == 1


def test_minhash_matches_have_binomial_mean_and_variance():
    word_lists = [
        [f"w{pair}.{position}" for position in range(100)] for pair in range(2000)
    ]
    texts = Texts(
        [" ".join(words[:end]).encode() for words in word_lists for end in (100, 85)]
    )
    tokens = ShingleSets.of(texts, 1).minwise_tokens(N_TOKENS)
    match_counts = (tokens[::2] == tokens[1::2]).sum(axis=1)
    assert match_counts.mean() == pytest.approx(N_TOKENS * 0.85, rel=0.005)
    assert match_counts.var() == pytest.approx(N_TOKENS * 0.85 * 0.15, rel=0.15)


@given(
    st.lists(st.text("aAb \n", max_size=14), min_size=1, max_size=5), st.integers(1, 4)
)
def test_sizes_and_overlaps_match_python_sets(texts, size):
    sets = ShingleSets.of(Texts([text.encode() for text in texts]), size)
    expected_sets = [shingle_set(text, size) for text in texts]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shingles, "CELLS_PER_PASS", 6)
        overlaps = sets.overlaps()
        digests = sets.digests()
    assert sets.sizes.tolist() == list(map(len, expected_sets))
    for i, j in combinations(range(len(texts)), 2):
        assert overlaps[i, j] == len(expected_sets[i] & expected_sets[j])
        assert (digests[i] == digests[j]) == (expected_sets[i] == expected_sets[j])


def test_keeps_one_row_per_group_and_does_not_group_blank_texts(documents):
    text = generate_text(1, 300)
    docs = [
        (2, text),
        (2, text),
        (5, f"{text} end"),
        (None, text),
        (7, None),
        (8, " "),
        (9, "x"),
    ]
    assert to_multiset(drop_similar(documents(docs)), "doc_id") == Counter(
        [(2,), (7,), (8,), (9,)]
    )


def test_preserves_other_columns_and_rejects_invalid_config(few_documents):
    assert_preserves_other_columns(drop_similar, few_documents)
    with pytest.raises(InvalidInputError, match="recall"):
        find_similar_groups(few_documents, SimilarityConfig(recall=1.0))
