"""A generalised suffix automaton over the words of test items."""

from array import array
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd

from riskcard.llm.texts import ALPHANUMERIC, Texts, Words, sizes_to_offsets, runs

ROOT = 0


class SuffixAutomaton:
    """Recognises every word n-gram of any item, using space linear in the total item length.

    A state represents the n-grams that share the same end positions. ``depths`` holds the length
    of each state's longest n-gram, and ``links`` holds its suffix link. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter; a state has at most one.
    """

    def __init__(self, items: Texts, window: int):
        words = items.lowered().words(ALPHANUMERIC)
        encoded = words.array().dictionary_encode()
        tokens = encoded.indices.to_numpy().astype(np.int64)
        sequences = [
            tokens[start:end].tolist() for start, end in pairwise(words.bounds)
        ]
        self.vocabulary = encoded.dictionary
        self.window = window
        self.pairs = pd.Index(self._pair_codes(tokens)).unique()
        self.lone_words = [sequence[0] for sequence in sequences if len(sequence) == 1]
        self.shortest = min(
            [window, *(size for size in map(len, sequences) if size > 1)]
        )

        edges, links, depths = _build_automaton(sequences)
        self.links = array("i", links)
        self.depths = array("i", depths)
        self.edge_bounds = array("i", accumulate(map(len, edges), initial=0))
        self.edge_tokens = array(
            "i", (token for transitions in edges for token in sorted(transitions))
        )
        self.edge_targets = array(
            "i",
            (
                transitions[token]
                for transitions in edges
                for token in sorted(transitions)
            ),
        )
        self._index_windows(sequences)

    def follow(self, tokens: Sequence[int]) -> Iterator[tuple[int, int]]:
        """After each token, yield the state and the length of the longest suffix found in an item."""
        state = length = ROOT
        for token in tokens:
            while True:
                end = self.edge_bounds[state + 1]
                edge = bisect_left(
                    self.edge_tokens, token, self.edge_bounds[state], end
                )
                if edge < end and self.edge_tokens[edge] == token:
                    state = self.edge_targets[edge]
                    length = length + 1
                    break
                if state == ROOT:
                    break
                state = self.links[state]
                length = self.depths[state]
            yield state, length

    def occurrences(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """Yield each matched window's start, end, state and the longest match length at its end."""
        tokens = words.numbered_by(self.vocabulary)
        for first, last in self._stretches(tokens, words.bounds):
            matches = self.follow(tokens[first : last + 1].tolist())
            for end, (state, length) in enumerate(matches, first + 1):
                state = self.nearest_window[state]
                while state != ROOT:
                    if (size := min(self.depths[state], self.window)) <= length:
                        yield end - size, end, state, length
                    state = self.nearest_window[self.links[state]]

    def items_with(self, state: int) -> Sequence[int]:
        """Return the indices of the items that contain the state's window."""
        return self.items[self.item_bounds[state] : self.item_bounds[state + 1]]

    def _pair_codes(self, tokens: np.ndarray) -> np.ndarray:
        return tokens[:-1] * (len(self.vocabulary) + 1) + tokens[1:]

    def _stretches(
        self, tokens: np.ndarray, bounds: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the inclusive word ranges that could contain a window.

        Every bigram in a match must also occur in an item, which filters out most text up front.
        """
        is_known_bigram = self.pairs.get_indexer(self._pair_codes(tokens)) >= 0
        is_known_bigram[bounds[(bounds > 0) & (bounds < len(tokens))] - 1] = False
        firsts, lasts = runs(is_known_bigram)
        is_unigram_match = np.isin(tokens, self.lone_words)
        unigram_cumsum = sizes_to_offsets(is_unigram_match)
        is_candidate = (lasts - firsts + 1 >= self.shortest) | (
            unigram_cumsum[lasts + 1] > unigram_cumsum[firsts]
        )
        is_unigram_match[1:] &= ~is_known_bigram
        is_unigram_match[:-1] &= ~is_known_bigram
        candidate_ranges = zip(
            firsts[is_candidate].tolist(), lasts[is_candidate].tolist(), strict=True
        )
        return [
            *candidate_ranges,
            *((index, index) for index in np.flatnonzero(is_unigram_match).tolist()),
        ]

    def _index_windows(self, sequences: Sequence[Sequence[int]]) -> None:
        """Index the items containing each window, and each state's nearest window via suffix links."""
        states_by_depth = sorted(
            range(1, len(self.depths)), key=self.depths.__getitem__
        )
        window_states = list(range(len(self.depths)))
        for state in states_by_depth:
            if self.depths[self.links[state]] >= self.window:
                window_states[state] = window_states[self.links[state]]

        items_by_state = [[] for _ in self.depths]
        for item_index, sequence in enumerate(sequences):
            size = min(len(sequence), self.window)
            for state in {
                window_states[match_state]
                for match_state, length in self.follow(sequence)
                if length >= size
            }:
                items_by_state[state].append(item_index)
        self.item_bounds = array("i", accumulate(map(len, items_by_state), initial=0))
        self.items = array(
            "i",
            (
                item_index
                for state_items in items_by_state
                for item_index in state_items
            ),
        )

        self.nearest_window = nearest = array("i", [ROOT]) * len(self.depths)
        for state in states_by_depth:
            nearest[state] = (
                state if items_by_state[state] else nearest[self.links[state]]
            )


def _build_automaton(
    sequences: Sequence[Sequence[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Build the automaton one token at a time and return its edges, suffix links and depths."""
    edges, links, depths = [{}], [-1], [0]

    def add_state(transitions: dict[int, int], link: int, depth: int) -> int:
        edges.append(transitions)
        links.append(link)
        depths.append(depth)
        return len(edges) - 1

    def get_or_clone_target(state: int, token: int) -> int:
        """Return an edge's target, cloning it first if it also represents longer n-grams."""
        target = edges[state][token]
        if depths[target] == depths[state] + 1:
            return target
        links[target] = clone = add_state(
            dict(edges[target]), links[target], depths[state] + 1
        )
        while state >= ROOT and edges[state].get(token) == target:
            edges[state][token] = clone
            state = links[state]
        return clone

    for sequence in sequences:
        last = ROOT
        for token in sequence:
            if token in edges[last]:
                last = get_or_clone_target(last, token)
                continue
            state, last = last, add_state({}, ROOT, depths[last] + 1)
            while state >= ROOT and token not in edges[state]:
                edges[state][token] = last
                state = links[state]
            if state >= ROOT:
                links[last] = get_or_clone_target(state, token)
    return edges, links, depths
