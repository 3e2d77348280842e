"""A deterministic automaton over tokens that accepts exactly the sequences that BPE produces.

The construction follows Berglund, Martens and van der Merwe (2024). It starts from one state with
an arc for every byte, and applies one gadget for each merge ``(u, v)``, in merge order:

* every state with an arc ``u`` gets an arc ``uv``, to the state that ``u`` then ``v`` led to;
* arcs ``u`` are redirected to a copy of their target that has no arc ``v``.

All arcs with the same label share a target, and most states are missing only a few arcs. Tokens are
numbered so that an arc and all arcs later derived from it form a contiguous range. The transition
table stores only each state's missing ranges (gaps), so it takes megabytes instead of gigabytes.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

Merge = tuple[int, int, int]
NO_TOKEN = -1
_MIN_VECTORIZED_BATCH = 16


@dataclass
class TokenAutomaton:
    """A BPE transition table, with a trie for finding the tokens that match at a byte position.

    State ``s`` has no arc for token ``t`` if an odd number of ``gaps`` entries are at most
    ``s + place[t]``. State ids are multiples of the vocabulary size, and the start state is 0.
    """

    target: np.ndarray
    place: np.ndarray
    gaps: np.ndarray
    length: np.ndarray
    next_shorter: np.ndarray
    trie_edges: pd.Index
    trie_tokens: np.ndarray

    @classmethod
    def compile(
        cls, labels: dict[int, bytes], merges: Sequence[Merge]
    ) -> TokenAutomaton:
        """Build the automaton from token bytes and (left, right, result) merges, earliest first."""
        alphabet = [token for token, label in labels.items() if len(label) == 1]
        if len(alphabet) != 256:
            raise ValueError("The vocabulary must have a token for every byte")
        vocab_size = max(labels) + 1
        preorder_index, subtree_end = _number_tokens_preorder(
            alphabet, merges, vocab_size
        )
        target, gaps = _apply_gadgets(alphabet, merges, preorder_index, subtree_end)

        state_ids = {
            state: vocab_size * index
            for index, state in enumerate(sorted({0, *target.values()}))
        }
        dtype = np.min_scalar_type(vocab_size * len(state_ids))
        table = [
            np.array(gaps[state], dtype) + dtype.type(base)
            for state, base in state_ids.items()
        ]
        edges, node_tokens, prefix_tokens = _build_label_trie(
            {labels[token]: token for token in target}
        )
        return cls(
            target=np.array(
                [state_ids[target.get(token, 0)] for token in range(vocab_size)], dtype
            ),
            place=np.array(preorder_index, dtype),
            gaps=np.concatenate(table),
            length=np.array(
                [len(labels.get(token, b"")) for token in range(vocab_size)], np.int32
            ),
            next_shorter=np.array(
                [prefix_tokens.get(t, NO_TOKEN) for t in range(vocab_size)], np.int32
            ),
            trie_edges=pd.Index(edges, dtype=np.int64),
            trie_tokens=np.array(node_tokens, np.int32),
        )

    def has_arc(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        codes, unique_keys = pd.factorize(states + self.place[tokens])
        return (np.searchsorted(self.gaps, unique_keys, "right") % 2 == 0)[codes]

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the unique accepted token sequence for each non-empty word, as a ragged array.

        The search is vectorized across words. Each follows the longest arc available in its state
        and backtracks at dead ends. Only one accepted path reaches any byte, so none is revisited.
        """
        longest_match = self._longest_labels(data, offsets)
        backpointers = np.full(len(data) + 1, NO_TOKEN, np.int32)
        start, end = offsets[:-1], offsets[1:]
        pos, token = start.copy(), longest_match[start]
        while len(pos) > _MIN_VECTORIZED_BATCH:
            dead_ends = np.flatnonzero(token == NO_TOKEN)
            state = np.where(pos == start, 0, self.target[backpointers[pos]])
            advancing = np.flatnonzero(self.has_arc(state, token) & (token != NO_TOKEN))
            accepted = token[advancing]
            prev_token = backpointers[pos[dead_ends]]

            token = self.next_shorter[token]
            pos[advancing] += self.length[accepted]
            backpointers[pos[advancing]], token[advancing] = (
                accepted,
                longest_match[pos[advancing]],
            )
            backpointers[pos[dead_ends]], token[dead_ends] = (
                NO_TOKEN,
                self.next_shorter[prev_token],
            )
            pos[dead_ends] -= self.length[prev_token]

            active = np.flatnonzero(pos < end)
            pos = pos[active]
            token = token[active]
            start = start[active]
            end = end[active]
        for word_state in np.column_stack([pos, token, start, end]).tolist():
            self._finish_alone(
                memoryview(longest_match), memoryview(backpointers), *word_state
            )
        token_ends = np.flatnonzero(backpointers != NO_TOKEN)
        return backpointers[token_ends], np.searchsorted(token_ends, offsets, "right")

    def _finish_alone(
        self,
        longest_match: memoryview,
        backpointers: memoryview,
        pos: int,
        token: int,
        start: int,
        end: int,
    ) -> None:
        """Finish encoding one word in a scalar loop, avoiding NumPy overhead when few remain."""
        tables = (self.target, self.place, self.gaps, self.length, self.next_shorter)
        target, preorder_index, gaps, length, next_shorter = map(memoryview, tables)
        while pos < end:
            state = target[backpointers[pos]] if pos > start else 0
            if token == NO_TOKEN:
                prev_token, backpointers[pos] = backpointers[pos], NO_TOKEN
                pos = pos - length[prev_token]
                token = next_shorter[prev_token]
            elif bisect_right(gaps, state + preorder_index[token]) % 2:
                token = next_shorter[token]
            else:
                pos += length[token]
                backpointers[pos], token = token, longest_match[pos]

    def _longest_labels(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the longest token that starts at each byte and ends within the same word."""
        longest_match = np.full(len(data) + 1, NO_TOKEN, np.int32)
        pos = np.arange(len(data))
        end = np.repeat(offsets[1:], np.diff(offsets))
        node, depth = np.full(len(data), -1), 0
        while len(pos):
            node = self.trie_edges.get_indexer(node << 8 | data[pos + depth])
            matched = np.flatnonzero(node >= 0)
            pos = pos[matched]
            node = node[matched]
            depth = depth + 1
            longest_match[pos] = self.trie_tokens[node]
            active = np.flatnonzero(pos + depth < end[pos])
            pos, node = pos[active], node[active]
        return longest_match


def _number_tokens_preorder(
    alphabet: list[int], merges: Sequence[Merge], vocab_size: int
) -> tuple[list[int], list[int]]:
    """Return each token's preorder index and the exclusive end of its subtree.

    A merge result is a child of its left token. Children are ordered latest merge first.
    """
    defined = set(alphabet)
    for left, right, result in merges:
        if left not in defined or right not in defined or result in defined:
            raise ValueError("Each merge must join two earlier tokens into a new one")
        defined.add(result)

    subtree_size = [1] * vocab_size
    for left, _, result in reversed(merges):
        subtree_size[left] += subtree_size[result]
    preorder_index = [0] * vocab_size
    subtree_end = [0] * vocab_size
    offset = 0
    for token in alphabet:
        preorder_index[token], subtree_end[token] = offset, offset + subtree_size[token]
        offset = subtree_end[token]
    free_end = subtree_end.copy()
    for left, _, result in merges:
        subtree_end[result] = free_end[result] = free_end[left]
        preorder_index[result] = free_end[left] = free_end[left] - subtree_size[result]
    return preorder_index, subtree_end


def _apply_gadgets(
    alphabet: list[int],
    merges: Sequence[Merge],
    preorder_index: list[int],
    subtree_end: list[int],
) -> tuple[dict[int, int], list[array]]:
    """Return the target state of each reachable token and the gap bounds of each state.

    A gap added for ``v`` also covers the tokens that later merges derive from it. A new arc thus
    exists in exactly the states that have its left token's arc, with no explicit insertion.
    """
    target = dict.fromkeys(alphabet, 0)
    gaps = [array("I")]
    pending_end = subtree_end.copy()
    for left, right, result in merges:
        if left in target and right in target:
            bounds = gaps[target[left]]
            low = preorder_index[right]
            high = pending_end[right]
            if bisect_right(bounds, low) % 2 == 0:
                target[result] = target[right]
                target[left] = len(gaps)
                gaps.append(_add_gap(bounds, low, high))
        pending_end[left] = preorder_index[result]
    return target, gaps


def _add_gap(bounds: array, low: int, high: int) -> array:
    """Merge ``[low, high)`` into a set of half-open intervals stored as sorted bounds."""
    first = bisect_left(bounds, low)
    last = bisect_right(bounds, high)
    new_bounds = [
        bound for bound, index in ((low, first), (high, last)) if index % 2 == 0
    ]
    return bounds[:first] + array("I", new_bounds) + bounds[last:]


def _build_label_trie(
    vocab: dict[bytes, int],
) -> tuple[list[int], list[int], dict[int, int]]:
    """Build a byte trie over the token labels.

    Return each node's incoming edge (packed parent and byte), each node's longest matching token,
    and a mapping from each token to the longest token that is a proper prefix of it.
    """
    prefixes = sorted(
        {label[:end] for label in vocab for end in range(1, len(label) + 1)}
    )
    node_ids = {prefix: node for node, prefix in enumerate([b"", *prefixes], -1)}
    longest_match = {b"": NO_TOKEN}
    for prefix in prefixes:
        longest_match[prefix] = vocab.get(prefix, longest_match[prefix[:-1]])
    return (
        [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes],
        [longest_match[prefix] for prefix in prefixes],
        {token: longest_match[label[:-1]] for label, token in vocab.items()},
    )
