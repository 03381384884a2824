"""A double-array trie of phrases that follows all positions of a text at once.

A phrase is up to ``LONGEST`` words, each a 64-bit number. Two arrays hold the
trie: from state ``s`` the digit ``d`` leads to ``base[s] + d``, provided that
``check`` names ``s`` there. A word is two digits, which keeps the rows of states
with many followers short.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy

import numpy as np

LONGEST = 4
#: Gaps tried for a state with several followers before it goes to the end of the arrays.
_GAPS_TRIED = 12


class PhraseTrie:
    """``phrases``: one row per phrase, its words followed by zeros."""

    def __init__(self, phrases: np.ndarray):
        self.phrases = phrases
        self.words = np.unique(phrases[phrases != 0])
        self._bits = max(1, (len(self.words).bit_length() + 1) // 2)
        self._mask = (1 << self._bits) - 1
        codes = np.searchsorted(self.words, phrases)
        lengths = (phrases != 0).sum(axis=1)
        node, parents, digits, total = np.zeros(len(phrases), dtype=np.int64), [[0]], [[0]], 1
        for nth in range(2 * phrases.shape[1]):
            here = lengths > nth // 2
            digit = codes[here, nth // 2] & self._mask if nth % 2 else codes[here, nth // 2] >> self._bits
            steps, step = np.unique(node[here] << self._bits | digit, return_inverse=True)
            parents.append(steps >> self._bits)
            digits.append(steps & self._mask)
            node[here] = total + step
            total += len(steps)
        parent, digit = np.concatenate(parents)[1:].astype(np.int64), np.concatenate(digits)[1:].astype(np.int64)
        base = self._placed(total, parent, digit)
        state = np.zeros(total, dtype=np.int64)
        state[1:] = base[parent] + digit
        size = int(state.max()) + self._mask + 2
        self.base, self.check = np.zeros(size, dtype=np.int32), np.full(size, -1, dtype=np.int32)
        self.base[state] = base
        self.check[state[1:]] = state[parent]
        #: The phrase that ends in a state, or -1.
        self.phrase_at = np.full(size, -1, dtype=np.int32)
        self.phrase_at[state[node]] = np.arange(len(phrases))

    def _placed(self, total: int, parent: np.ndarray, digit: np.ndarray) -> np.ndarray:
        """A base for every node, so that no two followers share a place. Nodes
        with many followers come first; single followers fill the gaps."""
        base = np.zeros(total, dtype=np.int64)
        first = self._mask + 1  # places below stay free: nodes without followers point there
        taken = np.zeros(first + 2 * total + 2, dtype=bool)
        starts, counts = np.unique(parent, return_index=True, return_counts=True)[1:]  # followers of a node are neighbours
        end = gap = first
        for nth in np.argsort(-counts, kind="stable")[:np.count_nonzero(counts > 1)]:
            own = digit[starts[nth]:starts[nth] + counts[nth]]
            spread = own - own[0]
            if end + first >= len(taken):
                taken = np.append(taken, np.zeros(len(taken), dtype=bool))
            gaps = gap + np.flatnonzero(~taken[gap:min(end, gap + 512)])[:_GAPS_TRIED]
            at = next((g for g in gaps.tolist() if not taken[g + spread].any()), end)
            if len(gaps) < _GAPS_TRIED:
                gap = min(end, gap + 512)
            elif at == end:  # gaps too narrow for these followers are left to single ones
                gap = int(gaps[-1]) + 1
            taken[at + spread] = True
            end = max(end, at + int(spread[-1]) + 1)
            base[parent[starts[nth]]] = at - own[0]
        single = starts[counts == 1]
        holes = first + np.flatnonzero(~taken[first:end])[:len(single)]
        holes = np.append(holes, np.arange(end, end + len(single) - len(holes)))
        base[parent[single]] = holes - digit[single]
        return base

    def without_phrases(self) -> PhraseTrie:
        """The same trie for tasks that only follow texts: a third smaller, as it can't spell its phrases."""
        lean = copy(self)
        del lean.phrases
        return lean

    def codes(self, words: np.ndarray) -> np.ndarray:
        """The trie's codes of words, -1 for words in none of its phrases."""
        if not len(self.words):
            return np.full(len(words), -1, dtype=np.int32)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, -1).astype(np.int32)

    def walk(self, text: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2 ... words: the positions of ``text`` (codes) where so many
        words begin or make up a phrase, and the state each has reached."""
        padded = np.append(text, np.full(LONGEST, -1, dtype=np.int32))
        at, state = np.arange(len(text), dtype=np.int32), np.zeros(len(text), dtype=np.int32)
        for length in range(LONGEST):
            word = padded[at + length]
            known = word >= 0
            at, state, word = at[known], state[known], word[known]
            for shift in (self._bits, 0):
                following = self.base[state] + (word >> shift & self._mask)
                right = self.check[following] == state
                at, state, word = at[right], following[right], word[right]
            yield at, state
