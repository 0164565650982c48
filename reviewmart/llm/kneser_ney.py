"""Shared code for the two interpolated modified Kneser-Ney models (Chen and Goodman, 1998).

The highest order uses raw counts. Lower orders use continuation counts, the number of distinct
words that precede an n-gram. Given these counts c, a discount D for counts of 1, 2 and 3 or more,
and h' for the history h without its first word:

    P(w | h) = (c(h w) - D(c(h w)) + mass(h) * P(w | h')) / total(h)

``total`` sums the counts after h, and ``mass`` sums their discounts. An unseen history backs off to
P(w | h'). Unigrams interpolate with a uniform distribution over the vocabulary plus one unknown
token.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np

from reviewmart.llm.arrays import combine_hashes, mix64, sizes_to_offsets, concat_ranges
from reviewmart.llm.words import Texts, Words

Discounts = tuple[float, float, float]

# Used when an order has too few n-grams to estimate its discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_START, _END = mix64(np.array([1, 2]))


def discounts(counts_of_counts: Sequence[int]) -> Discounts:
    """Estimate an order's discounts from the number of n-grams with counts of 1, 2, 3 and 4."""
    n1, n2, n3, n4 = counts_of_counts
    if not (n1 and n2 and n3):
        return _FALLBACK_DISCOUNTS
    y = n1 / (n1 + 2 * n2)
    estimate = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3)
    return estimate if min(estimate) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class NGrams:
    """Hashed n-grams for a batch of texts.

    Each text is tokenized into words, with ASCII letters lowercased, followed by an end token. It
    is left-padded with start tokens so that its first tokens have a full history.

    Attributes:
        keys: keys[n][i] is the hash of the n-gram ending at position i, for n >= 0.
        tokens: The positions of all tokens. A token's history ends at the previous position.
        n_tokens: The number of tokens in each text.
    """

    keys: list[np.ndarray]
    tokens: np.ndarray
    n_tokens: np.ndarray

    @classmethod
    def of(
        cls, texts: Texts, order: int, model_hashes: np.ndarray | None = None
    ) -> Self:
        """Hash all n-grams up to ``order``. Texts with different ``model_hashes`` share no keys."""
        words = Words.of(texts, lower=True)
        padding = max(order - 1, 1)
        offsets = sizes_to_offsets(padding + words.counts + 1)
        hashes = np.full(offsets[-1], _START)
        hashes[concat_ranges(offsets[:-1] + padding, words.counts)] = words.hashes()
        hashes[offsets[1:] - 1] = _END
        if model_hashes is None:
            model_hashes = np.zeros(len(texts), np.uint64)
        keys = [model_hashes.view(np.uint64).repeat(np.diff(offsets))]
        for shift in range(order):
            keys.append(mix64(combine_hashes(keys[-1], np.roll(hashes, shift))))
        return cls(
            keys,
            concat_ranges(offsets[:-1] + padding, words.counts + 1),
            words.counts + 1,
        )

    def sum_by_text(self, token_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(token_values, sizes_to_offsets(self.n_tokens)[:-1])
