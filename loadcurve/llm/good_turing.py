"""Good-Turing discounting of small counts, as formulated by Katz (1987)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Discounted counts are stored as integers in units of 1 / FIXED_POINT_SCALE, so sums are exact.
FIXED_POINT_SCALE = 2**16

# Minimum discount in fixed-point units, applied even to large counts. Without it, a history whose
# continuations are all frequent would leave no probability mass for unseen tokens.
MIN_DISCOUNT = 2**8


@dataclass(frozen=True)
class Discounts:
    """Good-Turing discounts for the n-grams of one order.

    Attributes:
        total: Sum of all n-gram counts.
        distinct: Number of distinct n-grams.
        given_up: Discount for a count of ``r`` at index ``r``, in fixed-point units. The last
            entry applies to all larger counts.
    """

    total: int
    distinct: int
    given_up: Sequence[int]
    given_up_by_all: int

    @classmethod
    def estimate(cls, total: int, histogram: Sequence[int]) -> Discounts:
        """Estimate discounts from ``histogram[r]``, the number of n-grams with count ``r``.

        The last bin covers all larger counts. With ``k + 3`` bins, counts up to ``k`` are
        discounted. If an estimate is not a valid discount, which can happen in a small or
        repetitive corpus, the count is treated as large and gets `MIN_DISCOUNT`.
        """
        max_discounted = len(histogram) - 3
        discounts = [0] + [MIN_DISCOUNT] * (max_discounted + 2)
        correction = (
            (max_discounted + 1) * histogram[max_discounted + 1] / histogram[1]
            if histogram[1]
            else 1
        )
        for count in range(1, max_discounted + 1):
            if correction < 1 and histogram[count]:
                turing_estimate = (count + 1) * histogram[count + 1] / histogram[count]
                discounted_count = round(
                    FIXED_POINT_SCALE
                    * (turing_estimate - count * correction)
                    / (1 - correction)
                )
                if 0 < discounted_count < count * FIXED_POINT_SCALE - MIN_DISCOUNT:
                    discounts[count] = count * FIXED_POINT_SCALE - discounted_count
        total_discount = sum(
            num_ngrams * discount for num_ngrams, discount in zip(histogram, discounts)
        )
        return cls(total, sum(histogram), discounts, total_discount)

    @property
    def unseen_kinds(self) -> float:
        """Minimum number of unseen types such that none is more probable than a type seen once."""
        return max(1.0, self.given_up_by_all / (FIXED_POINT_SCALE - self.given_up[1]))

    def kept(self, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts in fixed-point units."""
        discounts = np.array(self.given_up, np.uint64)
        return counts * FIXED_POINT_SCALE - discounts.take(
            counts.view(np.int64), mode="clip"
        )

    def share(self, counts: np.ndarray) -> np.ndarray:
        """Return the probability for each count; a zero count gets the entire unseen mass."""
        if not self.total:
            return np.ones(len(counts))
        return np.where(counts > 0, self.kept(counts), self.given_up_by_all) / (
            self.total * FIXED_POINT_SCALE
        )
