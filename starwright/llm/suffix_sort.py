"""Suffix sorting by comparing polynomial prefix hashes (after Karp and Rabin, 1987).

Two suffixes are compared by a binary search for their longest common extension, one pair of hashes per step, and then
by the symbols that follow it. A vectorized merge sort uses this comparison to sort many groups of suffixes at once.
Hashes can collide, so the order is verified against the actual symbols and retried with another base if it is wrong.

Suffixes are the rows of a symbol matrix. Every row is right-padded with the symbol 0 and ends with at least one 0.
"""

from collections.abc import Iterable
from itertools import count

import numpy as np

from starwright.llm.tasks import expand_group_indices

# The largest prime below 2**40. Powers are reduced modulo this value; their weighted sums don't need to be.
_MODULUS = (1 << 40) - 87
_INITIAL_HASH_BASE = 1_000_003


def _prefix_hashes(symbols: np.ndarray, base: int) -> np.ndarray:
    """Return a matrix whose column i holds the polynomial hash of each row's first i + 1 symbols."""
    powers = np.array(
        [pow(base, exponent, _MODULUS) for exponent in range(symbols.shape[1])],
        np.uint64,
    )
    return np.cumsum(symbols * powers, axis=1)


def _longest_common_extension(
    hashes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the length of the longest prefix with matching hashes for each row pair, excluding the last column."""
    width = hashes.shape[1]
    flat_hashes = hashes.ravel()
    left = left * width - 1
    right = right * width - 1
    length = np.zeros(len(left), np.int64)
    for bit in reversed(range((width - 1).bit_length())):
        probe_length = np.minimum(length + (1 << bit), width - 1)
        length = np.where(
            flat_hashes[left + probe_length] == flat_hashes[right + probe_length],
            probe_length,
            length,
        )
    return length


def _mergesort(
    symbols: np.ndarray, hashes: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Sort each group with a bottom-up merge sort, using binary search to find each row's rank in the other run."""
    group_ids, positions = expand_group_indices(group_sizes)
    order = np.arange(len(symbols))
    for level in range(int(group_sizes.max() - 1).bit_length()):
        run_size = 1 << level
        other_offset = ((positions >> level) ^ 1) << level
        other_size = np.minimum(group_sizes[group_ids] - other_offset, run_size)
        merge_idx = np.flatnonzero(other_size > 0)
        rows = order[merge_idx]
        is_right = (positions[merge_idx] & run_size) > 0
        other_start = merge_idx - positions[merge_idx] + other_offset[merge_idx]
        low = np.zeros(len(merge_idx), np.int64)
        high = other_size[merge_idx]
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) // 2
            active_rows = rows[active]
            other_rows = order[other_start[active] + middle]
            lcp = _longest_common_extension(hashes, active_rows, other_rows)
            # Keep the sort stable: on ties, rows from the right run go last.
            is_after = (
                symbols[active_rows, lcp] + is_right[active] > symbols[other_rows, lcp]
            )
            low[active[is_after]], high[active[~is_after]] = (
                middle[is_after] + 1,
                middle[~is_after],
            )
        order[merge_idx - is_right * run_size + low] = rows
    return order


def sort_suffixes(
    symbols: np.ndarray, group_sizes: np.ndarray, bases: Iterable[int] | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the rows within consecutive groups of the given sizes.

    Returns the suffix array and the longest common prefix (LCP) array: the exact prefix length each sorted row shares
    with the previous one, or -1 for the first row of a group. `bases` are the hash bases to try, in order.
    """
    non_first_idx = np.flatnonzero(expand_group_indices(group_sizes)[1] > 0)
    for base in bases or count(_INITIAL_HASH_BASE):
        order = _mergesort(symbols, _prefix_hashes(symbols, base), group_sizes)
        previous = order[non_first_idx - 1]
        current = order[non_first_idx]
        mismatches = symbols[previous] != symbols[current]
        mismatches[:, -1] = True
        lcp = mismatches.argmax(axis=1)
        if (
            np.bincount(order).max() == 1
            and (symbols[previous, lcp] <= symbols[current, lcp]).all()
        ):
            lcp_array = np.full(len(order), -1)
            lcp_array[non_first_idx] = lcp
            return order, lcp_array
    raise ValueError("the hashes collide with every base")
