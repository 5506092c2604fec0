"""Set similarity join within one tile: a size filter, a bitmap filter, then exact verification."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from carestrata.llm.blocks import flatten

LINKS_SCHEMA = "one long, other long, overlap long"
_BITS_PER_MEMBER = 4


def find_tile_links(tile: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    """Return the ``label`` pairs of left and right sets whose Jaccard similarity is at least ``threshold``.

    Sets with the same label are already linked and are not compared. With ``spanning``, pairs already connected
    within this tile are also skipped, so n near-duplicates take about n intersections and produce about n links.
    """
    offsets, members = flatten(tile["shingles"])
    sizes = np.diff(offsets)
    max_overlap = tile["reach"].to_numpy()
    labels = tile["label"].to_numpy()
    is_left = tile["is_left"].to_numpy()
    is_right = tile["is_right"].to_numpy().copy()
    signatures = compute_bitmap_signatures(offsets, members)
    components = labels.copy()

    def find_matches(left: int) -> Iterator[tuple[int, int]]:
        min_overlap = min_required_overlap(sizes[left] + sizes, threshold)
        candidates = np.flatnonzero(
            is_right
            & (components != components[left])
            & (np.minimum(max_overlap[left], max_overlap) >= min_overlap)
        )
        upper_bounds = overlap_upper_bounds(
            signatures[left], sizes[left], signatures[candidates], sizes[candidates]
        )
        for right in candidates[upper_bounds >= min_overlap[candidates]]:
            if components[right] != components[left]:
                overlap = _count_overlap(
                    members[offsets[left] : offsets[left + 1]],
                    members[offsets[right] : offsets[right + 1]],
                )
                if overlap >= min_overlap[right]:
                    yield right, overlap

    links = []
    # Process the sets with the lowest fraction of unique shingles first, as they tend to connect all the others.
    for left in sorted(
        np.flatnonzero(is_left), key=lambda i: (sizes[i] / max_overlap[i], labels[i])
    ):
        is_right[left] = False
        for right, overlap in find_matches(left):
            links.append((components[left], components[right], overlap))
            if spanning:
                components[components == components[right]] = components[left]
    return pa.table(
        list(np.array(links, np.int64).reshape(-1, 3).T),
        names=["one", "other", "overlap"],
    )


def min_required_overlap(size_sums: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the minimum overlap two sets need to meet the Jaccard threshold, given the sum of their sizes."""
    return -(
        -size_sums
        * threshold.numerator
        // (threshold.numerator + threshold.denominator)
    )


def compute_bitmap_signatures(offsets: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Return one bitmap of 64-bit words per set, sized for the largest set. Each member toggles one bit."""
    sizes = np.diff(offsets)
    n_words = _BITS_PER_MEMBER * sizes.max(initial=0) // 64 + 1
    bit_positions = np.repeat(np.arange(len(sizes)) * n_words * 64, sizes) + members % (
        n_words * 64
    )
    flip_counts = np.zeros(len(sizes) * n_words * 64, np.uint8)
    np.add.at(flip_counts, bit_positions, np.uint8(1))
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(len(sizes), n_words)


def overlap_upper_bounds(
    signature: np.ndarray, size: int, signatures: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return an upper bound on the overlap between one set and each candidate set.

    Shared members toggle the same bits in both signatures, so each differing bit implies at least one member
    of the symmetric difference (Sandes, Teodoro and Melo, "Bitmap filter", 2020).
    """
    return (
        size
        + sizes
        - np.bitwise_count(signature ^ signatures).sum(axis=1, dtype=np.int64)
    ) // 2


def _count_overlap(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(
        left.take(np.searchsorted(left, right), mode="clip") == right
    )
