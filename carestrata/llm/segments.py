"""Find all maximal-scoring segments of a sequence in linear time (Ruzzo and Tompa, 1999)."""

from collections.abc import Iterable
from typing import NamedTuple


class Segment(NamedTuple):
    """The items from ``first`` to ``last``, with the cumulative scores just before and just after them."""

    first: int
    last: int
    before: int
    after: int


def find_maximal_segments(positive_segments: Iterable[Segment]) -> list[Segment]:
    """Return the segments that outscore all their proper subsegments and are not contained in a longer such segment.

    ``positive_segments`` holds one segment per positive-scoring item, in order. Other items contribute only to
    the cumulative scores, so the runtime is linear in the number of positive items.
    """
    stack: list[Segment] = []
    # Index of each segment's nearest predecessor with a lower starting score, its only merge candidate.
    predecessors: list[int] = []
    for segment in positive_segments:
        index = len(stack) - 1
        while True:
            while index >= 0 and stack[index].before >= segment.before:
                index = predecessors[index]
            if index < 0 or stack[index].after >= segment.after:
                break
            segment = Segment(
                stack[index].first, segment.last, stack[index].before, segment.after
            )
            merge_start, index = index, predecessors[index]
            del stack[merge_start:], predecessors[merge_start:]
        stack.append(segment)
        predecessors.append(index)
    return stack
