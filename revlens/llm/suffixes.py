"""Finding equal strings among suffixes by deep-shallow sorting, in NumPy.

Suffixes are first split like in a multikey quicksort, a few characters at a time, down to a
shallow depth. Most are alone by then. What is left shares long prefixes, where comparing
character by character is slow: each such group goes into a blind trie, which looks only at the
places where members branch off from the group's first string. All groups advance together.
"""

from __future__ import annotations

import numpy as np

SHALLOW = 24
STEP = 8


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on as one integer; ``data`` ends in eight spare bytes."""
    keys = np.zeros(len(data) - STEP, np.uint64)
    for k in range(STEP):
        keys = (keys << np.uint64(8)) | data[k : k + len(keys)]
    return keys


def _split(group: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by group and keys; the order, and the new group of each sorted member."""
    order = np.lexsort((*keys[::-1], group))
    new = np.zeros(len(order), bool)
    for column in (group, *keys):
        new[1:] |= np.diff(column[order]) != 0
    return order, np.cumsum(new)


def equal_strings(data: np.ndarray, starts: np.ndarray, group: np.ndarray, depth: int) -> np.ndarray:
    """Class of each string ``data[start:start + depth]``: equal numbers for equal strings.

    Only strings of the same ``group`` are compared. ``data`` ends in eight spare bytes.
    """
    keys = eight_bytes(data)
    result = np.arange(len(starts))
    members = result.copy()
    for at in range(0, SHALLOW, STEP):
        order, group = _split(group, keys[starts[members] + at])
        members = members[order]
        several = np.bincount(group)[group] > 1 if len(group) else np.zeros(0, bool)
        members, group = members[several], group[several]
    later = [*range(SHALLOW, depth - STEP, STEP), depth - STEP]
    while len(members):
        first = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1])
        lengths = np.diff(first, append=len(group))
        leader = np.repeat(members[first], lengths)
        branch = np.full(len(members), len(later))
        following = np.zeros(len(members), np.uint64)
        for k, at in enumerate(later):
            own = keys[starts[members] + at]
            here = (branch == len(later)) & (own != keys[starts[leader] + at])
            branch[here], following[here] = k, own[here]
        same = branch == len(later)
        result[members[same]] = leader[same]
        members, group, branch, following = members[~same], group[~same], branch[~same], following[~same]
        # members that branch off at the same place with the same characters share a subtree
        order, group = _split(group, branch, following)
        members = members[order]
    return result
