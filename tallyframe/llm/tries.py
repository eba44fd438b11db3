"""Double-array tries of phrases whose words are 64-bit hashes, for counting with numpy.

A word is a number in the trie's own sorted vocabulary and takes two steps of ``DIGIT`` bits each, so
that no node has more than ``1 << DIGIT`` children. A step from the node at slot ``s`` by digit ``d``
leads to slot ``base[s] + d``, if ``check`` names ``s`` there.
"""

from __future__ import annotations

import numpy as np

DIGIT = 10
_WIDE = 1 << DIGIT
#: Free slots tried at once for the children of a node.
_TRIED = 256


def _nodes(digits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(parents, labels, last)``: the nodes below the root (node 0) of sorted rows of digits, padded
    with -1, and the node where each row ends."""
    parents, labels = [np.zeros(1, np.int64)], [np.zeros(1, np.int64)]
    at, count = np.zeros(len(digits), np.int64), 1
    for column in digits.T:
        rows = np.flatnonzero(column >= 0)
        above, label = at[rows], column[rows]
        new = np.ones(len(rows), bool)
        new[1:] = (above[1:] != above[:-1]) | (label[1:] != label[:-1])
        at[rows] = count - 1 + np.cumsum(new)
        parents.append(above[new])
        labels.append(label[new])
        count += int(new.sum())
    return np.concatenate(parents), np.concatenate(labels), at


def _bases(parents: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """For each node the slot from which its children's labels count, so that no two children of all
    nodes share a slot. Nodes with many children choose first; those with one take what is left."""
    children = np.bincount(parents[1:], minlength=len(parents))
    first = np.searchsorted(parents[1:], np.arange(len(parents))) + 1  # parents ascend
    bases = np.zeros(len(parents), np.int64)
    used = np.zeros(2 * _WIDE + 2 * len(parents), bool)
    used[:_WIDE] = True
    low, width = _WIDE, _WIDE
    several = np.flatnonzero(children > 1)
    for node in several[np.argsort(-children[several], kind="stable")].tolist():
        mine = labels[first[node] : first[node] + children[node]]
        if 2 * len(mine) <= width:  # smaller families may fit into gaps that were too small before
            low, width = _WIDE, len(mine)
        while True:
            if low + 4 * _WIDE > len(used):
                used = np.concatenate((used, np.zeros(len(used), bool)))
            free = low + np.flatnonzero(~used[low : low + 2 * _WIDE])[:_TRIED]
            fits = ~used[(free - mine[0])[:, None] + mine].any(axis=1)
            if fits.any():
                break
            low = int(free[-1]) + 1 if len(free) else low + 2 * _WIDE
        bases[node] = free[fits.argmax()] - mine[0]
        used[bases[node] + mine] = True
    single = np.flatnonzero(children == 1)
    free = np.flatnonzero(~used)
    if len(free) < len(single):
        free = np.concatenate((free, len(used) + np.arange(len(single))))
    bases[single] = free[: len(single)] - labels[first[single]]
    return bases


class PhraseTrie:
    """Counts the ``phrases`` (a row of word hashes each, padded with zeros) in texts."""

    def __init__(self, phrases: np.ndarray):
        self.vocabulary = np.unique(phrases[phrases != 0])
        if len(self.vocabulary) > _WIDE * _WIDE:
            raise ValueError("too many words for one trie")
        words = np.where(phrases != 0, np.searchsorted(self.vocabulary, phrases), -1)
        digits = np.stack((words >> DIGIT, np.where(words < 0, -1, words & (_WIDE - 1))), axis=2).reshape(len(phrases), -1)
        order = np.lexsort(digits.T[::-1])
        self.phrases = phrases[order]
        parents, labels, last = _nodes(digits[order])
        bases = _bases(parents, labels)
        slots = bases[parents] + labels
        slots[0] = 0
        size = int(slots.max()) + 1
        self.base, self.check = np.zeros(size + _WIDE, np.int32), np.full(size + _WIDE, -1, np.int32)
        self.base[slots] = bases
        self.check[slots[1:]] = slots[parents[1:]]
        self.base = np.minimum(self.base, size)  # a step leads to a slot in any case
        self.ends = slots[last]

    def count(self, words: np.ndarray, totals: np.ndarray) -> None:
        """Add to ``totals``, a number for each slot, how often its node is reached in ``words`` (zeros
        are words of no phrase). All places of the text advance together, word by word."""
        number = np.searchsorted(self.vocabulary, words)
        number[number == len(self.vocabulary)] = 0
        number[self.vocabulary[number] != words] = -1
        at, states = np.arange(len(number)), np.zeros(len(number), np.int32)
        while len(at):
            high, low = number[at] >> DIGIT, number[at] & (_WIDE - 1)
            middle = self.base[states] + high  # -1, which no word has, leads to a slot of another node
            there = self.check[middle] == states
            at, middle, low = at[there & (high >= 0)], middle[there & (high >= 0)], low[there & (high >= 0)]
            states = self.base[middle] + low
            there = self.check[states] == middle
            at, states = at[there], states[there]
            totals += np.bincount(states, minlength=len(totals))
            at, states = at[at + 1 < len(number)] + 1, states[at + 1 < len(number)]
