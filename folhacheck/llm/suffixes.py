"""Suffix arrays by induced sorting, and permuted common prefixes, on arrays.

The suffixes of a text are classified as smaller (S) or larger (L) than the
one after them. The leftmost S of each run (LMS) are sorted first; all others
follow from them in one pass up and one pass down the first characters. Within
a pass, whole buckets of suffixes move at a time.
"""

from __future__ import annotations

import numpy as np


def _move(order: np.ndarray, at: np.ndarray, chars: np.ndarray, suffixes: np.ndarray, step: int) -> None:
    """Append suffixes to the buckets of their first characters: from the front (step 1) or the back (-1)."""
    by = np.argsort(chars, kind="stable")
    sorted_chars = chars[by]
    first = np.flatnonzero(np.append(True, sorted_chars[1:] != sorted_chars[:-1]))
    size = np.diff(np.append(first, len(by)))
    group = sorted_chars[first]
    within = np.arange(len(by)) - np.repeat(first, size)
    order[np.repeat(at[group], size) + step * within] = suffixes[by]
    at[group] += step * size


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The order of all suffixes that follows from the order of the ``lms`` ones."""
    order = np.empty(len(text), np.int32)
    order[0] = len(text) - 1
    chars = np.flatnonzero(np.diff(starts))
    front, back = starts[:-1].copy(), starts[1:] - 1
    lms_at = np.searchsorted(text[lms], np.arange(len(starts)))  # sorted suffixes have sorted first characters
    for c in chars:
        done = starts[c]
        while done < front[c]:
            now = order[done:front[c]]
            done = front[c]
            prior = now[now > 0] - 1
            prior = prior[~small[prior]]
            if len(prior):
                _move(order, front, text[prior], prior, 1)
        prior = lms[lms_at[c]:lms_at[c + 1]]
        prior = prior[prior > 0] - 1
        if len(prior):
            _move(order, front, text[prior], prior, 1)
    for c in chars[::-1]:
        done = starts[c + 1] - 1
        while done > back[c]:
            now = order[back[c] + 1:done + 1][::-1]
            done = back[c]
            prior = now[now > 0] - 1
            prior = prior[small[prior]]
            if len(prior):
                _move(order, back, text[prior], prior, -1)
        now = order[starts[c]:front[c]][::-1]
        prior = now[now > 0] - 1
        prior = prior[small[prior]]
        if len(prior):
            _move(order, back, text[prior], prior, -1)
    return order


def _runs(values: np.ndarray) -> np.ndarray:
    """For each place in a sorted array, the first place of its value."""
    first = np.append(True, values[1:] != values[:-1])
    return np.maximum.accumulate(np.where(first, np.arange(len(values)), 0))


def _ranked(ranks: np.ndarray, tied: np.ndarray, step: int = 1) -> np.ndarray:
    """Ranks of all suffixes of a sequence, from ranks by the first ``step`` places.

    A rank is the number of smaller suffixes. Only the ``tied`` places are
    sorted again, by the ranks ``step`` places on, and the rest is left to the
    same function with twice the step.
    """
    if not len(tied):
        return ranks
    after = np.zeros(len(tied), np.int64)
    inside = tied + step < len(ranks)
    after[inside] = ranks[tied[inside] + step] + 1
    pairs = ranks[tied] * (len(ranks) + 1) + after
    by = np.argsort(pairs)
    tied, pairs = tied[by], pairs[by]
    first = _runs(pairs)
    ranks[tied] += first - _runs(ranks[tied])
    alone = np.bincount(first, minlength=len(first))[first] == 1
    return _ranked(ranks, tied[~alone], 2 * step)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in order. ``text`` holds small whole numbers and ends with its only 0."""
    n = len(text)
    rise = np.append(np.sign(np.diff(text.astype(np.int32))), 1)
    ahead = np.where(rise != 0, np.arange(n), n)
    small = rise[np.minimum.accumulate(ahead[::-1])[::-1]] > 0
    is_lms = np.append(False, small[1:] & ~small[:-1])
    lms = np.flatnonzero(is_lms)
    starts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=int(text.max()) + 1))))
    if len(lms) > 1:
        order = _induce(text, small, lms[np.argsort(text[lms], kind="stable")], starts)
        by_piece = order[is_lms[order]]  # sorted by the piece up to the next LMS suffix
        ends = np.empty(n, np.int32)
        ends[lms] = np.append(lms[1:], n - 1)
        names = np.empty(n, np.int64)
        names[by_piece] = _runs(np.concatenate(([0], np.cumsum(~_same(text, by_piece[1:], by_piece[:-1], ends)))))
        ranks = names[lms]
        tied = np.flatnonzero(np.bincount(ranks, minlength=len(ranks))[ranks] > 1)
        order = np.empty_like(lms)
        order[_ranked(ranks, tied)] = lms
        lms = order
    return _induce(text, small, lms, starts)


def _same(text: np.ndarray, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether the pieces from ``a`` and ``b`` to their ``ends`` (included) are equal."""
    length = ends[a] - a
    same = length == ends[b] - b
    at = np.flatnonzero(same)
    k = 0
    while len(at):
        equal = text[a[at] + k] == text[b[at] + k]
        same[at[~equal]] = False
        at = at[equal & (length[at] > k)]
        k += 1
    return same


def permuted_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """For each suffix, by its start, how many characters it shares with the suffix before it in order.

    Where the characters before both are equal, the value is that of the
    start before, less one; only the others are compared.
    """
    n = len(text)
    before = np.empty(n, np.int32)
    before[order[1:]], before[order[0]] = order[:-1], -1
    own = np.flatnonzero((before <= 0) | (np.arange(n) == 0) | (text[np.arange(n) - 1] != text[before - 1]))
    padded = np.zeros(n + 8, "<u2")
    padded[:n] = text
    fours = np.ndarray(n + 4, "<u8", padded, strides=(2,))  # four characters from every place on
    shared = np.zeros(len(own), np.int64)
    at = np.flatnonzero(before[own] >= 0)
    a, b, k = own[at], before[own][at], 0
    while len(at):
        differ = fours[a + k] ^ fours[b + k]
        low = differ & (~differ + np.uint64(1))
        shared[at] = k + np.where(differ == 0, 4, np.bitwise_count(low - np.uint64(1)).astype(np.int64) // 16)
        k += 4
        on = (differ == 0) & (np.maximum(a, b) + k < n)
        at, a, b = at[on], a[on], b[on]
    shared = np.minimum(shared, n - np.maximum(own, before[own]))
    last = np.searchsorted(own, np.arange(n), side="right") - 1
    return shared[last] - (np.arange(n) - own[last])


def repeated_starts(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each piece, the starts of its strings of ``length`` bytes that also start elsewhere in the pieces."""
    joined = np.zeros(sum(map(len, pieces)) + len(pieces) + 1, np.uint16)
    joined[:-1] = np.frombuffer(b"\0".join([*pieces, b""]), np.uint8) + np.uint16(2)
    ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
    joined[ends] = 1  # parts the pieces: no byte becomes 1
    order = suffix_array(joined)
    long = permuted_prefixes(joined, order)[order] >= length
    repeated = np.zeros(len(joined), bool)
    repeated[order[long]] = True
    repeated[order[np.flatnonzero(long) - 1]] = True
    return [np.flatnonzero(repeated[e - len(p):max(e - len(p), e - length + 1)]) for p, e in zip(pieces, ends)]
