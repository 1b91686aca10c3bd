"""Suffix arrays by induced sorting, and the prefixes that neighbours share, in numpy.

A place is "rising" if its suffix is smaller than the next one, otherwise
"falling".  Rising places after a falling one are valleys.  Once the suffixes
at valleys are in order, two passes over the buckets of first bytes put all
others in order, each from the one that follows it in the text.  Numpy takes a
whole bucket at a time.
"""

from __future__ import annotations

import numpy as np

from dropzone.llm.words import mix, powers


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each place's suffix is smaller than the next; equal bytes are decided by what follows them."""
    step = np.append(np.sign(np.diff(text.astype(np.int16))), -1)
    decided = np.where(step != 0, np.arange(len(text)), len(text))
    return step[np.minimum.accumulate(decided[::-1])[::-1]] > 0


def _induce(text: np.ndarray, rising: np.ndarray, valleys: np.ndarray) -> np.ndarray:
    """Order all suffixes from those at ``valleys``, given in order."""
    counts = np.bincount(text, minlength=256)
    ends = np.cumsum(counts)
    begins, order = ends - counts, np.full(len(text), -1)
    falls = np.bincount(text[~rising], minlength=256)
    at_valley = np.split(valleys, np.cumsum(np.bincount(text[valleys], minlength=256))[:-1])
    head, tail = begins.copy(), ends.copy()

    def put(after: np.ndarray, wanted: bool) -> None:
        """Put the places before ``after`` next in their buckets: falling ones from the front, rising ones from the back."""
        places = after[after > 0] - 1
        places = places[rising[places] == wanted]
        if not len(places):
            return
        byte = text[places]
        by_byte = np.argsort(byte, kind="stable")
        byte, places = byte[by_byte], places[by_byte]
        new = np.bincount(byte, minlength=256)
        rank = np.arange(len(byte)) - (np.cumsum(new) - new)[byte]
        if wanted:
            order[tail[byte] - 1 - rank] = places
            np.subtract(tail, new, out=tail)
        else:
            order[head[byte] + rank] = places
            np.add(head, new, out=head)

    put(np.array([len(text)]), False)
    for byte in np.flatnonzero(counts):
        done = begins[byte]
        while done < head[byte]:  # a falling place before another of the same byte joins its bucket
            done, some = head[byte], order[done : head[byte]].copy()
            put(some, False)
        put(at_valley[byte], False)
    for byte in np.flatnonzero(counts)[::-1]:
        done = ends[byte]
        while done > tail[byte]:
            done, some = tail[byte], order[tail[byte] : done][::-1].copy()
            put(some, True)
        put(order[begins[byte] : begins[byte] + falls[byte]][::-1], True)
    return order


def _ranked(names: np.ndarray) -> np.ndarray:
    """The order of a sequence's suffixes: first by one name, then by two, by four, and so on while some are alike."""
    counts = np.bincount(names)
    rank, alike, width = (np.cumsum(counts) - counts)[names], np.flatnonzero(counts[names] > 1), 1
    while len(alike):
        following = np.where(alike + width < len(names), rank[np.minimum(alike + width, len(names) - 1)] + 1, 0)
        key = rank[alike] * (len(names) + 1) + following
        order = np.argsort(key)
        alike, key = alike[order], key[order]
        old, place = rank[alike], np.arange(len(alike))
        begins = lambda x: np.maximum.accumulate(np.where(np.append(True, x[1:] != x[:-1]), place, 0))
        first = begins(key)
        rank[alike] = old + first - begins(old)
        alone = np.append(first[1:] == place[1:], True) & (first == place)
        alike, width = alike[~alone], 2 * width
    order = np.empty(len(names), np.int64)
    order[rank] = np.arange(len(names))
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The places of a text's suffixes in order; ``text`` holds bytes, and its end sorts before all of them."""
    if not len(text):
        return np.zeros(0, np.int64)
    rising = _rising(text)
    valleys = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    if not len(valleys):
        return _induce(text, rising, valleys)
    # Taken in any order within their buckets, the passes sort the pieces from valley to valley.
    order = _induce(text, rising, valleys[np.argsort(text[valleys], kind="stable")])
    is_valley = np.zeros(len(text), bool)
    is_valley[valleys] = True
    pieces = order[is_valley[order]]
    length = np.zeros(len(text), np.int64)
    length[valleys] = np.append(np.diff(valleys) + 1, len(text) - valleys[-1] + 1)
    up, down = powers(len(text) + 1)
    sums = np.zeros(len(text) + 2, np.uint64)
    np.cumsum((text + np.uint64(1)) * up[: len(text)], out=sums[1:-1])
    sums[-1] = sums[-2]
    value = mix((sums[pieces + length[pieces]] - sums[pieces]) * down[pieces]) + length[pieces].astype(np.uint64)
    name = np.zeros(len(text), np.int64)
    name[pieces] = np.cumsum(np.append(False, value[1:] != value[:-1]))
    return _induce(text, rising, valleys[_ranked(name[valleys])])


def shared_prefixes(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many bytes each place's suffix shares with the one before it in order, by place.

    Where the bytes before both places are equal too, the answer is one less
    than at the place before, so only the other places are compared.
    """
    n, before = len(text), np.full(len(text), -1)
    before[order[1:]] = order[:-1]
    follows = np.append(False, (before[1:] > 0) & (text[:-1] == text[before[1:] - 1]))
    places = np.flatnonzero(~follows & (before >= 0))
    padded = np.append(text, np.zeros(8, np.uint8))
    eight = np.ndarray(n + 1, np.uint64, padded, strides=(1,))
    shared = np.zeros(n, np.int64)
    for width, source in ((8, eight), (1, padded)):
        here, far = places, shared[places]
        while len(here):
            other = before[here]
            inside = np.maximum(here, other) + far + width <= n
            here, far, other = here[inside], far[inside], other[inside]
            equal = source[here + far] == source[other + far]
            here, far = here[equal], far[equal] + width
            shared[here] = far
    last = np.maximum.accumulate(np.where(follows, 0, np.arange(n)))
    return shared[last] - (np.arange(n) - last)
