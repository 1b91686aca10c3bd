import random

import numpy as np
import pytest

from dropzone.llm.suffix_array import shared_prefixes, suffix_array


def texts():
    draw = random.Random(5)
    yield from (b"", b"a", b"aaaaaaa", b"abababab", b"mississippi", b"zyxwv", b"abcde", b"\xff\x00\xff\x00", b"banana\xffbandana\xff")
    for size in (5, 20, 200, 3000):
        for letters in (1, 2, 4, 200):
            yield bytes(draw.randrange(letters) for _ in range(size))
    phrase = bytes(draw.randrange(97, 120) for _ in range(300))
    yield b"".join(phrase[draw.randrange(100) :] + b"\xff" for _ in range(20))


@pytest.mark.parametrize("text", list(texts()), ids=lambda t: f"{len(t)}-{len(set(t))}")
def test_order_and_prefixes_equal_a_plain_sort(text):
    order = suffix_array(np.frombuffer(text, np.uint8))
    expected = sorted(range(len(text)), key=lambda i: text[i:])
    assert order.tolist() == expected
    shared = shared_prefixes(np.frombuffer(text, np.uint8), order)
    for a, b in zip(expected, expected[1:]):
        n = next((k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1] or b + k == len(text) or a + k == len(text)), 0)
        assert shared[b] == n
