import heapq
import os
import tracemalloc
from itertools import count, pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import prose
from tillhouse.llm.external_memory import ExternalQueue, Workspace
from tillhouse.llm.induced_sorting import build_suffix_array


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("spill"))


def assert_suffixes_match_brute_force(text, max_lcp, workspace):
    text += b"\0"
    chunks = build_suffix_array(np.frombuffer(text, np.uint8), 256, max_lcp, workspace)
    suffix_array, lcp_array = (np.concatenate(parts).tolist() for parts in zip(*chunks))
    assert suffix_array == sorted(range(len(text)), key=lambda i: text[i:])
    assert lcp_array[1:] == [
        len(commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in pairwise(suffix_array)
    ]


def fibonacci_word(steps):
    previous, current = b"b", b"a"
    for _ in range(steps):
        previous, current = current, current + previous
    return current


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"c", b"aaa", b"abab", b"cba", b"\xff"]),
        max_size=40,
    ),
    st.sampled_from([1, 3, 8, 1000]),
    st.sampled_from([16, 10_000]),
)
def test_suffix_and_lcp_arrays_match_brute_force(
    folder, fragments, max_lcp, memory_budget
):
    assert_suffixes_match_brute_force(
        b"".join(fragments), max_lcp, Workspace(memory_budget, folder)
    )


@pytest.mark.parametrize(
    "text",
    [
        fibonacci_word(15),
        b"a" * 900,
        bytes(range(1, 256)) * 3,
        prose(1, 400, 9).encode() * 2,
    ],
    ids=["fibonacci", "one run", "rising", "prose"],
)
def test_deep_recursion_with_queues_spilled_to_disk(folder, text):
    workspace = Workspace(64, folder)
    assert_suffixes_match_brute_force(text, 400, workspace)
    assert workspace.spills > 3 and not os.listdir(folder)


def test_peak_memory_stays_below_suffix_array_size(folder):
    symbols = np.frombuffer(prose(2, 50_000, 50).encode() + b"\0", np.uint8)
    tracemalloc.start()
    chunks = build_suffix_array(symbols, 256, 400, Workspace(2048, folder))
    sorted_count = sum(len(positions) for positions, _ in chunks)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sorted_count == len(symbols)
    assert peak_bytes < 4 * len(symbols)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 9), max_size=9), st.integers(1, 5)),
        max_size=30,
    )
)
def test_external_queue_matches_stable_heap(steps):
    queue = ExternalQueue(Workspace(24, None))
    heap = []
    counter = count()
    for keys, peek_limit in steps:
        entries = [(key, next(counter)) for key in sorted(keys)]
        queue.push(*np.array(entries, np.int64).reshape(-1, 2).T)
        heap = list(heapq.merge(heap, entries))
        assert len(queue) == len(heap)
        if heap:
            front = list(zip(*queue.peek(peek_limit)))
            assert 1 <= len(front) <= peek_limit and front == heap[: len(front)]
            queue.drop(len(front) // 2 + 1)
            del heap[: len(front) // 2 + 1]
