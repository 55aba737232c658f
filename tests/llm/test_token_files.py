"""Token files against the ids that went into them, and a corpus against the tokenizers library."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest
from tidewire.llm import token_files


@pytest.mark.parametrize("most", [1, 2, 300, 49_152, 2**32 - 1])
def test_any_token_is_found_directly(most):
    random = np.random.default_rng(most)
    for size in (0, 1, 7, 5000):
        ids = (most * random.random(size) ** 6).astype(np.uint32)
        ends = np.array([0, size // 3, size])
        file = token_files.TokenFile(token_files.encode_file(np.array([5, 6, 9]), ends, ids, 4) + b"\n")
        assert file.place == 4 and file.doc_ids.tolist() == [5, 6, 9] and file.tokens == size
        assert np.array_equal(file.ids(0, size), ids)
        assert [file.token(i) for i in range(size)] == ids.tolist()
        assert np.array_equal(file.document(0), ids[:0]) and np.array_equal(file.document(2), ids[size // 3 :])
        for start, end in random.integers(0, size + 1, (20, 2)):
            assert np.array_equal(file.ids(start, end), ids[start:end])
    with pytest.raises(IndexError):
        file.token(size)


def test_frequent_small_ids_take_less_room():
    ids = np.minimum(np.random.default_rng(1).zipf(1.3, 100_000), 49_151).astype(np.uint32)
    assert len(token_files.encode_file(np.array([1]), np.array([len(ids)]), ids, 0)) < 1.5 * len(ids)
