"""Entropy coding and compressed token files: exact round trips, also in parts, and damage."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest
from screenwright.llm import ans


def table_of(ids):
    return ans.Frequencies(*np.unique(ids, return_counts=True))


@pytest.mark.parametrize("count", [0, 1, 64, 1000, 300_000])
def test_ids_come_back_whole_and_in_parts(count):
    ids = (np.random.default_rng(3).zipf(1.3, count) % 49_000).astype(np.uint32)
    block = ans.encode(ids, table := table_of(ids))
    assert (ans.decode(block, table) == ids).all()
    for first, last in ((0, 1), (count // 3, count // 2), (count - 3, count + 9)):
        first = max(0, first)
        assert (ans.decode(block, table, first, last) == ids[first:last]).all()


def test_frequent_ids_cost_little_and_unknown_ones_are_an_error():
    ids = np.repeat(np.arange(2, dtype=np.uint32), [99_000, 1000])
    np.random.default_rng(1).shuffle(ids)
    block = ans.encode(ids, table_of(ids))
    assert 8 * block.words.nbytes < 0.1 * len(ids)  # the entropy is 0.08 bits an id
    with pytest.raises(ValueError, match="no frequency"):
        ans.encode(np.array([7], dtype=np.uint32), table_of(ids))


def test_a_damaged_block_is_noticed():
    ids = np.arange(5000, dtype=np.uint32) % 77
    block = ans.encode(ids, table := table_of(ids))
    words = block.words.copy()
    words[100] ^= 1  # damaged on purpose
    with pytest.raises(ValueError, match="damaged"):
        ans.decode(replace(block, words=words), table)
