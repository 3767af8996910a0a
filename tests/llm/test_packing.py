import math
import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    random_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm import jobs, packing, texts, tokens

PIECES_SCHEMA = "doc_id bigint, length bigint"


def tokenizer_path(name):
    return f"{os.environ[jobs.TOKENIZER_FOLDER_VARIABLE]}/{name}"


def count_sequences(packed, capacity):
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sequences = defaultdict(list)
    for row in packed.collect():
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces))
        assert offsets == (0, *accumulate(lengths))[:-1] and sum(lengths) <= capacity
    return len(sequences)


def compute_lower_bound(lengths, capacity):
    weights = packing.dual_feasible_function(
        np.bincount(lengths, minlength=capacity + 1)
    )
    return packing.lower_bound(np.array(lengths), weights)


def brute_force_min_bins(lengths, capacity, bin_loads=()):
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    options = [
        (*bin_loads[:i], load + first, *bin_loads[i + 1 :])
        for i, load in enumerate((*bin_loads, 0))
    ]
    return min(
        brute_force_min_bins(rest, capacity, option)
        for option in options
        if max(option) <= capacity
    )


@pytest.mark.parametrize("name", [jobs.TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, name):
    monkeypatch.setattr(texts, "SLICE_BYTES", 200)
    monkeypatch.setattr(tokens, "REMEMBERED_IDS", 300)
    edge_cases = ["It's ΣΟΦΟΣ é ́x İ", "a<|endoftext|>b <|startoftext|>", "    'll '"]
    edge_cases += [
        "J\u030c W\u030a",
        "<|ENDOFTEXT|>",
        "End. END... a.b,c 1.5 x.'s x'S, é. !.,",
    ]
    docs = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *edge_cases * 2,
                " ".join(random_words(random.Random(0), 20_000)),
            ]
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    expected = []
    for doc_id, text in docs.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 401)):
            piece = token_ids[start : start + 401]
            expected.append((doc_id, piece_index, start, len(piece), piece.tobytes()))
    assert_same_rows(
        tokens.tokenize_documents(
            create_documents_df(spark, docs), tokenizer_path(name), 1, 401
        ),
        expected,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=7), st.integers(20, 21))
def test_lower_bound_never_exceeds_optimum(lengths, capacity):
    bound = compute_lower_bound(lengths, capacity)
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= brute_force_min_bins(lengths, capacity)
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert compute_lower_bound([34] * 10, 100) == 5
    assert compute_lower_bound([60] * 4 + [45] * 4, 100) == 6


def test_best_fit_selects_fullest_bin():
    bins, offsets = packing.best_fit_decreasing(np.array([1, 12, 10, 9]), 20)
    assert (bins.tolist(), offsets.tolist()) == ([2, 1, 2, 2], [19, 0, 0, 10])


def test_repacking_across_small_partitions_approaches_lower_bound(spark):
    lengths = np.random.default_rng(0).integers(1, 101, 1500)
    rows = [(n % 7 or None, int(length)) for n, length in enumerate(lengths)]
    packed = packing.pack(
        with_conflicting_columns(create_df(spark, PIECES_SCHEMA, rows)), 100, 100
    )
    assert_same_rows(
        packed.select("doc_id", "length", "key"), [(*row, "theirs") for row in rows]
    )
    n_baseline_bins = sum(
        len(set(packing.best_fit_decreasing(partition, 100)[0]))
        for partition in np.split(lengths, 15)
    )
    bound = compute_lower_bound(lengths, 100)
    assert count_sequences(packed, 100) - bound < (n_baseline_bins - bound) / 2


def test_sequences_are_assembled_in_order(spark):
    rows = [
        (1, 1, bytearray(b"a")),
        (2, 3, bytearray(b"bbb")),
        (3, 2, bytearray(b"cc")),
    ]
    packed = packing.pack(
        spark.createDataFrame(rows, f"{PIECES_SCHEMA}, ids binary"), 4
    )
    assembled = packing.assemble_sequences(packed).drop("sequence_id")
    assert_same_rows(assembled, [(b"bbba", [2, 1], [0, 3]), (b"cc", [3], [0])])


def test_pack_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert packing.pack(create_df(spark, PIECES_SCHEMA, []), 10).collect() == []
    with pytest.raises(Exception, match="between 1 and 10"):
        packing.pack(create_df(spark, PIECES_SCHEMA, [(1, 11)]), 10)
