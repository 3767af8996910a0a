import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    create_documents_df,
    assign_doc_ids,
    random_words,
    split_words,
    generate_texts_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm import fingerprints, packets, substrings
from tillworks.llm.fm_index import FMIndex, WaveletTree


def brute_force_substring_dedup(texts, window=13):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        words = split_words(texts[doc_id])
        ngrams = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed_positions = {
            i + j
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for j in range(window)
        }
        results[doc_id] = (
            len(words),
            len(removed_positions),
            [w for i, w in enumerate(words) if i not in removed_positions],
        )
        seen.update(ngrams)
    return results


def digest(cleaned_df):
    return {
        r.doc_id: (r.n_words, r.n_removed, split_words(r.text))
        for r in cleaned_df.collect()
    }


def test_span_removal_matches_brute_force(spark):
    texts = assign_doc_ids(generate_texts_with_duplicates(seed=1))
    cleaned_df = substrings.remove_repeated_spans(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert digest(cleaned_df) == brute_force_substring_dedup(texts)
    assert cleaned_df.first()["spans"] == cleaned_df.first()["a.b"] == "theirs"


@pytest.mark.parametrize("window", [13, 2])
def test_sharding_and_skew_handling_do_not_change_results(spark, monkeypatch, window):
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", 2)
    monkeypatch.setattr(fingerprints, "COMMON_HOLDERS", 12)
    monkeypatch.setattr(fingerprints, "MAX_COMMON", 40)
    texts = assign_doc_ids(generate_texts_with_duplicates(seed=window))
    cleaned_df = substrings.remove_repeated_spans(
        create_documents_df(spark, texts), window, shard_words=900
    )
    assert digest(cleaned_df) == brute_force_substring_dedup(texts, window)


def test_finds_repeated_span_at_end_of_long_document(spark):
    words = random_words(random.Random(2), 200_000)
    docs_df = create_documents_df(spark, {1: " ".join(words[-60:]), 2: " ".join(words)})
    assert_same_rows(substrings.find_repeated_spans(docs_df), [(2, 199_940, 200_000)])


def test_preserves_whitespace_and_handles_nulls_and_duplicate_rows(spark):
    rows = [
        (1, " a b c "),
        (1, " a b c "),
        (2, "x\ty a b c\nz  z a b c q"),
        (3, "a b\nc"),
        (4, None),
        (None, "a b c"),
    ]
    cleaned_df = substrings.remove_repeated_spans(
        create_df(spark, "doc_id bigint, text string", rows), 3
    )
    expected = [
        (1, " a b c ", 3, 0),
        (2, "x\ty\nz  z q", 11, 6),
        (3, "", 3, 3),
        (4, None, 0, 0),
    ]
    assert_same_rows(cleaned_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        substrings.remove_repeated_spans(create_documents_df(spark, {})).collect() == []
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.integers(0, 40).map(lambda n: n * n // 70), min_size=1, max_size=200)
)
def test_wavelet_tree_rank_matches_prefix_counts(values):
    symbols, ends = np.indices((max(values) + 1, len(values) + 1)).reshape(2, -1)
    ranks = WaveletTree(np.array(values)).rank(symbols, ends[None])[0]
    assert ranks.tolist() == [
        values[:end].count(symbol) for symbol, end in zip(symbols, ends)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 3), st.text("123", min_size=1, max_size=25)),
        min_size=1,
    ),
    st.integers(1, 8),
)
def test_matching_statistics_agree_with_brute_force(passages, max_match_length):
    text = np.array(
        [int(symbol) for _, passage in passages for symbol in passage + "0"]
    )
    doc_ids = np.array([doc_id for doc_id, passage in passages for _ in passage + "0"])

    def get_longest_match_length(doc_id, suffix):
        earlier_passages = [
            passage for other_id, passage in passages if other_id < doc_id
        ]
        return sum(
            any(suffix[:n] in p for p in earlier_passages)
            for n in range(1, len(suffix[:max_match_length]) + 1)
        )

    expected = [
        get_longest_match_length(doc_id, p[i:])
        for doc_id, p in passages
        for i in range(len(p) + 1)
    ]
    assert (
        FMIndex(text, doc_ids, max_match_length)
        .matching_statistics(text, doc_ids)
        .tolist()
        == expected
    )
