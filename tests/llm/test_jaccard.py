import random
from collections import Counter
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpora import (
    create_documents_df,
    apply_random_edits,
    lower_ascii,
    assign_doc_ids,
    random_words,
    split_words,
    generate_texts_with_duplicates,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df
from tillworks.llm import fingerprints, jaccard, packets, set_blocks
from tillworks.llm.set_blocks import Block


def shingles(text, size):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force_similar_pairs(texts, size=5, percent=75):
    sets = {doc_id: shingles(text, size) for doc_id, text in texts.items()}
    overlaps = {
        (a, b): len(sets[a] & sets[b]) for a, b in combinations(sorted(sets), 2)
    }
    union_sizes = {
        (a, b): len(sets[a]) + len(sets[b]) - n for (a, b), n in overlaps.items() if n
    }
    return sets, {
        p: overlaps[p] / n
        for p, n in union_sizes.items()
        if 100 * overlaps[p] >= percent * n
    }


def brute_force_components(texts, size=5, percent=75):
    sets, links = brute_force_similar_pairs(texts, size, percent)
    groups = {doc_id: {doc_id} for doc_id in sets}
    degrees = dict.fromkeys(sets, 0)
    for a, b in links:
        degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
        if groups[a] is not groups[b]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(sets[doc_id]), min(groups[doc_id]), degrees[doc_id])
        for doc_id in sets
    ]


def test_near_duplicate_groups_match_brute_force(spark):
    texts = assign_doc_ids(generate_texts_with_duplicates(seed=1))
    result = jaccard.near_duplicate_groups(
        with_conflicting_columns(create_documents_df(spark, texts))
    )
    assert_same_rows(result, brute_force_components(texts))


@pytest.mark.parametrize("size, percent, direct_buckets", [(5, 75, 100), (2, 40, 2)])
def test_finds_all_links_with_small_blocks_salting_and_hot_keys(
    spark, monkeypatch, size, percent, direct_buckets
):
    monkeypatch.setattr(packets, "MAX_DIRECT_BUCKETS", direct_buckets)
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    monkeypatch.setattr(fingerprints, "COMMON_HOLDERS", 8)
    monkeypatch.setattr(fingerprints, "MAX_COMMON", 100)
    texts = assign_doc_ids(generate_texts_with_duplicates(seed=size))
    join = jaccard.JaccardJoin(create_documents_df(spark, texts), size, percent)

    sets, links = brute_force_similar_pairs(texts, size, percent)
    doc_freq = Counter(shingle for doc_set in sets.values() for shingle in doc_set)
    signatures = {
        doc_id: (len(doc_set), {s for s in doc_set if doc_freq[s] > 1})
        for doc_id, doc_set in sets.items()
    }
    set_id_by_doc = {doc_id: doc_id for doc_id in sets}
    set_id_by_doc |= {
        b: a for a, b in sorted(links, reverse=True) if signatures[a] == signatures[b]
    }
    set_ids = set(set_id_by_doc.values())
    assert_same_rows(join.members().select("doc_id", "set_id"), set_id_by_doc.items())
    assert_same_rows(
        join.pairs(),
        [(*p, similarity) for p, similarity in links.items() if {*p} <= set_ids],
    )
    expected = brute_force_components(texts, size, percent)
    assert_same_rows(join.link_counts(), expected)
    assert_same_rows(join.components(), [row[:3] for row in expected])


def test_components_avoid_comparing_all_block_pairs_in_large_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    words = [f"s{n}" for n in range(200)]
    texts = [" ".join(words[:n] + words[n + 1 :]) for n in range(200)] * 2
    join = jaccard.JaccardJoin(create_documents_df(spark, dict(enumerate(texts))))
    with patch.object(join, "_forest", wraps=join._forest) as forest_spy:
        assert join.components().select("component_id").distinct().collect() == [(0,)]
    n_blocks = forest_spy.call_args_list[0].args[0].count()
    assert (
        n_blocks >= 50
        and sum(call.args[1].count() for call in forest_spy.call_args_list)
        < 2 * n_blocks
    )


def test_link_counts_avoid_comparing_all_block_pairs_in_large_group(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 4)
    words = [f"s{n}" for n in range(300)]
    texts = [" ".join(words[:n] + words[n + 1 :]) for n in range(200)] * 2
    join = jaccard.JaccardJoin(create_documents_df(spark, dict(enumerate(texts))))
    with patch.object(join, "_forest", wraps=join._forest) as forest_spy:
        result = (
            join.link_counts().select("component_id", "n_links").distinct().collect()
        )
    assert result == [(0, len(texts) - 1)]
    n_blocks = forest_spy.call_args_list[0].args[0].count()
    assert (
        n_blocks >= 40
        and sum(call.args[1].count() for call in forest_spy.call_args_list)
        < 2 * n_blocks
    )


def test_counts_all_links_between_core_and_non_core_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 6)
    rng = random.Random(4)
    originals = [random_words(rng, length) for length in (150, 220)]
    variants = [
        apply_random_edits(rng, words, rng.randrange(8))
        for words in originals
        for _ in range(200)
    ]
    texts = assign_doc_ids(map(" ".join, variants + variants[::7]))
    join = jaccard.JaccardJoin(create_documents_df(spark, texts))
    with patch.object(join, "_forest", wraps=join._forest) as forest_spy:
        assert_same_rows(join.link_counts(), brute_force_components(texts))
    labels = {
        row.component
        for row in forest_spy.call_args.args[0].select("component").collect()
    }
    assert 0 in labels and len(labels - {0}) >= len(originals)


@pytest.mark.parametrize("percent", [40, 75, 90])
def test_all_core_pairs_meet_similarity_threshold(percent):
    rng = np.random.default_rng(percent)
    noise = rng.random((300, 200)) < rng.uniform(0, 0.3, (300, 1))
    sets = [np.flatnonzero(flips ^ (np.arange(200) < 100)) for flips in noise]
    block = Block.of(
        np.arange(300), np.ones(300, int), np.array([*map(len, sets)]), sets
    )
    assert block.centre().tolist() == list(range(100))
    is_core = set_blocks.in_core(block, block.centre(), percent)
    is_linked, _ = set_blocks.compare_blocks(block, block, percent)
    assert 10 < is_core.sum() < 300 and is_linked[is_core][
        :, is_core
    ].sum() == is_core.sum() * (is_core.sum() - 1)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    rng = random.Random(3)
    short_doc = [f"s{n}" for n in range(104)]
    long_doc = random_words(rng, 150_000)
    texts = [
        short_doc,
        short_doc[:79],
        short_doc[26:],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
        long_doc[:100_000],
    ]
    result = jaccard.near_duplicate_groups(
        create_documents_df(spark, dict(enumerate(map(" ".join, texts))))
    )
    assert_same_rows(
        result.select("doc_id", "component_id"), enumerate([0, 0, 2, 3, 3, 5])
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (1, "A B"),
        (None, "lost"),
        (3, "c"),
        (3, "d"),
        (4, None),
        (5, None),
    ]
    docs = with_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows)
    )
    deduplicated = jaccard.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "A B"), (3, "d"), (4, None), (5, None)],
    )


def test_empty_input_returns_no_groups(spark):
    assert jaccard.near_duplicate_groups(create_documents_df(spark, {})).collect() == []


def test_intersection_sizes_match_brute_force():
    rng = np.random.default_rng(0)
    sets = [
        np.flatnonzero(rng.random(5000) < density)
        for density in rng.uniform(0.01, 0.99, 14)
    ]
    left, right = (
        Block.of(*np.ones((3, len(batch)), int), batch)
        for batch in (sets[:5], sets[5:])
    )
    expected = [[len(np.intersect1d(a, b)) for b in sets[5:]] for a in sets[:5]]
    assert (
        set_blocks.intersection_sizes(left, Block.from_bytes(right.to_bytes())).tolist()
        == expected
    )


def test_candidate_pairs_match_brute_force_size_filter():
    tokens, sizes, max_sizes = np.random.default_rng(1).integers(
        1, [[6], [15], [15]], (3, 300)
    )
    set_ids = np.arange(300)
    batches = set_blocks.candidate_pairs(
        np.array([set_ids, set_ids % 3, tokens, sizes, max_sizes])
    )
    assert {pair for batch in batches for pair in zip(*batch.tolist())} == {
        (a, b)
        for a, b in combinations(range(300), 2)
        if tokens[a] == tokens[b]
        and sizes[a] <= max_sizes[b]
        and sizes[b] <= max_sizes[a]
        if not a % 3 == b % 3 != 0
    }
