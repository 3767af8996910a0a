"""Exact Jaccard similarity self-join on word shingles, using set-relation skipping.

1. Count shingles across the corpus and order them by ascending frequency. Documents with too many
   unique shingles cannot match anything and are pruned. Exact duplicates, and near duplicates that
   differ only in unique shingles, have the same matches and are collapsed into one set.
2. Group similar sets into bounded-size blocks, each delta-encoded against a leader set.
3. Generate candidate block pairs with a positional prefix index.
4. Compare each block with itself and with its candidates. Only the leaders are intersected; all
   other overlaps are derived from that result (see `set_blocks`).

Block assignment affects performance only, never the result. A large near-duplicate cluster spans
many blocks, and tasks emit its links as counts and a spanning forest rather than as pairs. Sets
close to the cluster's centre are not compared, as their distance to it guarantees that they match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillworks.llm import set_blocks
from tillworks.llm.arrays import find_runs, mix64, value_counts
from tillworks.llm.corpus import (
    hash_bucket,
    compute_num_buckets,
    deduplicate_by_id,
    sum_column,
)
from tillworks.llm.fingerprints import BUCKET_RECORDS, BucketEntries, Fingerprints
from tillworks.llm.packets import (
    PACKETS_SCHEMA,
    Exchange,
    from_packets,
    apply_per_bucket,
)
from tillworks.llm.set_blocks import Block
from tillworks.llm.texts import Words
from tillworks.operators.frames import union_all
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import count_by, lookup_join
from tillworks.scratch import materialize_and_clean_up, materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75
# Target sets per block. A block holds fewer if their total token count would exceed BLOCK_TOKENS.
BLOCK_SETS = 512
BLOCK_TOKENS = 512_000
# With this many blocks or more in a family, connecting them first beats comparing all pairs.
SKEW_THRESHOLD_BLOCKS = 8

_CLASS_SHIFT = 56
_BLOCKS_SCHEMA = (
    "block_id long, family long, component long, content binary, entries binary"
)
_CORE_MEMBERS_SCHEMA = "set_id long, copies long, component long"
_SETS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "size": pa.int64(),
        "digest": pa.binary(),
        "family": pa.int64(),
        "tokens": pa.binary(),
    }
)


class JaccardJoin:
    """Links documents (`doc_id`, `text`) whose Jaccard similarity is at least `percent` percent.

    Each document is represented by its distinct `shingle_words`-word shingles over the full text.
    ASCII letters are lowercased and words are compared by 64-bit hash. A shorter text forms a single
    shingle, and a text that is null or has no words matches nothing. Rows with a null id are
    dropped, and duplicate ids are deduplicated by keeping the max text. Other columns are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        percent: int = MIN_SIMILARITY_PERCENT,
    ):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must lie between 1 and 100"
            )
        self._percent = percent
        docs = deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", "text")
        shingles = Fingerprints(docs, partial(_hash_shingles, shingle_words))
        self._sizes = shingles.counts.withColumnRenamed("fingerprints", "n_shingles")
        self._sets = materialize(_build_candidate_sets(shingles, percent))
        self._classes = materialize(
            self._sets.groupBy("digest", "family", "size").agg(
                F.min("doc_id").alias("set_id"), F.count("*").alias("copies")
            )
        )
        self._blocks = self._form_blocks(
            self._classes.withColumn("component", F.lit(0))
        )

    def members(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `set_id`, the min id in its equivalence class.

        Equivalent documents match each other and have the same similarity to every other document.
        """
        sets = self._per_document(self._classes.select("digest", "set_id"))
        return sets.withColumn("set_id", F.coalesce("set_id", "doc_id"))

    def pairs(self) -> DataFrame:
        """Return each matching pair of sets (`set_id` < `other_id`) with its `similarity`."""
        schema = "set_id long, other_id long, similarity double"
        return self._compare(
            self._blocks, self._candidates(self._blocks), _extract_pairs, schema
        )

    def link_counts(self) -> DataFrame:
        """Return the output of `components` plus `n_links`, each document's number of matches.

        The core of a large component is a clique, so its links are counted from its size. Only
        sets outside the core are compared, both with the core and with each other.
        """
        blocks = self._blocks
        forests = self._crowd_forests()
        sets = self._classes.withColumn("clique", F.col("copies"))
        if forests:
            sets = self._by_core(
                _label_large_components(_with_component_id(self._classes, forests[0]))
            )
            blocks = self._form_blocks(sets)
        forest = self._forest(blocks, self._candidates(blocks))
        links = forest.groupBy("set_id").agg(F.sum("links").alias("links"))
        n_links = (F.zeroifnull("links") + F.col("clique") - 1).alias("n_links")
        set_results = _with_component_id(sets, union_all([*forests, forest])).join(
            links, "set_id", "left"
        )
        return self._with_components(set_results, n_links).fillna(0, ["n_links"])

    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, the min id in its component.

        Blocks in a skewed family are first compared with a single head block. The resulting
        components need no internal comparisons, so cost stays linear for large duplicate clusters.
        """
        blocks = self._blocks
        forests = self._crowd_forests()
        if forests:
            blocks = self._form_blocks(
                _label_large_components(_with_component_id(self._classes, forests[0]))
            )
        forests.append(self._forest(blocks, self._candidates(blocks)))
        return self._with_components(
            _with_component_id(self._classes, union_all(forests))
        )

    def _crowd_forests(self) -> list[DataFrame]:
        """Return the links to each family's head block, or an empty list if no family is skewed."""
        heads = self._blocks.groupBy("family").agg(
            F.min("block_id").alias("head"), F.count("*").alias("n")
        )
        if not heads.filter(F.col("n") >= SKEW_THRESHOLD_BLOCKS).count():
            return []
        blocks_with_head = lookup_join(self._blocks, heads, "family")
        is_head = F.col("head") == F.col("block_id")
        star_pairs = blocks_with_head.filter(~is_head).select("head", "block_id")
        head_pairs = self._candidates(blocks_with_head.filter(is_head))
        return [self._forest(self._blocks, head_pairs.union(star_pairs))]

    def _by_core(self, sets: DataFrame) -> DataFrame:
        """Reset `component` to 0 for sets outside the core around its first block's centre.

        Also add `clique`: the core's document count for core sets, otherwise the set's `copies`.
        """
        blocks = self._form_blocks(sets.filter(F.col("component") != 0))
        head_ids = blocks.groupBy("component").agg(F.min("block_id").alias("block_id"))
        heads = blocks.join(head_ids, "block_id", "semi").select("component", "content")
        centres = heads.mapInArrow(_compute_centres, "component long, centre binary")
        blocks_with_centre = lookup_join(
            blocks.select("component", "content"), centres, "component"
        )
        cores = blocks_with_centre.mapInArrow(
            partial(_find_core_members, self._percent), _CORE_MEMBERS_SCHEMA
        )
        cores = materialize(cores)
        clique_sizes = cores.groupBy("component").agg(F.sum("copies").alias("clique"))
        members = lookup_join(cores.drop("copies"), clique_sizes, "component")
        labels = {
            "component": F.zeroifnull("component"),
            "clique": F.coalesce("clique", "copies"),
        }
        labelled = (
            sets.drop("component").join(members, "set_id", "left").withColumns(labels)
        )
        return materialize(labelled)

    def _with_components(
        self, set_results: DataFrame, *extra_cols: Column
    ) -> DataFrame:
        docs = self._per_document(
            set_results.select("digest", "component_id", *extra_cols)
        )
        return docs.withColumn("component_id", F.coalesce("component_id", "doc_id"))

    def _per_document(self, set_results: DataFrame) -> DataFrame:
        doc_results = lookup_join(
            self._sets.select("doc_id", "digest"), set_results, "digest"
        ).drop("digest")
        return self._sizes.join(doc_results, "doc_id", "left")

    def _form_blocks(self, classes: DataFrame) -> DataFrame:
        """Materialize a block per `component` (or `family` if it is 0), splitting large groups."""
        family = F.when(F.col("component") == 0, F.col("family")).otherwise(
            F.col("component")
        )
        classes = classes.withColumn("family", family)
        effective_size = F.greatest("size", F.lit(BLOCK_TOKENS // BLOCK_SETS))
        block_counts = classes.groupBy("family").agg(
            F.ceil(F.sum(effective_size) / BLOCK_TOKENS).alias("parts")
        )
        salt = hash_bucket(F.coalesce("parts", F.lit(1)), "set_id")
        block_key = hash_bucket(1 << _CLASS_SHIFT, "family", "component", salt).alias(
            "block"
        )
        assignments = lookup_join(
            classes, block_counts.filter(F.col("parts") > 1), "family", "left"
        )
        assignments = assignments.select(
            "set_id", "copies", "family", "component", block_key
        )
        sets = self._sets.select(F.col("doc_id").alias("set_id"), "size", "tokens")
        percent = self._percent
        groups = sets.join(assignments, "set_id").groupBy("block")
        return materialize(
            groups.applyInArrow(
                lambda rows: _build_block(rows, percent), _BLOCKS_SCHEMA
            )
        )

    def _candidates(self, blocks: DataFrame) -> DataFrame:
        """Return the pairs of distinct blocks that pass the prefix filter."""
        entry_count = (
            sum_column(self._classes, "size") * (100 - self._percent + 1) // 100
        )
        buckets = compute_num_buckets(blocks.sparkSession, entry_count, BUCKET_RECORDS)
        entries = blocks.select("block_id", "component", "entries")
        exchange = Exchange(buckets, 5)
        emit_entries = partial(_emit_index_entries, exchange, buckets)
        postings = exchange.forwarded(entries.mapInArrow(emit_entries, PACKETS_SCHEMA))
        return apply_per_bucket(
            postings, 5, _find_candidate_pairs, "left_id long, right_id long"
        ).distinct()

    def _forest(self, blocks: DataFrame, pairs: DataFrame) -> DataFrame:
        schema = "set_id long, root long, links long"
        return materialize(
            self._compare(blocks, pairs, _extract_spanning_edges, schema)
        )

    def _compare(
        self,
        blocks: DataFrame,
        pairs: DataFrame,
        report: Callable[..., dict],
        schema: str,
    ) -> DataFrame:
        """Apply `report` to the matches across `pairs` and within blocks whose `component` is 0."""
        contents = blocks.select("block_id", "content")
        left_blocks = contents.toDF("left_id", "left")
        right_blocks = contents.toDF("right_id", "right")
        cross_pairs = pairs.join(left_blocks, "left_id").join(right_blocks, "right_id")
        self_pairs = blocks.filter(F.col("component") == 0).select(
            F.col("content").alias("left")
        )
        tiles = union_all([self_pairs, cross_pairs.select("left", "right")])
        return tiles.mapInArrow(partial(_compare_tiles, report, self._percent), schema)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Materialize `JaccardJoin.link_counts` and clean up the join's intermediate data."""
    return materialize_and_clean_up(
        docs.sparkSession,
        lambda: JaccardJoin(docs, shingle_words, percent).link_counts(),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate cluster, unmodified."""
    components = materialize_and_clean_up(
        docs.sparkSession,
        lambda: JaccardJoin(docs, shingle_words, percent).components(),
    )
    duplicates = components.filter(F.col("doc_id") != F.col("component_id"))
    docs = deduplicate_by_id(docs, "doc_id", "text")
    return docs.join(duplicates, docs["doc_id"] == duplicates["doc_id"], "anti")


def _hash_shingles(
    shingle_words: int, texts: list[bytes]
) -> tuple[np.ndarray, np.ndarray]:
    counts, hashes = Words([text.lower() for text in texts]).grams(shingle_words)
    for doc_hashes in np.split(hashes, np.cumsum(counts)):
        doc_hashes.sort()
    doc_indices = np.repeat(np.arange(len(texts)), counts)
    run_starts, _ = find_runs(doc_indices, hashes)
    return (
        np.bincount(doc_indices[run_starts], minlength=len(texts)),
        hashes[run_starts],
    )


def _encode_by_frequency(shingles: BucketEntries) -> np.ndarray:
    """Encode each shingle as a unique token that sorts by document frequency class."""
    frequency_class = np.where(shingles.common, 127, 3 * np.log2(shingles.holders))
    return frequency_class.astype(np.int64) << _CLASS_SHIFT | shingles.number


def _build_candidate_sets(shingles: Fingerprints, percent: int) -> DataFrame:
    """Return documents that share enough shingles to match, with those shingles encoded as tokens.

    A set's family is the MinHash of its mid-frequency tokens. These exclude both document-specific
    edits and boilerplate, so near duplicates usually get the same family.
    """

    def build_sets(counts: pa.Table, packets: pa.Table) -> pa.Table:
        doc_ids, tokens = from_packets(packets["packet"].to_pylist(), 2)
        order = np.argsort(doc_ids, kind="stable")
        starts, lengths = find_runs(doc_ids[order])
        doc_ids = doc_ids[order[starts]]
        tokens = tokens[order]
        counts = counts.sort_by("doc_id")
        sizes = counts["fingerprints"].to_numpy()[
            np.searchsorted(counts["doc_id"], doc_ids)
        ]
        min_overlaps = set_blocks.min_overlap(sizes, percent)

        rows = []
        for i in np.flatnonzero(lengths >= min_overlaps):
            doc_tokens, _ = value_counts(tokens[starts[i] : starts[i] + lengths[i]])
            content = doc_tokens.astype("<i8").tobytes()
            family = mix64(
                doc_tokens[-min_overlaps[i] :][: 1 + 2 * min_overlaps[i] // 3]
            ).min()
            size = sizes[i] - lengths[i] + len(doc_tokens)
            can_collapse = 100 * len(doc_tokens) >= percent * (
                2 * size - len(doc_tokens)
            )
            key_prefix = np.array(
                [size, can_collapse, 0 if can_collapse else doc_ids[i]]
            ).tobytes()
            values = (
                doc_ids[i],
                size,
                xxhash.xxh128_digest(key_prefix + content),
                family,
                content,
            )
            rows.append(dict(zip(_SETS_SCHEMA.names, values)))
        return pa.Table.from_pylist(rows, _SETS_SCHEMA)

    counts = shingles.counts.select("*", shingles.document_bucket).groupBy("bucket")
    groups = counts.cogroup(shingles.shared(_encode_by_frequency).groupBy("bucket"))
    return groups.applyInArrow(build_sets, from_arrow_schema(_SETS_SCHEMA))


def _with_component_id(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Add each set's `component_id`, based on the connected components of `forest`."""
    roots = connected_components(forest.select("set_id", "root")).toDF("set_id", "root")
    joined = sets.join(roots, "set_id", "left")
    return joined.withColumn("component_id", F.coalesce("root", "set_id")).drop("root")


def _label_large_components(sets: DataFrame) -> DataFrame:
    """Add a `component` label for components larger than `BLOCK_SETS`. All other sets get 0."""
    large_components = count_by(sets, "component_id", name="sets").filter(
        F.col("sets") > BLOCK_SETS
    )
    label = F.when(F.col("sets").isNotNull(), F.xxhash64("component_id")).otherwise(0)
    return materialize(
        lookup_join(sets, large_components, "component_id", "left").withColumn(
            "component", label
        )
    )


def _compute_centres(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        centre = Block.from_bytes(row["content"]).centre().astype("<i8").tobytes()
        yield pa.record_batch({"component": [row["component"]], "centre": [centre]})


def _find_core_members(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        block = Block.from_bytes(row["content"])
        core_mask = set_blocks.in_core(
            block, np.frombuffer(row["centre"], "<i8"), percent
        )
        members = {
            "set_id": block.set_ids[core_mask],
            "copies": block.copies[core_mask],
        }
        yield pa.record_batch(
            members | {"component": np.full(core_mask.sum(), row["component"])}
        )


def _build_block(rows: pa.Table, percent: int) -> pa.Table:
    rows = rows.sort_by("set_id")
    set_ids, copies, sizes = (
        rows[name].to_numpy() for name in ("set_id", "copies", "size")
    )
    sets = [np.frombuffer(tokens, "<i8") for tokens in rows["tokens"].to_pylist()]
    content = Block.of(set_ids, copies, sizes, sets).to_bytes()
    # Block ids increase with size, so the smaller block of each pair is the one that is reshuffled.
    block_id = len(content).bit_length() << _CLASS_SHIFT | rows["block"][0].as_py()
    labels = {name: [rows[name][0].as_py()] for name in ("family", "component")}
    entries = set_blocks.build_index_entries(sizes, sets, percent).tobytes()
    return pa.table(
        {"block_id": [block_id], **labels, "content": [content], "entries": [entries]}
    )


def _emit_index_entries(
    exchange: Exchange, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entry_arrays = [
            np.frombuffer(buffer, "<i8").reshape(3, -1)
            for buffer in batch["entries"].to_pylist()
        ]
        block_keys = [batch[name].to_numpy() for name in ("block_id", "component")]
        block_keys = np.repeat(
            block_keys, [array.shape[1] for array in entry_arrays], axis=1
        )
        entries = np.concatenate(entry_arrays, axis=1)
        yield exchange.send(mix64(entries[0]) % buckets, [*block_keys, *entries])


def _find_candidate_pairs(_: int, entries: np.ndarray) -> Iterator[pa.RecordBatch]:
    for left, right in set_blocks.candidate_pairs(entries):
        yield pa.record_batch({"left_id": left, "right_id": right})


def _compare_tiles(
    report: Callable[..., dict], percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        left = Block.from_bytes(row["left"])
        right = Block.from_bytes(row["right"]) if row["right"] else left
        if right is not left or len(left.set_ids) > 1:
            linked, similarities = set_blocks.compare_blocks(left, right, percent)
            if linked.any():
                yield pa.record_batch(report(left, right, linked, similarities))


def _extract_pairs(
    left: Block, right: Block, linked: np.ndarray, similarities: np.ndarray
) -> dict[str, np.ndarray]:
    rows, columns = np.nonzero(np.triu(linked) if left is right else linked)
    min_ids, max_ids = np.sort([left.set_ids[rows], right.set_ids[columns]], axis=0)
    return {
        "set_id": min_ids,
        "other_id": max_ids,
        "similarity": similarities[rows, columns],
    }


def _extract_spanning_edges(
    left: Block, right: Block, linked: np.ndarray, _: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each linked set's min reachable set id and linked document count within this tile."""
    adjacency = linked | (left.set_ids[:, None] == right.set_ids)
    left_roots, right_roots = set_blocks.propagate_min_ids(
        adjacency, left.set_ids, right.set_ids
    )
    rows = np.array([left.set_ids, left_roots, linked @ right.copies])
    if right is not left:
        rows = np.hstack([rows, [right.set_ids, right_roots, left.copies @ linked]])
    return dict(zip(("set_id", "root", "links"), rows[:, rows[2] > 0]))
