"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram is encoded by binding (multiplying) its
letter vectors, each rotated by its position, and a text by bundling (summing) its trigram vectors.
A language's prototype is the bundle of all its training text. Each document is assigned the
language whose prototype has the highest cosine similarity to the document's vector.

Trigrams are weighted by the square root of their count so that frequent ones do not dominate.
Weights are integers, which makes the sums independent of how the rows are partitioned.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import offsets_from_counts, mix64, value_counts
from tillworks.llm.corpus import with_struct_fields
from tillworks.llm.texts import decode_texts, split_batches, text_slices

UNDETERMINED = "und"
DIMENSIONS = 2048
# Prototypes are broadcast, so cap the label count. More labels than this cannot all be languages.
MAX_LANGUAGES = 2000

_LETTER_BITS = 21
_CHARACTERS_PER_BATCH = 1 << 19
_TRIGRAMS_PER_BATCH = 512
_WEIGHT_STEPS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language labels sorted by code point, each with an L2-normalized prototype vector.

    `letters` contains every letter seen in training, lowercased.
    """

    languages: list[str]
    prototypes: np.ndarray
    letters: frozenset[str]


def train(docs: DataFrame, dimensions: int = DIMENSIONS) -> LanguageModel:
    """Train one prototype per `lang` on the full `text` of its rows.

    Rows with a null language or no letters are ignored, and duplicate rows are counted each time.
    Trigram counts are pre-aggregated map-side, so a dominant language does not become a hot key.
    """
    if dimensions % 64 or dimensions < 192:
        raise ValueError("dimensions must be a multiple of 64, and at least 192")

    def bundle_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            grams = batch["gram"].to_numpy()
            counts = batch["count"].to_numpy()
            bag = _TrigramBag(
                grams, np.arange(len(grams)), labels.indices.to_numpy(), counts
            )
            vectors = bag.bundles(len(labels.dictionary), dimensions).astype(np.int64)
            yield pa.record_batch({"lang": labels.dictionary, "vector": list(vectors)})

    trigram_counts = (
        docs.filter(F.col("lang").isNotNull())
        .select(F.col("lang").cast("string"), "text")
        .mapInArrow(_count_trigrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .persist()
    )
    try:
        rows = (
            trigram_counts.mapInArrow(
                bundle_trigrams, "lang string, vector array<long>"
            )
            .select("lang", F.posexplode("vector"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("value"))
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "value")))["value"])
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        )
        middle_letter = F.shiftright("gram", _LETTER_BITS) % (1 << _LETTER_BITS)
        code_points = trigram_counts.select(middle_letter).distinct().collect()
    finally:
        trigram_counts.unpersist()
    if len(rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    vectors = np.array([vector for _, vector in rows], float).reshape(-1, dimensions)
    letters = frozenset(
        filter(str.isalpha, (chr(code_point) for (code_point,) in code_points))
    )
    return LanguageModel(
        [language for language, _ in rows], _l2_normalize(vectors), letters
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its cosine similarity `score` (0 to 1), based only on the full `text`.

    Texts that are null or have no letters get `und` and 0, as do all texts if the model is empty.
    Ties resolve to the first language. Existing columns with these names are overwritten.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def get_majority_language(docs: DataFrame, model: LanguageModel) -> str | None:
    """Return the most frequent `lang` known to the model, or None. Ties are broken by name."""
    labels = docs.select(F.col("lang").cast("string")).filter(
        F.col("lang").isin(model.languages)
    )
    most_common = (
        labels.groupBy("lang").count().orderBy(F.desc("count"), "lang").first()
    )
    return most_common.lang if most_common else None


def filter_by_language(
    docs: DataFrame, model: LanguageModel, languages: Sequence[str] | None = None
) -> DataFrame:
    """Return the unmodified rows whose predicted language is in `languages` (default: any).

    Prediction uses the nearest prototype and ignores the row's label, so an unseen language in a
    known alphabet is classified as the closest trained one. Texts with no known letters are dropped.
    There is no similarity threshold, as scores for clean text fall as its language gains trigrams.
    An empty model keeps every text that contains a letter.
    """
    if unknown := sorted(set(languages or ()) - set(model.languages)):
        raise ValueError(f"the model has not learned {', '.join(unknown)}")
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    letters = docs.sparkSession.sparkContext.broadcast(model.letters)

    @F.arrow_udf("boolean")
    def has_known_letter(texts: pa.Array) -> pa.Array:
        lowercased = (
            map(_lower, text)
            for chunk in text_slices(texts)
            for text in decode_texts(texts[chunk])
        )
        return pa.array(
            [not letters.value.isdisjoint(text) for text in lowercased], pa.bool_()
        )

    condition = has_known_letter("text")
    if languages is not None:
        condition &= _predict_language(docs, model)["lang_pred"].isin(list(languages))
    return docs.filter(condition)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    labels = np.array([*model.languages, UNDETERMINED], object)
    prototypes = docs.sparkSession.sparkContext.broadcast(model.prototypes)

    @F.arrow_udf("lang_pred string, score double")
    def find_nearest_language(texts: pa.Array) -> pa.Array:
        label_ids = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        if len(prototypes.value):
            for chunk in text_slices(texts):
                label_ids[chunk], scores[chunk] = _find_nearest_prototype(
                    decode_texts(texts[chunk]), prototypes.value
                )
        columns = [pa.array(labels[label_ids], pa.string()), pa.array(scores)]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

    return find_nearest_language("text")


@dataclass(frozen=True)
class _TrigramBag:
    """Sparse trigram counts per group (a document or a language), sorted by `slots`.

    Trigram `grams[slots[i]]` occurs `counts[i]` times in group `owners[i]`.
    """

    grams: np.ndarray
    slots: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: list[str], group_ids: np.ndarray) -> _TrigramBag:
        """Count trigrams per group, processing the texts in bounded-size chunks."""
        joined = " ".join(["", *texts, ""])
        offsets = offsets_from_counts(np.array([len(text) + 1 for text in texts]))
        partial_counts = [
            _extract_trigrams(
                joined[start : start + _CHARACTERS_PER_BATCH + 2],
                offsets - start,
                group_ids,
            )
            for start in range(0, len(joined), _CHARACTERS_PER_BATCH)
        ]
        grams, gram_groups, counts = map(np.concatenate, zip(*partial_counts))
        gram_ids, unique_grams = pd.factorize(grams)
        pair_keys, inverse = np.unique(
            gram_ids * len(group_ids) + gram_groups, return_inverse=True
        )
        counts = np.bincount(inverse, counts).astype(np.int64)
        return cls(unique_grams, *np.divmod(pair_keys, len(group_ids)), counts)

    def bundles(self, num_groups: int, dimensions: int) -> np.ndarray:
        """Return the weighted sum of trigram vectors for each group."""
        weights = np.rint(_WEIGHT_STEPS * np.sqrt(self.counts))
        exact_dtype = (
            np.float32
            if weights.max(initial=0) * _TRIGRAMS_PER_BATCH < 2**24
            else np.float64
        )
        negative_sums = np.zeros((num_groups, dimensions))
        for start in range(0, len(self.grams), _TRIGRAMS_PER_BATCH):
            sign_bits = _encode_trigrams(
                self.grams[start : start + _TRIGRAMS_PER_BATCH], dimensions
            )
            chunk = slice(*np.searchsorted(self.slots, [start, start + len(sign_bits)]))
            rows, group_ids = pd.factorize(self.owners[chunk])
            weight_matrix = np.zeros((len(group_ids), len(sign_bits)), exact_dtype)
            weight_matrix[rows, self.slots[chunk] - start] = weights[chunk]
            negative_sums[group_ids] += weight_matrix @ sign_bits.astype(exact_dtype)
        return (
            np.bincount(self.owners, weights, num_groups)[:, None] - 2 * negative_sums
        )


def _extract_trigrams(
    chunk: str, offsets: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the lowercased trigrams centred on interior letters, with group ids and counts."""
    code_points = np.frombuffer(chunk.encode("utf-32-le"), "<i4")
    lowercase_table = np.bincount(code_points)
    for code_point in np.flatnonzero(lowercase_table).tolist():
        is_word_char = unicodedata.category(chr(code_point))[0] in "LM"
        lowercase_table[code_point] = (
            ord(_lower(chr(code_point))) if is_word_char else 0
        )
    letters = lowercase_table[code_points]
    positions = np.flatnonzero(letters[1:-1] > 0)
    grams = (
        letters[:-2] | letters[1:-1] << _LETTER_BITS | letters[2:] << 2 * _LETTER_BITS
    )
    gram_ids, unique_grams = pd.factorize(grams[positions], size_hint=1 << 14)
    gram_groups = np.repeat(group_ids, np.diff(np.searchsorted(positions, offsets)))
    pair_keys, counts = value_counts(gram_ids * len(group_ids) + gram_groups)
    return unique_grams[pair_keys // len(group_ids)], pair_keys % len(group_ids), counts


def _lower(character: str) -> str:
    return character.lower()[0]


def _encode_trigrams(grams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode trigrams as sign-bit vectors, so that multiplication reduces to XOR."""
    lanes = np.arange(dimensions // 64)
    packed_bits = np.zeros((len(grams), len(lanes)), np.int64)
    for position in range(3):
        letters = grams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        packed_bits ^= np.roll(mix64(mix64(letters)[:, None] + lanes), position, axis=1)
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        labels = batch["lang"].dictionary_encode()
        bag = _TrigramBag.of(decode_texts(batch["text"]), labels.indices.to_numpy())
        languages = labels.dictionary.take(bag.owners)
        yield pa.record_batch(
            {"lang": languages, "gram": bag.grams[bag.slots], "count": bag.counts}
        )


def _find_nearest_prototype(
    texts: list[str], prototypes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's nearest prototype index and cosine similarity (-1 and 0 if no letters)."""
    vectors = _TrigramBag.of(texts, np.arange(len(texts))).bundles(
        len(texts), prototypes.shape[1]
    )
    similarities = (_l2_normalize(vectors) @ prototypes.T).round(9)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    return (
        np.where(has_letter, similarities.argmax(1), -1),
        similarities.max(1).clip(0, 1) * has_letter,
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
