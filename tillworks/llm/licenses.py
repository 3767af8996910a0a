"""Detect license names and notices using a positional index of their rarest words.

Spark computes the document frequency of each template word. Each key phrase is indexed by its
words with the highest inverse document frequency, along with their positions in the phrase. The
scan intersects those words' postings to find candidate start positions, then verifies that the
phrase matches exactly. A template matches when all its key phrases occur near their expected
offsets and enough of its other words appear around them. Frequencies affect performance only,
never the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillworks.llm.arrays import value_counts
from tillworks.llm.corpus import with_struct_fields
from tillworks.llm.license_templates import TEMPLATES
from tillworks.llm.texts import Words, encode_texts, split_batches, text_slices

INDEXED_WORDS_PER_PHRASE = 2
# Max word offset allowed for insertions or deletions, and min fraction of words that must match.
MAX_SHIFT = 6
MIN_SCORE = 0.75

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_MATCH_TYPE = pa.struct(
    {
        "template": pa.int32(),
        "label": pa.string(),
        "word": pa.int64(),
        "score": pa.float64(),
    }
)
_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "licenses": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class _Template:
    """A template encoded as vocabulary ids, with the word positions of its key phrases."""

    label: str
    words: np.ndarray
    phrases: list[np.ndarray]


def detect_licenses(
    docs: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Scan each row's full `text` and add `n_words` and a `licenses` array of matches.

    Templates are (label, text) pairs with key phrases in braces. Each match contains the template
    index, its `label`, the zero-based `word` offset of its first key phrase, and a `score`, the
    fraction of template words found. Words are runs of ASCII letters, digits and non-ASCII
    characters, with A-Z lowercased. Null text is treated as empty. Rows are scanned independently,
    including duplicates, and existing `n_words` and `licenses` columns are overwritten.
    """
    vocabulary: dict[bytes, int] = {}
    compiled = [_compile_template(label, text, vocabulary) for label, text in templates]
    vocabulary_array = pa.array(list(vocabulary), pa.large_binary())
    frequencies = _document_frequencies(docs, vocabulary_array)

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def find_licenses(texts: pa.Array) -> pa.Array:
        results = []
        for chunk in text_slices(texts):
            corpus = _EncodedCorpus(texts[chunk], vocabulary_array)
            chunk_results = [
                {"n_words": count, "licenses": []}
                for count in corpus.words.counts.tolist()
            ]
            for template_id, template in enumerate(compiled):
                for doc_index, word_offset, score in corpus.matches(
                    template, frequencies
                ):
                    chunk_results[doc_index]["licenses"].append(
                        (template_id, template.label, word_offset, score)
                    )
            results += chunk_results
        return pa.array(results, _RESULT_TYPE)

    return with_struct_fields(docs, find_licenses("text"))


def _compile_template(label: str, text: str, vocabulary: dict[bytes, int]) -> _Template:
    segments = Words(re.split(b"[{}]", text.encode().lower()), _SEPARATORS)
    phrases = [
        start + np.arange(n)
        for start, n in zip(segments.firsts[1::2], segments.counts[1::2])
    ]
    if not phrases or not all(map(len, phrases)):
        raise ValueError(
            f"the template for {label} needs key phrases with words in them"
        )
    word_ids = [
        vocabulary.setdefault(word, len(vocabulary))
        for word in segments.strings().to_pylist()
    ]
    return _Template(label, np.array(word_ids), phrases)


def _document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the number of documents that contain each vocabulary word."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in split_batches(batches):
            counts += np.bincount(
                _EncodedCorpus(batch["text"], vocabulary).distinct(), None, len(counts)
            )
        yield pa.record_batch({"word": np.arange(len(counts)), "documents": counts})

    partial_counts = docs.select("text").mapInArrow(
        count_documents, "word long, documents long"
    )
    totals = dict(partial_counts.groupBy("word").sum("documents").collect())
    return np.array([totals.get(word_id, 0) for word_id in range(len(vocabulary))])


class _EncodedCorpus:
    """A batch of texts encoded as a flat array of word ids, with -1 for out-of-vocabulary words."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        self.words = Words([text.lower() for text in encode_texts(texts)], _SEPARATORS)
        self._numbers = (
            pc.index_in(self.words.strings(), vocabulary).fill_null(-1).to_numpy()
        )
        positions = np.flatnonzero(self._numbers >= 0)
        self._places = positions[np.argsort(self._numbers[positions], kind="stable")]
        self._bounds = np.searchsorted(
            self._numbers[self._places], np.arange(len(vocabulary) + 1)
        )

    def distinct(self) -> np.ndarray:
        """Return each vocabulary id once per document that contains it."""
        stride = len(self._bounds)
        return (
            value_counts(
                self._file(self._places) * stride + self._numbers[self._places]
            )[0]
            % stride
        )

    def matches(
        self, template: _Template, frequencies: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (document index, word offset, score) for each match of the template."""
        anchors, *other_origins = (
            self._origins(template, p, frequencies) for p in template.phrases
        )
        starts = anchors + template.phrases[0][0]
        doc_indices = self._file(starts)
        doc_starts = self.words.firsts[doc_indices]
        doc_ends = doc_starts + self.words.counts[doc_indices]

        def occurs_in_window(positions: np.ndarray, template_offset: int) -> np.ndarray:
            window_starts = np.maximum(
                anchors + template_offset - MAX_SHIFT, doc_starts
            )
            window_ends = np.minimum(
                anchors + template_offset + MAX_SHIFT + 1, doc_ends
            )
            return np.searchsorted(positions, window_starts) < np.searchsorted(
                positions, window_ends
            )

        if len(anchors):
            word_hits = [
                occurs_in_window(self._of(word_id), offset)
                for offset, word_id in enumerate(template.words)
            ]
            scores = np.mean(word_hits, axis=0)
            is_match = scores >= MIN_SCORE
            for phrase, origins in zip(template.phrases[1:], other_origins):
                is_match &= occurs_in_window(origins + phrase[0], phrase[0])
            yield from zip(
                *(
                    column[is_match].tolist()
                    for column in (doc_indices, starts - doc_starts, scores)
                )
            )

    def _origins(
        self, template: _Template, phrase: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Return the template start position implied by each occurrence of the key phrase."""
        rarest_offsets = phrase[
            np.argsort(frequencies[template.words[phrase]])[:INDEXED_WORDS_PER_PHRASE]
        ]
        origins = reduce(
            np.intersect1d, (self._of(template.words[i]) - i for i in rarest_offsets)
        )
        origins = origins[
            (origins + phrase[0] >= 0) & (origins + phrase[-1] < len(self._numbers))
        ]
        is_exact_match = (
            self._numbers[origins[:, None] + phrase] == template.words[phrase]
        ).all(1)
        in_same_doc = self._file(origins + phrase[0]) == self._file(
            origins + phrase[-1]
        )
        return origins[is_exact_match & in_same_doc]

    def _of(self, word_id: int) -> np.ndarray:
        """Return a word's postings list: its positions in ascending order."""
        return self._places[self._bounds[word_id] : self._bounds[word_id + 1]]

    def _file(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.firsts, positions, "right") - 1
