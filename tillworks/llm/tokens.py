"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, compress
from pathlib import Path
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from tillworks.llm.arrays import offsets_from_counts, concat_ranges
from tillworks.llm.texts import Words, encode_texts, split_batches

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
ID_TYPE = np.dtype("<u4")
# A worker clears its word cache once it holds more than this many token ids.
REMEMBERED_IDS = 8 << 20

_WORD_BATCH_SIZE = 32
_PUNCTUATION_PATTERNS = {
    b" .": re.compile(rb"\.(?<=[a-z].)"),
    b" ,": re.compile(rb",(?<=[a-z].)"),
}
# UTF-8 lead bytes of combining accents, some of which compose with only one case of a letter.
_ACCENT_LEAD_BYTES = (b"\xcc", b"\xcd")


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of up to `max_length` ids.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids` (little-endian uint32). `tokenizer_path` points to a `tokenizers` definition file, which
    is read on the driver. A null or empty text produces only `end_id`. Each row is treated as a
    separate document, even if its id is null or duplicated.
    """
    # Workers reuse broadcast values across tasks, so an encoder cached in one is reused too.
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            if "encoder" not in broadcast_state.value:
                broadcast_state.value["encoder"] = _create_encoder(
                    broadcast_state.value["definition"]
                )
            counts, ids = broadcast_state.value["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, np.cumsum(counts), end_id)
            yield _pieces(batch["doc_id"], counts + 1, terminated_ids, max_length)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, PIECES_SCHEMA
    )


def _pieces(
    doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray, max_length: int
) -> pa.RecordBatch:
    piece_counts = -(-counts // max_length)
    doc_idx = np.repeat(np.arange(len(counts)), piece_counts)
    piece_idx = concat_ranges(0, piece_counts)
    lengths = np.minimum(counts[doc_idx] - piece_idx * max_length, max_length)
    piece_bytes = [piece.tobytes() for piece in np.split(ids, np.cumsum(lengths)[:-1])]
    columns = [
        doc_ids.take(doc_idx),
        piece_idx.astype(np.int32),
        piece_idx * max_length,
        lengths,
        piece_bytes,
    ]
    return pa.record_batch(columns, ["doc_id", "piece", "start", "length", "ids"])


def _create_encoder(definition: str) -> _TextEncoder | _WordEncoder:
    """Create a word-level encoder if the tokenizer allows it, otherwise a full-text encoder.

    The tokenizer must ignore case and whitespace and split on periods and commas to qualify.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not (tokenizer.normalizer and tokenizer.pre_tokenizer):
        return _TextEncoder(tokenizer)
    probe = tokenizer.normalizer.normalize_str(
        f" a.b,  c\td\ne\vf\fg\r{ascii_uppercase} "
    )
    pre_tokens = [token for token, _ in tokenizer.pre_tokenizer.pre_tokenize_str(probe)]
    added_tokens = [
        token["content"].encode().lower()
        for token in json.loads(definition)["added_tokens"]
    ]
    has_unsupported_tokens = any(
        token.split() != [token] or token.isalpha() for token in added_tokens
    )
    if has_unsupported_tokens or pre_tokens != [*"a.b,cdefg", ascii_uppercase.lower()]:
        return _TextEncoder(tokenizer)
    return _WordEncoder(tokenizer, added_tokens)


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the flattened token ids."""
        ids = [
            np.array(_ids(self._tokenizer, text), ID_TYPE)
            for text in encode_texts(texts)
        ]
        return np.array([len(text_ids) for text_ids in ids]), np.concatenate(ids)


class _WordEncoder:
    """Encoder that caches token ids per word and runs the tokenizer only on cache misses."""

    def __init__(self, tokenizer: Tokenizer, added_tokens: list[bytes]):
        self._case_matters = (*added_tokens, *_ACCENT_LEAD_BYTES)
        # Words never contain a newline, so a newline token can delimit each word's ids.
        tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        self._tokenizer = tokenizer
        self._break_id = tokenizer.token_to_id("\n")
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token count per text and the flattened token ids."""
        if len(self._ids) > REMEMBERED_IDS:
            self._forget()
        words = Words([self._with_fewer_forms(text) for text in encode_texts(texts)])
        codes, hashes = pd.factorize(words.hashes(), sort=True)
        representative_idx = np.empty(len(hashes), np.int64)
        representative_idx[codes] = np.arange(len(codes))
        is_cache_miss = np.searchsorted(self._known, hashes) == np.searchsorted(
            self._known, hashes, "right"
        )
        if is_cache_miss.any():
            self._learn(
                hashes[is_cache_miss],
                words.passages(representative_idx[is_cache_miss], 1),
            )

        cache_idx = np.searchsorted(self._known, hashes)
        starts = self._starts[cache_idx][codes]
        counts = self._counts[cache_idx][codes]
        token_offsets = offsets_from_counts(counts)
        tokens_per_text = (
            token_offsets[words.firsts + words.counts] - token_offsets[words.firsts]
        )
        return tokens_per_text, self._ids[concat_ranges(starts, counts)]

    def _with_fewer_forms(self, text: bytes) -> bytes:
        """Pre-normalize as the tokenizer would, so "Word," and "word" share a cache entry."""
        lowered = text.lower()
        if any(marker in lowered for marker in self._case_matters):
            return text
        for replacement, pattern in _PUNCTUATION_PATTERNS.items():
            lowered = pattern.sub(replacement, lowered)
        return lowered

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        """Tokenize new words and add them to the cache.

        Words containing only a-z go directly to the model, cutting their cost by two thirds.
        """
        is_plain = np.array([word.isalpha() and word.islower() for word in words])
        tokenize = self._tokenizer.model.tokenize
        other_words = list(compress(words, ~is_plain))
        plain_ids = (
            [*[token.id for token in tokenize(word.decode())], self._break_id]
            for word in compress(words, is_plain)
        )
        other_ids = (
            _ids(
                self._tokenizer,
                b"\n".join(other_words[i : i + _WORD_BATCH_SIZE]) + b"\n",
            )
            for i in range(0, len(other_words), _WORD_BATCH_SIZE)
        )
        ids = np.fromiter(chain.from_iterable(chain(plain_ids, other_ids)), ID_TYPE)
        counts = np.diff(np.flatnonzero(ids == self._break_id), prepend=-1) - 1
        inverse_order = np.argsort(np.argsort(~is_plain, kind="stable"))

        insert_idx = np.searchsorted(self._known, hashes)
        self._known = np.insert(self._known, insert_idx, hashes)
        self._starts = np.insert(
            self._starts,
            insert_idx,
            len(self._ids) + offsets_from_counts(counts)[inverse_order],
        )
        self._counts = np.insert(self._counts, insert_idx, counts[inverse_order])
        self._ids = np.concatenate((self._ids, ids[ids != self._break_id]))

    def _forget(self) -> None:
        self._known = np.empty(0, np.int64)
        self._starts = self._counts = np.empty(0, np.int32)
        self._ids = np.empty(0, ID_TYPE)


def _ids(tokenizer: Tokenizer, text: bytes) -> list[int]:
    texts = [text.decode(errors="replace")]
    return tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
