"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyhouse.llm.columns import sanitize_text
from tallyhouse.llm.words import (
    WordCache,
    dictionary_encode_words,
    cache_per_worker,
    iter_chunk_slices,
    sizes_to_offsets,
)

# Limit the batch size: the tokenizer needs on the order of 100 bytes of memory per input byte.
_ENCODE_BYTES = 2**17


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_tokens: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` for each tokenized piece.

    ``ids`` holds little-endian 32-bit token ids. ``end_id`` is appended to every document, so null
    or empty text yields just that id. Only documents longer than ``max_tokens`` are split, into full
    pieces plus a remainder. Duplicate rows produce duplicate pieces. Other columns are ignored, and
    empty input returns an empty result.

    ``by_word`` encodes each distinct word once, which is several times faster. It gives the same ids
    provided the tokenizer discards whitespace and never uses context across it.
    """
    get_encoder = cache_per_worker(docs.sparkSession, _Encoder(tokenizer_path, by_word))

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"]):
                encoded = get_encoder().encode(batch["text"][chunk_slice])
                yield _cut(batch["doc_id"][chunk_slice], encoded, max_tokens, end_id)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, piece int, start bigint, length bigint, ids binary"
    return docs.select("doc_id", sanitize_text().alias("text")).mapInArrow(
        tokenize_batches, schema
    )


class _Encoder:
    def __init__(self, tokenizer_path: str | Path, by_word: bool):
        self._tokenizer = Tokenizer.from_file(str(tokenizer_path))
        self._cache = WordCache(self._encode_each) if by_word else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._cache is None:
            return self._encode_each(texts)
        words = dictionary_encode_words(pc.ascii_split_whitespace(texts))
        ids_per_word = self._cache.values_of(words.distinct).take(words.numbers)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.bounds), ids_per_word.values
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        # Disable tokenizer threading, since Spark allocates one core to this task.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        token_counts = np.zeros(len(texts), np.int64)
        ids = [np.empty(0, "<u4")]
        for chunk_slice in iter_chunk_slices(texts, _ENCODE_BYTES):
            chunk_texts = texts[chunk_slice].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                chunk_texts, add_special_tokens=False
            )
            chunk_token_ids = [encoding.ids for encoding in encodings]
            token_counts[chunk_slice] = list(map(len, chunk_token_ids))
            ids.append(np.fromiter(chain.from_iterable(chunk_token_ids), "<u4"))
        return pa.ListArray.from_arrays(
            pa.array(sizes_to_offsets(token_counts), pa.int32()), np.concatenate(ids)
        )


def _cut(
    doc_ids: pa.Array, encoded: pa.ListArray, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy()
    ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_id).astype(
        "<u4", copy=False
    )
    token_counts = np.diff(offsets) + 1
    n_pieces = -(-token_counts // max_tokens)
    doc_index = np.repeat(np.arange(len(token_counts)), n_pieces)
    piece_index = np.arange(len(doc_index)) - sizes_to_offsets(n_pieces)[doc_index]
    start = piece_index * max_tokens
    length = np.minimum(token_counts[doc_index] - start, max_tokens)
    byte_offsets = pa.array(sizes_to_offsets(length) * ids.itemsize, pa.int32())
    buffers = [None, byte_offsets.buffers()[1], pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": start,
            "length": length,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_index), buffers),
        }
    )
