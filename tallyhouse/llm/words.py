"""Utilities for batching text within a task so that each distinct word is processed once."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# A task needs about ten times this much memory.
CHUNK_BYTES = 4 * 2**20
# Bytes charged per cached batch, so that empty batches cannot accumulate indefinitely.
_BATCH_OVERHEAD = 2**15


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``n`` is ``distinct[numbers[bounds[n]:bounds[n + 1]]]``."""

    distinct: pa.Array
    numbers: np.ndarray
    bounds: np.ndarray


class WordCache:
    """Cache of ``compute`` results per distinct word, reset when it exceeds ``max_bytes``."""

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._known: list[pa.RecordBatch] = []

    def values_of(self, words: pa.Array) -> pa.Array:
        # Hash the input and probe with the larger cache: the table stays small and only hits copy.
        cached_words = pa.chunked_array(
            [batch["word"] for batch in self._known], words.type
        )
        matches = pc.index_in(cached_words, words)
        hit_indices = matches.drop_null().to_numpy()
        miss_indices = np.setdiff1d(
            np.arange(len(words)), hit_indices, assume_unique=True
        )
        new_words = words.take(miss_indices)
        new_values = self._compute(new_words)
        values = pa.chunked_array(
            [batch["value"] for batch in self._known], new_values.type
        )
        values = pa.concat_arrays(
            [*values.filter(matches.is_valid()).chunks, new_values]
        )
        values = values.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

        self._known.append(pa.record_batch({"word": new_words, "value": new_values}))
        if (
            sum(batch.nbytes + _BATCH_OVERHEAD for batch in self._known)
            > self._max_bytes
        ):
            self._known = [pa.record_batch({"word": words, "value": values})]
        return values


def dictionary_encode_words(split_texts: pa.ListArray) -> EncodedWords:
    encoded = pc.dictionary_encode(split_texts.flatten())
    offsets = sizes_to_offsets(pc.list_value_length(split_texts).to_numpy())
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``, starting at 0 and ending with the total."""
    return np.concatenate([[0], np.cumsum(sizes)])


def iter_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield evenly sized slices of whole texts, exceeding ``max_bytes`` by at most one text."""
    offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    n_chunks = -(-offsets[-1] // max_bytes)
    bounds = np.unique(
        np.searchsorted(offsets, np.linspace(0, offsets[-1], n_chunks + 1))
    ).tolist()
    yield from map(slice, bounds, bounds[1:])
    # Arrow retains freed memory, which would count against the executor while the worker is idle.
    pa.default_memory_pool().release_unused()


def cache_per_worker[T](spark: SparkSession, instance: T) -> Callable[[], T]:
    """Broadcast a fixed-size object and return a getter for a per-worker copy reused by tasks."""
    broadcast = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(instance)})

    def get_instance() -> T:
        if "tool" not in broadcast.value:
            broadcast.value["tool"] = cloudpickle.loads(broadcast.value["pickled"])
        return broadcast.value["tool"]

    return get_instance


def apply_text_udf(
    func: Callable[[pa.Array], np.ndarray], text: Column, dtype: str
) -> Column:
    """Apply ``func`` to non-null text in chunks, returning one ``bigint`` or ``double`` per row."""

    def process_batch(texts: pa.Array) -> pa.Array:
        values = np.empty(len(texts), {"bigint": np.int64, "double": np.float64}[dtype])
        for chunk in iter_chunk_slices(texts):
            values[chunk] = func(texts[chunk])
        return pa.array(values)

    return F.arrow_udf(process_batch, dtype)(text)
