import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tallyhouse.llm.words import WordCache, iter_chunk_slices


@pytest.mark.parametrize("max_bytes, n_computed", [(2**20, 4), (1, 5)])
def test_word_is_recomputed_only_after_cache_overflow(max_bytes, n_computed):
    computed_words = []

    def to_upper(words: pa.Array) -> pa.Array:
        computed_words.extend(words.to_pylist())
        return pc.utf8_upper(words)

    cache = WordCache(to_upper, max_bytes)
    for words in (["a", "b"], ["c", "b"], ["", "a", "c"], []):
        actual = cache.values_of(pa.array(words, pa.string()))
        assert actual.to_pylist() == [word.upper() for word in words]
    assert len(computed_words) == n_computed


@pytest.mark.parametrize("texts", [[], [""], ["", "a" * 500, "", "b", *["cc"] * 100]])
def test_chunks_cover_every_text_exactly_once(texts):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in iter_chunk_slices(pa.array(texts, pa.string()), 20)
    ]
    assert sum(chunks, []) == texts
    assert all(chunk and len("".join(chunk[:-1])) <= 20 for chunk in chunks)
