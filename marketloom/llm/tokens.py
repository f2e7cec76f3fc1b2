"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library."""

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from marketloom.llm.text import chunk_batches

DEFAULT_VOCABULARY = "word_bpe_49k.json"
# Each task caches token ids across chunks for its first N distinct words, which include the frequent ones.
# The cache plus one chunk's new words should stay under 2^20, where Arrow's hash table grows fourfold.
REMEMBERED_WORDS = 850_000
_CHUNK_BYTES = 6 << 20
_TASK_INPUT_BYTES = 128 << 20
_WORDS_PER_CALL = 512
_SPACING_PROBE = " It's  a\ttest,\r\n\x0b\x0cÄ 12 ́x ΟΔΟΣ 's (end) "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialised with each task so that executors don't need a copy of the file.

    With `special_as_text`, special token strings in the input are encoded as ordinary text.
    """

    definition: str
    special_as_text: bool = False

    @classmethod
    def load(
        cls, path: str | None = None, special_as_text: bool = False
    ) -> "Vocabulary":
        """Load a tokenizer JSON file. Defaults to `DEFAULT_VOCABULARY` in $TOKENIZER_DIR."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY),
            encoding="utf-8",
        ) as file:
            return cls(file.read(), special_as_text)

    def encode(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, pa.ListArray]]:
        """Tokenize the `text` column within a task, yielding each chunk of rows with its token ids."""
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = self.special_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        word_encoder = _CachedWordEncoder(tokenizer)
        probe = pa.array([_SPACING_PROBE])
        ignores_whitespace = word_encoder.encode(probe).equals(
            _encode_full_texts(tokenizer, probe)
        )
        for chunk in chunk_batches(batches, _CHUNK_BYTES):
            texts = chunk["text"].cast(pa.string()).fill_null("")
            yield chunk, (
                word_encoder.encode(texts)
                if ignores_whitespace
                else _encode_full_texts(tokenizer, texts)
            )
            pa.default_memory_pool().release_unused()


def coalesce_small_splits(docs: DataFrame) -> DataFrame:
    """Coalesce small input splits to raise the word cache hit rate, without shuffling or leaving cores idle."""
    spark = docs.sparkSession
    split_bytes = spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    num_partitions = docs.rdd.getNumPartitions() * split_bytes // _TASK_INPUT_BYTES
    return docs.coalesce(max(num_partitions, spark.sparkContext.defaultParallelism))


def concat_with_separator(
    ids: pa.ListArray, separator: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate token ids with a separator after each text. Return the flat array and the texts' offsets in it."""
    offsets = ids.offsets.to_numpy().astype(np.int64)
    return np.insert(
        ids.values.to_numpy(), offsets[1:], separator
    ), offsets + np.arange(len(offsets))


def _encode_full_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    ids = (
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in texts.to_pylist()
    )
    return pa.array(ids, pa.list_(pa.int32()))


class _CachedWordEncoder:
    """Caches token ids per distinct word. Results are exact for tokenizers that drop whitespace between words."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        self._words, self._ids = (
            self._words[:REMEMBERED_WORDS],
            self._ids[:REMEMBERED_WORDS],
        )
        words = pc.ascii_split_whitespace(texts)
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words.values]).dictionary_encode()
        self._words = dict_encoded.dictionary
        batch_starts = range(num_cached, len(self._words), _WORDS_PER_CALL)
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(
                    self._look_up(self._words[i : i + _WORDS_PER_CALL])
                    for i in batch_starts
                ),
            ]
        )
        ids_per_word = self._ids.take(dict_encoded.indices[num_cached:])
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), pa.array(encoding.ids, pa.int32())
        )
