"""Encode full texts as token IDs using a vocabulary file from the `tokenizers` library."""

import os
import string
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from tillhouse.llm.tasks import lengths_to_offsets, cache_per_worker
from tillhouse.storage.location import Location

TOKEN_DTYPE = np.dtype("<u4")
# A worker clears its cache of words and their token IDs once it exceeds this size.
MEMORY_BYTES = 24 << 20
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 64

# Byte classes used to detect word boundaries. In UTF-8, all non-ASCII whitespace starts with
# C2 (two-byte sequences) or with E1, E2 or E3 (three-byte sequences).
_OTHER, _SPACE, _LETTER, _PUNCTUATION, _TWO_BYTE_START, _THREE_BYTE_START = range(6)
_CHAR_CLASSES = {
    **dict.fromkeys(string.whitespace.encode(), _SPACE),
    **dict.fromkeys(string.ascii_letters.encode(), _LETTER),
    **dict.fromkeys(string.punctuation.encode(), _PUNCTUATION),
    **dict.fromkeys(b"\xc2", _TWO_BYTE_START),
    **dict.fromkeys(b"\xe1\xe2\xe3", _THREE_BYTE_START),
}
_CHAR_CLASS_TABLE = bytes(_CHAR_CLASSES.get(byte, _OTHER) for byte in range(256))


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str, end_id: int
) -> Callable[[], "Encoder"]:
    """Read and broadcast the vocabulary file, and return a function that tasks call to get an `Encoder`."""
    return cache_per_worker(
        spark, Encoder, Location(spark, tokenizer_path).read_text(), end_id
    )


class Encoder:
    """Encodes texts and appends `end_id` to each.

    No other special tokens are added, and special token strings in the input are treated as plain text.

    Byte-level BPE never merges across word boundaries, so with such a vocabulary each distinct word
    is tokenized once and its token IDs are cached. This produces identical output several times faster.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        # Each task has one core, so tokenizer threads would only add contention.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._by_words = self._stops_at_words()
        vocab = self._tokenizer.get_vocab()
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.zeros(max(vocab.values()) + 1, np.int64)
        self._token_bytes[list(vocab.values())] = list(map(len, vocab))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null `texts`, returning a flat array of token IDs and each text's offsets into it."""
        ids, offsets = (
            self._word_by_word(texts) if self._by_words else self._tokenize(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _stops_at_words(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and None not in map(model.token_to_id, pre_tokenizer.alphabet())
            and self._tokenizer.normalizer is None
            and all(
                token.special
                for token in self._tokenizer.get_added_tokens_decoder().values()
            )
        )

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.empty(0, TOKEN_DTYPE)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), TOKEN_DTYPE))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(ids), lengths_to_offsets(lengths)

    def _word_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        buffer, text_offsets = _to_buffer_and_offsets(texts)
        is_boundary = _find_word_boundaries(buffer)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        dict_encoded = _to_binary_array(buffer, word_offsets).dictionary_encode()
        cache_indices = self._remember(dict_encoded.dictionary)
        ids, id_offsets = _to_buffer_and_offsets(
            self._ids.take(cache_indices).take(dict_encoded.indices)
        )
        return (
            np.frombuffer(ids, TOKEN_DTYPE),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize,
        )

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct `words`, tokenizing and caching any misses."""
        if self._words.nbytes + self._ids.nbytes > MEMORY_BYTES:
            self._forget()
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._tokenize_words(new_words)])
        return cache_indices

    def _tokenize_words(self, words: pa.Array) -> pa.Array:
        """Return the token IDs of each word as bytes.

        The tokenizer's per-text overhead exceeds the cost of encoding a word. Words that are guaranteed
        not to merge are therefore concatenated, and the resulting IDs are split using token byte lengths.
        """
        buffer, word_offsets = _to_buffer_and_offsets(words)
        is_text_boundary = ~_find_word_boundaries(buffer)[word_offsets]
        is_text_boundary[::_WORDS_PER_TEXT] = is_text_boundary[-1] = True
        ids, _ = self._tokenize(
            _to_binary_array(buffer, word_offsets[is_text_boundary]).cast(
                pa.large_string()
            )
        )
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), word_offsets
        )
        return _to_binary_array(pa.py_buffer(ids), id_offsets * TOKEN_DTYPE.itemsize)

    def _forget(self) -> None:
        self._words = self._ids = pa.array([], pa.large_binary())


def _to_buffer_and_offsets(values: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return the bytes of `values` as one contiguous buffer, along with each value's offsets into it."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[values.offset :][
        : len(values) + 1
    ]
    return data_buffer[offsets[0] : offsets[-1]], offsets - offsets[0]


def _to_binary_array(buffer: pa.Buffer, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), buffer]
    )


def _find_word_boundaries(buffer: pa.Buffer) -> np.ndarray:
    """Return a mask of the byte offsets at which the byte-level pre-tokenizer is guaranteed to split.

    These are at the start of a whitespace run, and where punctuation follows a letter.
    """
    char_classes = np.frombuffer(
        buffer.to_pybytes().translate(_CHAR_CLASS_TABLE), np.uint8
    )
    can_end_word = char_classes != _SPACE
    can_end_word[1:] &= char_classes[:-1] != _TWO_BYTE_START
    can_end_word[2:] &= char_classes[:-2] != _THREE_BYTE_START
    is_boundary = np.zeros(len(char_classes) + 1, bool)
    is_boundary[1:-1] = can_end_word[:-1] & (char_classes[1:] == _SPACE) | (
        char_classes[:-1] == _LETTER
    ) & (char_classes[1:] == _PUNCTUATION)
    return is_boundary
