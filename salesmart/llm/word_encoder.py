"""Encode text with the `tokenizers` library, caching token ids per word."""

from __future__ import annotations

import string
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Covers mixed case, trailing punctuation and every kind of ASCII whitespace.
_PROBE_TEXT = (
    " It's a  Test:\tline ONE.\n\nLine 22,\r\n(é ́Σ)\x0b- Größe?!\x0cthe the end'... "
)
# Latin-1 letters, which no Unicode normalisation form combines with their neighbours.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_MOST_WORDS_IN_MEMORY = 500_000
_WORDS_PER_CALL = 500

# Maps words to their concatenated token ids and offsets (the start of each word, plus the end of the last).
_Segmenter = Callable[[list[str]], tuple[np.ndarray, np.ndarray]]


class WordEncoder:
    """Produces the ids of `Tokenizer.encode(text, add_special_tokens=False)` as little-endian bytes of `id_type`.

    A tokenizer that splits on whitespace and discards it encodes a word the same way in any context, and most words
    in a corpus repeat, so their ids can be cached. If it is also case-insensitive and splits off punctuation, a
    word's variants share one cached stem. A probe text determines which optimisations are safe. If none is, each
    text is passed to the tokenizer unsplit.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocab = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._ends_word = np.zeros(max(vocab.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocab.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        self.id_type = np.dtype("<u2" if len(self._ends_word) <= 1 << 16 else "<u4")
        self._known = {"": b""}
        self._encode = self._fastest_exact_way()

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the serialised token ids of each UTF-8 encoded text."""
        return self._encode(texts)

    def _fastest_exact_way(self) -> Callable[[Sequence[bytes]], list[bytes]]:
        probe = [_PROBE_TEXT.encode()]
        for encode_words in (
            self._by_stem_and_rest,
            partial(self._look_up, segment=self._segment_apart),
        ):
            if self._encode_by_words(encode_words, probe) == self._encode_whole(probe):
                return partial(self._encode_by_words, encode_words)
            self._known = {"": b""}
        return self._encode_whole

    def _encode_whole(self, texts: Sequence[bytes]) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text.decode(), add_special_tokens=False)
            for text in texts
        )
        return [
            np.array(encoding.ids, self.id_type).tobytes() for encoding in encodings
        ]

    @staticmethod
    def _encode_by_words(
        encode_words: Callable[[pa.Array], pa.Array], texts: Sequence[bytes]
    ) -> list[bytes]:
        words = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        dict_encoded = words.flatten().dictionary_encode()
        ids = encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(words.offsets, ids), b""
        ).to_pylist()

    def _by_stem_and_rest(self, words: pa.Array) -> pa.Array:
        """Encode each word's stem and trailing punctuation separately.

        Only words made of letters and optional trailing punctuation have a stem. Other words are encoded unsplit.
        """
        stems = pc.ascii_rtrim(words, string.punctuation)
        suffixes = pc.utf8_ltrim(words, _LETTERS)
        has_stem = pc.equal(
            pc.add(pc.binary_length(stems), pc.binary_length(suffixes)),
            pc.binary_length(words),
        )
        stem_ids = self._look_up(
            pc.if_else(has_stem, pc.ascii_lower(stems), ""), self._segment_together
        )
        remainder_ids = self._look_up(
            pc.if_else(has_stem, suffixes, words), self._segment_apart
        )
        return pc.binary_join_element_wise(stem_ids, remainder_ids, b"")

    def _look_up(self, words: pa.Array, segment: _Segmenter) -> pa.Array:
        """Return each word's serialised token ids, encoding cache misses with `segment`.

        The cache has no eviction: frequent words appear early, so words first seen after it fills up are rare.
        """
        dict_encoded = words.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        results = np.array(list(map(self._known.get, distinct_words)), object)
        miss_indices = np.flatnonzero(np.equal(results, None))
        for batch_start in range(0, len(miss_indices), _WORDS_PER_CALL):
            batch_indices = miss_indices[batch_start : batch_start + _WORDS_PER_CALL]
            ids, token_offsets = segment(distinct_words[batch_indices].tolist())
            serialised, byte_offsets = (
                ids.tobytes(),
                (token_offsets * self.id_type.itemsize).tolist(),
            )
            results[batch_indices] = np.array(
                [serialised[start:end] for start, end in pairwise(byte_offsets)], object
            )
            if len(self._known) < _MOST_WORDS_IN_MEMORY:
                self._known.update(
                    zip(
                        distinct_words[batch_indices],
                        results[batch_indices],
                        strict=True,
                    )
                )
        return pa.array(results, pa.binary()).take(dict_encoded.indices)

    def _segment_apart(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, self.id_type), np.searchsorted(
            encoding.word_ids, np.arange(len(words) + 1)
        )

    def _segment_together(self, stems: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the stems as one space-separated string, which is twice as fast.

        Splitting the ids by stem requires one end-of-word token per stem; otherwise fall back to `_segment_apart`.
        """
        (encoding,) = self._tokenizer.encode_batch_fast(
            [" ".join(stems)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, self.id_type)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            (ids, np.append(0, end_offsets))
            if len(end_offsets) == len(stems)
            else self._segment_apart(stems)
        )


@lru_cache(maxsize=1)
def word_encoder(definition: str) -> WordEncoder:
    """Return the encoder for a tokenizer's JSON. Each Python worker reuses it and its word cache across tasks."""
    return WordEncoder(definition)
