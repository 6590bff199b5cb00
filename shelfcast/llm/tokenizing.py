"""Executor-side tokenization of texts into token ids."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, compress, islice
from pathlib import Path
from string import punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcast.llm.arrays import lengths_to_offsets, concat_ranges
from shelfcast.llm.words import Words

_MAX_CACHED_WORDS = 1_500_000
_WORDS_PER_CALL = 128
_WORD_SEPARATOR = " ^ "

# Latin and Cyrillic letters. Their Unicode normalisation and case mapping do not depend on adjacent letters.
_LETTERS = "".join(
    filter(str.isalpha, map(chr, chain(range(0x250), range(0x400, 0x460))))
)


@dataclass(frozen=True)
class Vocabulary:
    """A JSON-serialized ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``by_word`` if the tokenizer drops whitespace, splits on punctuation and encodes each word independently
    of its context. Tasks then encode each distinct word once, which produces the same ids several times faster.
    """

    definition: str = field(repr=False)
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(cls, path: str | Path, end_id: int, by_word: bool = False) -> Self:
        """Load the tokenizer on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class LetterWordEncoder:
    """Fast path that encodes words made up only of ``letters`` by calling the tokenizer's model directly.

    Normalisation and pre-tokenization take two thirds of tokenization time, but for such words usually reduce to a
    per-character mapping, which is derived by probing the tokenizer. If it does more than that, ``letters`` is empty.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        candidates = {char: "".join(self._pieces(char)) for char in _LETTERS}
        char_map = {
            char: mapped
            for char, mapped in candidates.items()
            if self._pieces(char * 2) == [mapped * 2]
        }
        self._spellings = str.maketrans(char_map)
        probe = "".join([*char_map, *reversed(char_map)])
        has_added_words = any(
            token.content.isalpha()
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        supports_fast_path = not has_added_words and self._pieces(probe) == [
            probe.translate(self._spellings)
        ]
        self.letters = frozenset(char_map if supports_fast_path else ())

    def encode(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each word."""
        tokenize = self._tokenizer.model.tokenize
        encoded = [tokenize(word.translate(self._spellings)) for word in words]
        ids = [token.id for tokens in encoded for token in tokens]
        return np.array(ids, np.int32), np.fromiter(map(len, encoded), np.int64)

    def _pieces(self, text: str) -> list[str]:
        """Normalise and pre-tokenize ``text`` into the pieces passed to the tokenizer's model."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return (
            [piece for piece, _ in pre_tokenizer.pre_tokenize_str(text)]
            if pre_tokenizer is not None
            else [text]
        )


class Encoder:
    """Encodes the texts of one task, using a bounded cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._letter_runs = LetterWordEncoder(self._tokenizer)
        added_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = punctuation.encode().translate(None, added_chars.encode())
        self._divider_ids, _ = self._encode_each([_WORD_SEPARATOR])
        self._forget_words()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and offsets, appending ``end_id`` to each text. Nulls are treated as empty."""
        if self._vocabulary.by_word:
            words = Words(texts, punctuation=self._punctuation)
            codes, distinct_words = words.encode()
            cache_indices = self._remember(distinct_words)
            lengths = self._lengths[cache_indices][codes]
            ids = self._ids[
                concat_ranges(
                    lengths_to_offsets(self._lengths)[cache_indices][codes], lengths
                )
            ]
            offsets = lengths_to_offsets(lengths)[words.offsets]
        else:
            ids, lengths = self._encode_each(_decode_texts(texts))
            offsets = lengths_to_offsets(lengths)
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _remember(self, words: pa.BinaryArray) -> np.ndarray:
        """Return each word's cache index, encoding and caching any misses. The words must be distinct."""
        if len(self._words) > _MAX_CACHED_WORDS:
            self._forget_words()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        uncached_words = _decode_texts(words.take(misses))
        is_letter_word = np.fromiter(
            map(self._letter_runs.letters.issuperset, uncached_words), bool
        )
        encoded = [
            *map(
                self._letter_runs.encode,
                _batch_words(compress(uncached_words, is_letter_word)),
            ),
            *map(
                self._encode_words,
                _batch_words(compress(uncached_words, ~is_letter_word)),
            ),
        ]
        misses = np.concatenate([misses[is_letter_word], misses[~is_letter_word]])
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._words = pa.concat_arrays([self._words, words.take(misses)])
        self._ids, self._lengths = map(
            np.concatenate, zip((self._ids, self._lengths), *encoded, strict=True)
        )
        return cache_indices

    def _forget_words(self) -> None:
        self._words, self._ids, self._lengths = (
            pa.array([], pa.binary()),
            np.empty(0, np.int32),
            np.empty(0, np.int64),
        )

    def _encode_words(self, words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as one joined string for speed, or individually if any word contains the separator."""
        if len(self._divider_ids) == 1:
            ids, _ = self._encode_each([_WORD_SEPARATOR.join(words) + _WORD_SEPARATOR])
            is_separator = ids == self._divider_ids[0]
            if len(ends := np.flatnonzero(is_separator)) == len(words):
                return ids[~is_separator], np.diff(ends, prepend=-1) - 1
        return self._encode_each(words)

    def _encode_each(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and the token count of each text."""
        encoded = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(encoded), np.int32), np.fromiter(
            map(len, encoded), np.int64
        )


def _batch_words(words: Iterator[str]) -> Iterator[list[str]]:
    while batch := list(islice(words, _WORDS_PER_CALL)):
        yield batch


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode(errors="replace") for text in encoded]
