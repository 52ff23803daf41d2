"""Tokenization with a `tokenizers` file, caching token ids for each distinct word."""

import os
import re
import string
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cuffline.llm import arrays
from cuffline.llm.batches import split_words

REMEMBERED_WORDS = 1_000_000
ID_BYTES = 4
LATIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Synthetic text to detect whether a tokenizer is sensitive to case or surrounding whitespace.
PROBE_TEXT = (
    " It's  a\tTEST,\n\nisn't it?!\r\n 12 345 (Größe) Été. unforeseeably ́e 東京 ... "
)


def read_tokenizer_file(name: str) -> bytes:
    """Read a tokenizer file. Relative paths are resolved against TOKENIZER_DIR."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), name).read_bytes()


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer, without adding special tokens.

    If the tokenizer ignores case and whitespace and splits letters from punctuation, a text's ids
    are the concatenated ids of its words and their trailing punctuation. These recur so often that
    caching their ids is many times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, content: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered: dict[str, bytes] = {}
        letters = filter(LATIN_WORD.fullmatch, map(chr, range(256)))
        self._spelling = {
            ord(letter): self._as_the_model_sees(letter) for letter in letters
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([PROBE_TEXT])
        self.works_by_word = all(map(_is_never_split, added_tokens)) and np.array_equal(
            self._by_word(probe)[1], self._whole(probe)[1]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets and flattened token ids of the texts. A null text has no ids."""
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _as_the_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        parts = (
            pre_tokenizer.pre_tokenize_str(letter)
            if pre_tokenizer
            else [(letter, None)]
        )
        return "".join(part for part, _ in parts)

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return _flatten_lists(self._tokenize(texts.fill_null("").to_pylist()))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts.cast(pa.string()))
        stems = pc.ascii_rtrim(words.vocabulary, string.punctuation)
        is_latin = pc.match_substring_regex(stems, f"^{LATIN_WORD.pattern}$")
        normalized = pc.if_else(
            is_latin, pc.ascii_lower(words.vocabulary), words.vocabulary
        )
        starts, data = arrays.from_binary(normalized)
        split_offsets = np.repeat(starts, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(
            pc.if_else(is_latin, stems, normalized)
        ).to_numpy()
        word_parts = (
            arrays.to_binary(split_offsets, data)
            .view(pa.large_string())
            .dictionary_encode()
        )

        encoded_parts = self._recall(
            word_parts.dictionary.to_numpy(zero_copy_only=False)
        )
        offsets, packed_ids = arrays.from_binary(encoded_parts.take(word_parts.indices))
        offsets, packed_ids = arrays.from_binary(
            arrays.to_binary(offsets[::2], packed_ids).take(words.codes)
        )
        return offsets[words.offsets] // ID_BYTES, packed_ids.view(np.int32)

    def _recall(self, words: np.ndarray) -> pa.Array:
        """Return each word's token ids as packed bytes, tokenizing on a cache miss."""
        cache = self._remembered
        if len(cache) > REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            for word in list(islice(cache, REMEMBERED_WORDS // 2, None)):
                del cache[word]
        packed_ids = np.fromiter(map(cache.get, words), object, len(words))
        misses = np.flatnonzero(np.equal(packed_ids, None))
        self._learn(words[misses].tolist())
        packed_ids[misses] = np.fromiter(
            map(cache.get, words[misses]), object, len(misses)
        )
        return pa.array(packed_ids, pa.large_binary())

    def _learn(self, words: list[str]) -> None:
        """Tokenize words and cache their ids.

        Words of Latin letters are normalized letter by letter and passed directly to the model.
        """
        latin_words = []
        other_words = []
        model = self._tokenizer.model
        for word in words:
            (latin_words if LATIN_WORD.fullmatch(word) else other_words).append(word)
        normalized = (word.translate(self._spelling) for word in latin_words)
        id_lists = [[token.id for token in model.tokenize(word)] for word in normalized]
        offsets, ids = _flatten_lists(id_lists + self._tokenize(other_words))
        packed_ids = arrays.to_binary(offsets * ID_BYTES, ids).to_numpy(
            zero_copy_only=False
        )
        self._remembered.update(zip(latin_words + other_words, packed_ids))

    def _tokenize(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _is_never_split(token: str) -> bool:
    """Return whether word-level encoding always passes an added token to the tokenizer intact."""
    stem = token.rstrip(string.punctuation)
    return token.split() == [token] and bool(stem) and not LATIN_WORD.fullmatch(stem)


def _flatten_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.fromiter(map(len, lists), np.int64, len(lists))
    return arrays.lengths_to_offsets(lengths), np.fromiter(
        chain.from_iterable(lists), np.int32
    )
