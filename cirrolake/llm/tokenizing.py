"""Batch tokenization that encodes each distinct word only once when the tokenizer allows it."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from cirrolake.llm.words import TokenizedTexts, as_numpy

ID_TYPE = np.dtype("<u4")
MAX_CACHE_SIZE = 1_000_000

# A plain word is Latin-1 letters, which Unicode normalization leaves unchanged, plus optional trailing punctuation.
_PLAIN_LETTERS = "".join(
    filter(str.islower, map(chr, [*range(0x80), *range(0xC0, 0x100)]))
)
_PLAIN_WORD_PATTERN = f"^[A-Z{_PLAIN_LETTERS}]+[[:punct:]]*$"
_PROBE_TEXTS = [
    "  The cat's 12 Über-CATS,\tsat.\r\n\nthe end!? (Café) café. 猫 ",
    f"The {_PLAIN_LETTERS}",
    *(f"the{mark}{mark}" for mark in string.punctuation),
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return a tokenizer's path in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts with a ``tokenizers`` definition, returning token ids as little-endian 32-bit integers.

    A tokenizer that drops whitespace, lowercases and splits words from punctuation encodes each word
    independently of its context. Probe texts check for this property; if it does not hold, the
    encoder falls back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = pa.table(
            {"word": pa.array([], pa.string()), "ids": pa.array([], pa.binary())}
        )
        self._model_letters = {
            ord(letter): self._as_model_sees(letter) for letter in _PLAIN_LETTERS
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe_texts = pa.array([*_PROBE_TEXTS, *added_tokens])
        self.works_by_word = self._by_word(probe_texts) == self._whole(probe_texts)

    def encode(self, texts: pa.Array) -> list[bytes]:
        return self._by_word(texts) if self.works_by_word else self._whole(texts)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _as_model_sees(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        words = TokenizedTexts.of(texts)
        vocabulary = words.vocabulary.cast(pa.string())
        is_plain = pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        lowercased = pc.ascii_lower(vocabulary)
        base_words = pc.if_else(
            is_plain, pc.ascii_rtrim(lowercased, string.punctuation), vocabulary
        )
        trailing_punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(lowercased, _PLAIN_LETTERS), ""
        )
        part_ids = self._remembered_ids(
            pa.concat_arrays([base_words, trailing_punctuation])
        )
        ids = pc.binary_join_element_wise(
            part_ids[: len(base_words)], part_ids[len(base_words) :], b""
        )
        offsets = np.append(0, np.cumsum(words.counts()))
        return pc.binary_join(
            pa.LargeListArray.from_arrays(offsets, ids.take(words.codes)), b""
        ).to_pylist()

    def _remembered_ids(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, caching them for the task's later batches until the cache is full."""
        distinct_words = words.unique()
        cache_hits = self._known.filter(pc.is_in(self._known["word"], distinct_words))
        cache_misses = distinct_words.filter(
            pc.invert(pc.is_in(distinct_words, cache_hits["word"]))
        )
        new_entries = pa.table(
            {"word": cache_misses, "ids": self._encode_words(cache_misses)}
        )
        if len(self._known) < MAX_CACHE_SIZE:
            self._known = pa.concat_tables([self._known, new_entries])
        lookup = pa.concat_tables([cache_hits, new_entries]).combine_chunks()
        return lookup["ids"].take(pc.index_in(words, lookup["word"])).combine_chunks()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, passing those with only plain letters directly to the model, which is four times faster."""
        tokenize = self._tokenizer.model.tokenize
        ids = []
        offsets = [0]
        only_letters = pc.match_substring_regex(words, f"^[{_PLAIN_LETTERS}]+$")
        for word, use_fast_path in zip(
            as_numpy(words), as_numpy(only_letters).tolist()
        ):
            if use_fast_path:
                ids += [
                    token.id for token in tokenize(word.translate(self._model_letters))
                ]
            else:
                ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        buffers = np.array(offsets, np.int32) * ID_TYPE.itemsize, np.array(ids, ID_TYPE)
        return pa.Array.from_buffers(
            pa.binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )
