"""Encode texts as token ids using an existing ``tokenizers`` vocabulary file."""

import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from locusflow.llm.batches import split_batches_by_bytes, sizes_to_offsets

_MAX_REMEMBERED_WORDS = 1 << 19
_MAX_CACHED_STEMS = 1 << 14
_MAX_BATCH_BYTES = 1 << 16

# Most words consist of Latin-1 letters with optional trailing punctuation.
_PLAIN_WORD = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:;?]*)")
_PROBE_TEXT = "The  naïve Élan,\tit's\n12 o'clock?! (ΣΟΦΟΣ) 日本語."


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition that is serialized with each task, so executors need no file."""

    definition: str
    # Set this if the tokenizer discards whitespace, never merges across it, and splits letters from
    # trailing punctuation. Each task then caches the token ids of frequent words, which gives the
    # same result several times faster.
    wordwise: bool = False

    @classmethod
    def from_file(cls, path: str, wordwise: bool = False) -> "Vocabulary":
        """Load a ``tokenizer.json`` file, validating ``wordwise`` against a sample text."""
        vocabulary = cls(Path(path).read_text(encoding="utf-8"), wordwise)
        encoder = Encoder(vocabulary)
        if encoder.encode(pa.array([_PROBE_TEXT]))[0].tobytes() != encoder.ids_of_text(
            _PROBE_TEXT
        ):
            raise ValueError(f"{path} does not tokenize word by word")
        return vocabulary


def _pack_ids(ids: list[int]) -> bytes:
    """Pack ids into bytes to avoid the garbage collection overhead of millions of small lists."""
    return array("I", ids).tobytes()


def _tokenize(strings: pa.Array, encode_fn: Callable[[str], bytes]) -> pa.ListArray:
    chunks = [pa.array([], pa.list_(pa.uint32()))]
    for batch in split_batches_by_bytes(
        [pa.record_batch({"text": strings})], limit=_MAX_BATCH_BYTES
    ):
        packed_ids = list(map(encode_fn, batch["text"].to_numpy(zero_copy_only=False)))
        flat_ids = np.frombuffer(b"".join(packed_ids), np.uint32)
        offsets = sizes_to_offsets(list(map(len, packed_ids))) // flat_ids.itemsize
        chunks.append(pa.ListArray.from_arrays(offsets, flat_ids))
    return pa.concat_arrays(chunks)


class Encoder:
    """Tokenizes the texts of one task, without special tokens or truncation."""

    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = vocabulary.wordwise
        self._spelling = [self._as_model_sees(chr(code)) for code in range(256)]
        tokenize = self._tokenizer.model.tokenize
        memoize = lru_cache(_MAX_CACHED_STEMS)
        self._merge = memoize(
            lambda segment: _pack_ids([token.id for token in tokenize(segment)])
        )
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))

    def _as_model_sees(self, character: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = (
            normalizer.normalize_str(character) if normalizer is not None else character
        )
        if pre_tokenizer is None:
            return text
        return "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(text))

    def ids_of_text(self, text: str) -> bytes:
        """Return the packed ids of one text. Unlike the batch API, this starts no extra threads."""
        return _pack_ids(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _ids_of_word(self, word: str) -> bytes:
        """Encode one word. Plain words go directly to the model, which is three times as fast."""
        if plain_match := _PLAIN_WORD.fullmatch(word):
            return self._merge(plain_match[1].translate(self._spelling)) + self._merge(
                plain_match[2]
            )
        return self.ids_of_text(word)

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if len(self._words) > _MAX_REMEMBERED_WORDS:
            # Frequent words tend to appear early, so keep the older half of the cache.
            older_half = slice(_MAX_REMEMBERED_WORDS // 2)
            self._words, self._word_ids = (
                self._words[older_half],
                self._word_ids[older_half],
            )
        # Build the hash table from the batch's words, which are far fewer than the cached words.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        new_words = distinct_words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, _tokenize(new_words, self._ids_of_word)]
        )
        return self._word_ids.take(cache_indices)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null is treated as empty."""
        texts = texts.cast(pa.string()).fill_null("")
        if not self._wordwise:
            ids = _tokenize(texts, self.ids_of_text)
            return ids.values.to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        return (
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )
