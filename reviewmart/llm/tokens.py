"""Encode texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path
from threading import Timer

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from reviewmart.llm.arrays import lengths_to_offsets
from reviewmart.llm.ragged import RaggedArray

ID_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 700_000
# Python workers are reused across jobs, so evict the tokenizer after this idle timeout to free memory.
_IDLE_SECONDS = 5
# Bytes that cannot start a Unicode whitespace character in UTF-8.
_IS_VISIBLE_BYTE = ~np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


@dataclass(frozen=True)
class Encoder:
    """A serializable tokenizer definition and end-of-document token id for use on executors.

    If ``specials_as_text`` is set, special tokens that appear in the input are encoded as plain text.
    """

    definition: str = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def load(
        cls,
        file_name: str,
        end_id: int,
        directory: str | None = None,
        specials_as_text: bool = False,
    ) -> Encoder:
        """Load a tokenizer file from ``directory``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
        return cls(path.read_text(encoding="utf-8"), end_id, specials_as_text)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text without truncation and append ``end_id``. Nulls are treated as empty strings."""
        with _get_worker_tokenizer(self.definition, self.specials_as_text) as tokenizer:
            ids = tokenizer.encode(texts)
        terminated_ids = np.insert(ids.values, ids.offsets[1:], self.end_id)
        return RaggedArray(terminated_ids, lengths_to_offsets(ids.lengths + 1))


class _WordCachingTokenizer:
    """Tokenizer wrapper that caches token ids per word when doing so cannot change the output.

    Byte-level tokens never span the boundaries from :meth:`_cuts`, so the text between two
    boundaries encodes to the same ids in any context. Other tokenizers bypass the cache and
    encode whole texts.
    """

    def __init__(self, definition: str, specials_as_text: bool) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.encode_special_tokens = specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._cuts_are_safe = (
            tokenizer.normalizer is None
            and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        self._specials = [token.content for token in added_tokens]
        # A byte-level vocabulary represents each byte of a token as one character.
        self._token_bytes = np.zeros(max(tokenizer.get_vocab().values()) + 1, np.int64)
        for token, token_id in tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        self._known: dict[bytes, bytes] = {}
        self._release: Timer | None = None

    def __enter__(self) -> _WordCachingTokenizer:
        if self._release:
            self._release.cancel()
        return self

    def __exit__(self, *_: object) -> None:
        self._release = Timer(_IDLE_SECONDS, _get_worker_tokenizer.cache_clear)
        self._release.daemon = True
        self._release.start()

    def encode(self, texts: pa.Array) -> RaggedArray:
        text_bytes = RaggedArray.from_arrow(texts)
        content = text_bytes.values.tobytes()
        if not self._cuts_are_safe or any(
            special.encode() in content for special in self._specials
        ):
            return self._ask_library(texts.fill_null("").to_pylist())
        boundaries = self._cuts(text_bytes)
        words = (
            RaggedArray(text_bytes.values, boundaries).to_arrow().dictionary_encode()
        )
        ids = RaggedArray.from_arrow(
            self._ids_of(words.dictionary).take(words.indices), ID_TYPE
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
        )

    @staticmethod
    def _cuts(text_bytes: RaggedArray) -> np.ndarray:
        """Return the byte offsets at which texts can safely be split into words.

        Splits fall at text boundaries, before a space or on both sides of a newline when a visible
        character follows, and between an ASCII letter and a following comma or period.
        """
        current_bytes = text_bytes.values[:-1]
        next_bytes = text_bytes.values[1:]
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[text_bytes.offsets] = True
        space_idx = np.flatnonzero(
            (current_bytes == ord(" ")) | (current_bytes == ord("\n"))
        )
        space_idx = space_idx[
            _IS_VISIBLE_BYTE[next_bytes[space_idx]] & ~is_boundary[space_idx + 1]
        ]
        before_punct_idx = np.flatnonzero(
            (next_bytes == ord(",")) | (next_bytes == ord("."))
        )
        is_boundary[space_idx] = True
        is_boundary[space_idx[current_bytes[space_idx] == ord("\n")] + 1] = True
        is_boundary[
            before_punct_idx[_IS_ASCII_LETTER[current_bytes[before_punct_idx]]] + 1
        ] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        # Evict in LIFO order, since frequent words tend to be cached first.
        while len(self._known) > _WORD_CACHE_SIZE:
            self._known.popitem()
        words = distinct_words.to_numpy(zero_copy_only=False)
        ids = pa.array(map(self._known.get, words), pa.binary(), size=len(words))
        cache_misses = words[ids.is_null().to_numpy(zero_copy_only=False)].tolist()
        self._learn(cache_misses)
        return pc.replace_with_mask(
            ids,
            ids.is_null(),
            pa.array(map(self._known.get, cache_misses), pa.binary()),
        )

    def _learn(self, words: list[bytes]) -> None:
        """Encode and cache new words, concatenating those that start at a safe boundary to reduce call overhead."""
        joinable, standalone = [], []
        for word in words:
            (
                joinable if word[:1] == b" " and word[1:2].isalpha() else standalone
            ).append(word)
        chunks = [
            b"".join(joinable[start : start + 64])
            for start in range(0, len(joinable), 64)
        ]
        ids = self._ask_library(
            [chunk.decode() for chunk in chunks + standalone]
        ).values
        words = joinable + standalone
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        encoded = RaggedArray(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        )
        self._known.update(
            zip(words, encoded.to_arrow().to_numpy(zero_copy_only=False))
        )

    def _ask_library(self, texts: list[str]) -> RaggedArray:
        id_lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        offsets = lengths_to_offsets(
            np.fromiter(map(len, id_lists), np.int64, len(id_lists))
        )
        return RaggedArray(
            np.fromiter(chain.from_iterable(id_lists), ID_TYPE, offsets[-1]), offsets
        )


@lru_cache(maxsize=1)
def _get_worker_tokenizer(
    definition: str, specials_as_text: bool
) -> _WordCachingTokenizer:
    # Spark allocates one core per task, but tokenizers uses all cores by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _WordCachingTokenizer(definition, specials_as_text)
