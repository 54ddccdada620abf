"""Pretrained tokenizers, loaded on the driver and shipped to the executors."""

from __future__ import annotations

import hashlib
import itertools
import os
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from rowgate.llm.arrays import Ragged
from rowgate.llm.words import WHITE_SPACE, hash_spans

# Larger batches contain more repeated words, which per-word encoding only has to look up once.
ENCODING_PORTION_BYTES = 2 << 20

_MEMO_BYTES = 64 << 20
_MEMO_SLOTS = 1 << 23
_WORDS_PER_CALL = 256
_MARK = "~"
_PROBE = (
    "The quick fox's 's den, 12 3.5% (naïve) \N{COMBINING TILDE}e -- ! 漢字 end".split()
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer loaded from a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

    Encoding matches the library's output for the full text, with no added special tokens, truncation or padding.
    ``version`` is a digest of the file and the library version. ``by_word`` is true if the tokenizer
    discards whitespace and no token spans it, so words can be encoded independently.
    """

    version: str
    size: int
    by_word: bool
    suffix: str
    content: bytes = field(repr=False, compare=False)

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> Vocabulary:
        """Load a tokenizer from an absolute path or relative to ``directory`` (default: ``$TOKENIZER_DIR``)."""
        path = Path(directory or os.environ.get("TOKENIZER_DIR", ""), name)
        if path.suffix not in (".json", ".model"):
            raise ValueError(f"expected a .json or .model tokenizer, not {path.name}")
        content = path.read_bytes()
        if path.suffix == ".json":
            tokenizer = _load_json_tokenizer(content)
            library = tokenizers
            size = max(tokenizer.get_vocab().values()) + 1
            by_word = _supports_per_word_encoding(tokenizer)
        else:
            library = sentencepiece
            size = _load_sentencepiece_model(content).vocab_size()
            by_word = False
        version = hashlib.sha256(
            f"{library.__name__} {library.__version__}\n".encode() + content
        ).hexdigest()
        return cls(version, size, by_word, path.suffix, content)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> Ragged:
        """Encode each text as uint32 token ids, appending ``end_id`` if given. Null text is treated as empty."""
        ids = _encoder(self)(texts)
        if end_id is None:
            return ids
        return Ragged.of_sizes(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.sizes + 1
        )


@lru_cache(maxsize=1)
def _encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], Ragged]:
    """Return an encoder, cached per worker process and single-threaded to match the one core Spark allocates."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if vocabulary.suffix == ".model":
        model = _load_sentencepiece_model(vocabulary.content)
        return lambda texts: _stack(model.encode(_decode_texts(texts), num_threads=1))
    tokenizer = _load_json_tokenizer(vocabulary.content)
    return (
        _CachedWordEncoder(tokenizer).encode
        if vocabulary.by_word
        else lambda texts: _encode_texts(tokenizer, _decode_texts(texts))
    )


class _CachedWordEncoder:
    """A per-word encoder that tokenizes only cache misses. Frequent words dominate a corpus, so most lookups hit."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._mark = _encode_texts(tokenizer, [_MARK]).values
        self._forget()

    def encode(self, texts: pa.Array) -> Ragged:
        words = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        cache_indices = self._places_of(dict_encoded.dictionary)
        ids = Ragged.from_binary(
            self._ids.take(cache_indices).take(dict_encoded.indices), np.uint32
        )
        return Ragged(ids.values, ids.offsets[words.offsets.to_numpy()])

    def _forget(self) -> None:
        self._place_by_slot = np.zeros(_MEMO_SLOTS, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def _places_of(self, words: pa.Array) -> np.ndarray:
        """Return cache indices for distinct words, inserting misses. Hash slots can collide, so words are compared."""
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        word_bytes = Ragged.from_binary(words)
        slots = (
            hash_spans(
                word_bytes.values.tobytes(), word_bytes.offsets[:-1], word_bytes.sizes
            )
            % _MEMO_SLOTS
        )
        cache_indices = self._place_by_slot[slots]
        misses = np.flatnonzero(
            pc.not_equal(self._words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )
        )
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        word_batches = itertools.batched(_decode_texts(new_words), _WORDS_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._ask(batch).to_binary() for batch in word_batches)]
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._place_by_slot[slots[misses]] = cache_indices[misses]
        return cache_indices

    def _ask(self, words: tuple[str, ...]) -> Ragged:
        """Encode words as one delimited string for speed, or separately if a word also produces the delimiter's id."""
        if len(self._mark) == 1:
            ids = _encode_texts(
                self._tokenizer, [f" {_MARK} ".join([*words, ""])]
            ).values
            delimiter_indices = np.flatnonzero(ids == self._mark)
            if len(delimiter_indices) == len(words):
                return Ragged.of_sizes(
                    np.delete(ids, delimiter_indices),
                    np.diff(delimiter_indices, prepend=-1) - 1,
                )
        return _encode_texts(self._tokenizer, list(words))


def _load_json_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    tokenizer = tokenizers.Tokenizer.from_str(content.decode("utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _load_sentencepiece_model(content: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def _supports_per_word_encoding(tokenizer: tokenizers.Tokenizer) -> bool:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if any(
        token.content.split() != [token.content]
        for token in tokenizer.get_added_tokens_decoder().values()
    ):
        return False
    per_word_ids = [token for word in _PROBE for token in encode(word)]
    separators = [*WHITE_SPACE.decode(), "  ", "\n\n", " \r\n"]
    return all(
        encode(sep.join(_PROBE)) == encode(sep.join(["", *_PROBE, ""])) == per_word_ids
        for sep in separators
    )


def _encode_texts(tokenizer: tokenizers.Tokenizer, texts: list[str]) -> Ragged:
    return _stack(
        [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]
    )


def _stack(rows: list[list[int]]) -> Ragged:
    return Ragged.of_sizes(
        np.fromiter(itertools.chain.from_iterable(rows), np.uint32),
        [len(row) for row in rows],
    )


def _decode_texts(texts: pa.Array) -> list[str]:
    encoded = (
        texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [text.decode("utf-8", "replace") for text in encoded]
