"""Encode text to token ids with a ``tokenizers`` file, caching the ids of each word."""

import json
import re
import struct
from string import ascii_lowercase

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from humpyard.llm.batches import evict_if_full

_WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_LENGTH = 48

# Normalizers and pre-tokenizers of word-level BPE vocabularies, as serialized in tokenizer files.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters unchanged by normalization, and a pattern for a word of them plus trailing punctuation.
_PLAIN_LETTERS = ascii_lowercase + "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_PLAIN_WORD_PATTERN = re.compile(f"([{_PLAIN_LETTERS}]+)([.,;:!?]*)")


class TextEncoder:
    """Encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A word-level vocabulary is case-insensitive, and its tokens never span whitespace or a boundary
    between a letter and punctuation. Texts can therefore be encoded by concatenating cached
    per-word ids, which is many times faster. Any other tokenizer encodes each text in full.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = (config["normalizer"] or {}).get(
            "normalizers"
        ) == _WORD_NORMALIZERS and (config["pre_tokenizer"] or {}).get(
            "pretokenizers"
        ) == _WORD_PRE_TOKENIZERS
        self._markers = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        self._words = _WordIdCache(self._tokenizer)

    def encode(self, text: bytes) -> bytes:
        """Encode UTF-8 text to token ids, packed as little-endian 32-bit integers."""
        lowered = text.lower()
        if not self._by_word or any(
            added_token in lowered for added_token in self._markers
        ):
            return _encode(self._tokenizer, text)
        return b"".join(map(self._words.__getitem__, lowered.split()))


class _WordIdCache(dict):
    """Lazy cache of token ids by lowercased word. Plain words are passed directly to the model."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._segment = tokenizer.model.tokenize
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in _PLAIN_LETTERS
        }

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = _pack_ids([token.id for token in self._segment(word.decode())])
        elif not (
            plain_match := _PLAIN_WORD_PATTERN.fullmatch(word.decode(errors="replace"))
        ):
            ids = _encode(self._tokenizer, word)
        elif punctuation_length := len(plain_match[2]):
            ids = self[word[:-punctuation_length]] + self[word[-punctuation_length:]]
        else:
            ids = _pack_ids(
                [
                    token.id
                    for token in self._segment(plain_match[1].translate(self._spelling))
                ]
            )
        if len(self) >= _WORD_CACHE_SIZE:
            evict_if_full(self, _WORD_CACHE_SIZE)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _encode(tokenizer: Tokenizer, text: bytes) -> bytes:
    texts = [text.decode(errors="replace")]
    return _pack_ids(
        tokenizer.encode_batch_fast(texts, add_special_tokens=False)[0].ids
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
