"""Token ids from a ``tokenizers`` file, computed once for each distinct word."""

import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from widesift.llm.words import WordCache, as_numpy, split_at_boundaries

TOKENIZER_FILE = "word_bpe_49k.json"
ID_TYPE = np.dtype("<u4")

_VALIDATION_TEXT = (
    "  It's a Test,of\tWORDS.\r\n\nAnd  Größe: 12.5%... isn't it?! é x\x0b\x0cy "
)


class WordTokenizer:
    """Caching tokenizer that matches full-text encoding, without adding special tokens.

    A tokenizer that discards whitespace and case encodes each word independently, so a per-word
    cache is many times faster. This is checked on a sample text; if the outputs differ, encoding
    falls back to full texts.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = WordCache(self._encode_words)
        self._cuts = np.zeros((256, 256), bool)
        self._cuts[:, list(string.whitespace.encode())] = True
        self._cuts[np.ix_(list(string.ascii_letters.encode()), list(b".,:;!?"))] = True
        self._by_word = self._encode_by_word(pa.array([_VALIDATION_TEXT])) == [
            self._encode_whole(_VALIDATION_TEXT)
        ]

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as ``ID_TYPE``."""
        if self._by_word:
            return self._encode_by_word(texts)
        return list(map(self._encode_whole, as_numpy(texts)))

    def _encode_by_word(self, texts: pa.Array) -> list[bytes]:
        words = split_at_boundaries(texts, self._cuts)
        return as_numpy(words.joined(self._words(words.distinct))).tolist()

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            stripped = word.lstrip(string.whitespace)
            if stripped.isascii() and stripped.isalpha():
                yield array(
                    "I", [token.id for token in tokenize(stripped.lower())]
                ).tobytes()
            else:
                yield self._encode_whole(word)

    def _encode_whole(self, text: str) -> bytes:
        return array(
            "I", self._tokenizer.encode(text, add_special_tokens=False).ids
        ).tobytes()
