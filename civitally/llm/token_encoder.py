"""Text encoding with the ``tokenizers`` library, using a cache to avoid re-encoding repeated words."""

import json
import re
import struct
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from civitally.llm.arrays import to_list_array, lengths_to_offsets
from civitally.llm.texts import to_binary_array

_CACHED_WORDS, _CACHED_WORD_BYTES = 350_000, 32

# The UTF-8 lead byte and continuation bytes that encode accented Latin-1 letters.
_LATIN_LEAD = 0xC3
_LATIN_TAILS = bytes(tail for tail in range(0x80, 0xC0) if chr(tail + 0x40).isalpha())

# An optional space followed by letters, which a byte-level pre-tokenizer never splits.
_SINGLE_PRETOKEN_PATTERN = re.compile(
    b" ?(?:[A-Za-z]++|%c[%b])++" % (_LATIN_LEAD, _LATIN_TAILS)
)

# Byte-level vocabularies map bytes that aren't visible Latin-1 characters to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SYMBOLS = [
    0x100 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    for byte in range(256)
]


class TokenEncoder:
    """Encodes texts to the same token IDs as the library, as little-endian bytes and without adding special tokens.

    A byte-level pre-tokenizer ends a word wherever whitespace or punctuation follows a letter or digit, with no
    further lookahead. For such tokenizers, texts are split at those boundaries and each segment's IDs are cached.
    Other tokenizers receive whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        self._word_enders = _word_enders(json.loads(tokenizer_json))
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        word_offsets = self._cuts(data, text_offsets)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = pa.array(
            self._ids_of(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        ids_per_text = to_list_array(
            np.searchsorted(word_offsets, text_offsets), ids.take(words.indices)
        )
        return pc.binary_join(
            ids_per_text, pa.scalar(b"", pa.large_binary())
        ).to_pylist()

    def _cuts(self, data: bytes, text_offsets: np.ndarray) -> np.ndarray:
        def match_bytes(byte_values) -> np.ndarray:
            return np.frombuffer(
                data.translate(bytes(byte in byte_values for byte in range(256))), bool
            )

        can_end_word = match_bytes(
            [byte for byte in range(128) if chr(byte).isalnum()]
        ).copy()
        can_start_word = can_end_word | match_bytes([_LATIN_LEAD])
        can_end_word[1:] |= (
            match_bytes([_LATIN_LEAD])[:-1] & match_bytes(_LATIN_TAILS)[1:]
        )
        ends_visible_char = can_end_word | match_bytes(range(0x21, 0x7F))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_end_word[:-1] & match_bytes(self._word_enders)[1:]
        is_boundary[1:-1] |= (
            ends_visible_char[:-1] & match_bytes(self._word_enders & set(b" \n"))[1:]
        )
        # Unlike a space, a single newline is not merged with the following word.
        is_boundary[2:-1] |= (
            ends_visible_char[:-2]
            & match_bytes(self._word_enders & set(b"\n"))[1:-1]
            & can_start_word[2:]
        )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: np.ndarray) -> list[bytes]:
        return [self._known.get(word) or self._learn(word) for word in words]

    def _learn(self, word: bytes) -> bytes:
        if self._word_enders and _SINGLE_PRETOKEN_PATTERN.fullmatch(word):
            # Fast path: calling the model directly takes less than half the time of the full tokenizer pipeline.
            ids = [
                token.id
                for token in self._model.tokenize(
                    word.decode("latin-1").translate(_BYTE_SYMBOLS)
                )
            ]
        else:
            ids = self._tokenizer.encode(
                word.decode(errors="replace"), add_special_tokens=False
            ).ids
        packed = struct.pack(f"<{len(ids)}{self.dtype.char}", *ids)
        if len(self._known) < _CACHED_WORDS and len(word) <= _CACHED_WORD_BYTES:
            self._known[word] = packed
        return packed


def _word_enders(config: dict) -> set[int]:
    """Return the delimiter bytes before which texts can safely be split, excluding any that occur in added tokens."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens") or []
    is_splittable = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (
            pre_tokenizer.get("add_prefix_space")
            or config.get("normalizer")
            or config["model"].get("dropout")
        )
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
    )
    return (
        set(b" \n,.:;!?)")
        - set("".join(token["content"] for token in added_tokens).encode())
        if is_splittable
        else set()
    )
