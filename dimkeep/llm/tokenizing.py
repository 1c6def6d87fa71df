"""Encode text with the ``tokenizers`` library, caching the token ids of each distinct word."""

from __future__ import annotations

import json
import re
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dimkeep.llm.arrays import unpack_binary_column
from dimkeep.llm.runtime import VocabularyFile
from dimkeep.llm.word_table import WordTable

# Split pattern for word-level BPE. Like the byte-level BPE pattern, it never looks across a word boundary.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Byte class flags. _SOLID marks the first byte of a character that is guaranteed not to be whitespace.
# _STOP marks a delimiter that ends a run of letters: any ASCII digit or punctuation character.
_SPACE = 1
_LINE_END = 2
_SOLID = 4
_LETTER = 8
_STOP = 16
_ACCENTED_FIRST = 32
_ACCENTED_SECOND = 64
_BYTE_CLASS_PATTERNS = {
    _SPACE: rb"[ \n]",
    _LINE_END: rb"\n",
    _SOLID: rb"[!-~\xc3-\xe0\xe4-\xf4]",
    _LETTER: rb"[A-Za-z]",
    _STOP: rb"[!-@\[-`{-~]",
    _ACCENTED_FIRST: rb"[\xc3-\xc5]",
    _ACCENTED_SECOND: rb"[\x80-\x96\x98-\xb6\xb8-\xbf]",
}
_BYTE_CLASSES = bytes(
    sum(
        flag
        for flag, pattern in _BYTE_CLASS_PATTERNS.items()
        if re.match(pattern, bytes([byte]))
    )
    for byte in range(256)
)

# A plain word consists of precomposed Latin and Cyrillic letters that each lowercase to a single letter.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ſЀ-џ]+")

# Byte-level BPE alphabet: visible bytes map to themselves, the rest to consecutive code points from U+0100.
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
]
_BYTE_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


class Encoder:
    """Caching encoder that exactly matches ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    Texts are split only where the tokenizer is known to split them too. Other tokenizer
    configurations fall back to encoding whole texts, which is several times slower.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(tokenizer_json)
        self._by_word = _splits_at_words(config)
        self._spell = _get_plain_word_pre_tokenizer(config) if self._by_word else None
        self._kinds = _build_byte_classes(config)
        self._known = WordTable(self._encode_words)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
        data, offsets = unpack_binary_column(texts)
        is_boundary = (
            _find_word_boundaries(data, offsets, self._kinds)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = unpack_binary_column(self._known.ids_of(data, boundaries))
        id_offsets = id_offsets[np.searchsorted(boundaries, offsets)] // 4
        return np.insert(
            ids.view(np.uint32), id_offsets[1:], end_id
        ), id_offsets + np.arange(len(offsets))

    def _encode_words(self, words: list[str]) -> Iterator[list[int]]:
        """Yield the token ids of each word.

        A plain word is a single pre-token, so it is passed directly to the model at a third of the cost.
        """
        pre_tokenize = self._spell
        is_plain = _PLAIN_WORD.fullmatch
        tokenize = self._tokenizer.model.tokenize
        for word in words:
            if pre_tokenize and is_plain(word):
                yield [token.id for token in tokenize(pre_tokenize(word))]
            else:
                yield self._tokenizer.encode(word, add_special_tokens=False).ids


@lru_cache(maxsize=1)
def encoder_for(vocabulary: VocabularyFile) -> Encoder:
    """Return this worker's encoder, whose word cache is reused across tasks."""
    return Encoder(vocabulary.read().decode())


def _build_byte_classes(config: dict) -> bytes:
    """Build the byte class lookup table, adjusted for added tokens.

    The library extracts added tokens first, so whitespace before one is trailing whitespace of the
    preceding text, and no byte inside one may act as a delimiter.
    """
    byte_classes = bytearray(_BYTE_CLASSES)
    for content in (
        token["content"].encode() for token in config.get("added_tokens") or []
    ):
        byte_classes[content[0]] &= ~_SOLID
        for byte in content:
            byte_classes[byte] &= ~_STOP
    return bytes(byte_classes)


def _find_word_boundaries(
    data: np.ndarray, offsets: np.ndarray, byte_classes: bytes
) -> np.ndarray:
    """Return a boolean mask of word boundaries.

    Boundaries fall before the last space or newline preceding a word, after such a newline, and
    between a letter and a following delimiter.
    """
    flags = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    current_flags, next_flags = flags[:-1], flags[1:]
    next_is_non_space = next_flags & _SOLID > 0
    next_is_non_space[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(current_flags)] = (current_flags & _SPACE > 0) & next_is_non_space
    is_letter_end = current_flags & _LETTER > 0
    is_letter_end[1:] |= (current_flags[:-1] & _ACCENTED_FIRST > 0) & (
        current_flags[1:] & _ACCENTED_SECOND > 0
    )
    is_boundary[1:-1] |= (
        current_flags & _LINE_END > 0
    ) & next_is_non_space | is_letter_end & (next_flags & _STOP > 0)
    return is_boundary


def _splits_at_words(config: dict) -> bool:
    """Return whether every tokenizer step gives the same output word by word as on the whole text."""
    normalizers = _get_stage_steps(config.get("normalizer"), "normalizers")
    collapse_whitespace = {
        "type": "Replace",
        "pattern": {"Regex": r"\s+"},
        "content": " ",
    }
    if any(
        step not in ({"type": "NFC"}, {"type": "Lowercase"}, collapse_whitespace)
        for step in normalizers
    ):
        return False
    for token in config.get("added_tokens") or []:
        has_space = re.search(r"\s", token["content"])
        if has_space or any(
            token.get(option)
            for option in ("lstrip", "rstrip", "single_word", "normalized")
        ):
            return False
    first, *rest = _get_stage_steps(config.get("pre_tokenizer"), "pretokenizers") or [
        {"type": None}
    ]
    if config["model"].get("dropout") or not all(map(_is_plain_byte_level, rest)):
        return False
    if _is_plain_byte_level(first):
        return first.get("use_regex", True) and collapse_whitespace not in normalizers
    return first == {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }


def _get_plain_word_pre_tokenizer(config: dict) -> Callable[[str], str] | None:
    """Return a function that maps a plain word to its pre-token, or None if the mapping is not guaranteed.

    Assumes the tokenizer splits at word boundaries.
    """
    step_types = [
        step["type"]
        for step in _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    ]
    added_tokens = (token["content"] for token in config.get("added_tokens") or [])
    if step_types.count("ByteLevel") != 1 or any(
        _PLAIN_WORD.fullmatch(content + "a") for content in added_tokens
    ):
        return None
    strip_chars = "" if step_types[0] == "ByteLevel" else " "
    apply_case = (
        str.lower
        if {"type": "Lowercase"}
        in _get_stage_steps(config.get("normalizer"), "normalizers")
        else str
    )
    return lambda word: charmap_decode(
        apply_case(word).lstrip(strip_chars).encode(), "strict", _BYTE_ALPHABET
    )[0]


def _is_plain_byte_level(step: dict) -> bool:
    return step["type"] == "ByteLevel" and not step["add_prefix_space"]


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])
