"""A common interface to pretrained tokenizers, for looking up token bytes and encoding blocks of texts.

Tokenizers are serialized as their file contents, so executors do not need a local copy of the file.
"""

import json
import re
from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
import tokenizers

from bateia.llm.bpe import SPLIT_PATTERN
from bateia.llm.tasks import (
    SPACE,
    as_binary,
    boundary_offsets,
    expand_indices,
    from_binary,
    lengths,
)

_WORD_START_MARKER = "▁"
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"
_STARTS_WORD = (np.arange(256) > SPACE) & ~np.isin(
    np.arange(256), list(_UNICODE_SPACE_LEAD_BYTES)
)
_SPANS_WORDS = re.compile(rb"[^ ] (?![\x00- %b])" % _UNICODE_SPACE_LEAD_BYTES)
_LONG_WORD = 1_000


class Tokens(NamedTuple):
    """Flattened token ids for several texts, with the text boundary offsets in `edges`."""

    ids: np.ndarray
    edges: np.ndarray


class Words(NamedTuple):
    """Dictionary-encoded words of space-prefixed texts: `numbers` indexes `distinct`; `edges` holds text offsets."""

    distinct: pa.Array
    numbers: np.ndarray
    edges: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes], *, split: bool) -> Self:
        """Split texts at each single space before a visible character. If `split` is false, each text is one word."""
        data = np.frombuffer(b"".join(b" " + text for text in texts if text), np.uint8)
        sizes = lengths(texts)
        text_offsets = boundary_offsets(sizes + (sizes > 0))
        is_boundary = np.zeros(len(data) + 1, bool)
        if split and len(data):
            is_boundary[1:-2] = (
                (data[1:-1] == SPACE) & (data[:-2] != SPACE) & _STARTS_WORD[data[2:]]
            )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = as_binary(data, word_offsets).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(word_offsets, text_offsets),
        )


@dataclass(frozen=True)
class Tokenizer(ABC):
    content: bytes

    @classmethod
    def read(cls, path: str) -> Self:
        return cls(Path(path).read_bytes())

    def __reduce__(self):
        return type(self), (self.content,)

    @property
    @abstractmethod
    def token_bytes(self) -> list[bytes]:
        """The bytes of each token, indexed by token id."""

    @abstractmethod
    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode each space-prefixed word as token ids. Special tokens are treated as plain text."""

    @cached_property
    def token_sizes(self) -> np.ndarray:
        return lengths(self.token_bytes)

    @cached_property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.token_bytes))

    @cached_property
    def keeps_words_apart(self) -> bool:
        """Whether words can be encoded independently, because no token spans a word boundary."""
        return not any(map(_SPANS_WORDS.search, self.token_bytes))

    def encode_distinct(self, words: pa.Array) -> tuple[Tokens, np.ndarray]:
        """Return the tokens of each word and a mask of the words that fail to round-trip."""
        encoded = self.encode(
            [
                word.decode(errors="replace")
                for word in words.to_numpy(zero_copy_only=False)
            ]
        )
        tokens = Tokens(
            np.fromiter(chain.from_iterable(encoded), self.id_type),
            boundary_offsets(lengths(encoded)),
        )
        decoded, token_offsets = from_binary(
            self._token_table.take(tokens.ids), np.uint8
        )
        return tokens, pc.not_equal(
            as_binary(decoded, token_offsets[tokens.edges]), words
        ).to_numpy(zero_copy_only=False)

    @cached_property
    def _token_table(self) -> pa.Array:
        return pa.array(self.token_bytes, pa.binary())


class ByteLevelBpe(Tokenizer):
    """A byte-level BPE tokenizer in the JSON format of the `tokenizers` library, without a normalizer."""

    @cached_property
    def token_bytes(self) -> list[bytes]:
        # Printable Latin-1 characters map to their own byte; code points from U+0100 map to the other bytes in order.
        printable = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != SPACE
        ]
        byte_decoder = dict(
            enumerate((byte for byte in range(256) if byte not in printable), 256)
        )
        table = [b""] * (max(self._settings["model"]["vocab"].values()) + 1)
        for token, token_id in self._settings["model"]["vocab"].items():
            table[token_id] = token.translate(byte_decoder).encode("latin-1")
        return table

    def encode(self, words: list[str]) -> list[list[int]]:
        """Encode with tiktoken where possible, falling back to `tokenizers`.

        Both produce the same ids. tiktoken is several times faster, but overflows on very long words.
        """
        tiktoken_encoding = self._by_rank
        return [
            (
                tiktoken_encoding.encode_ordinary(word)
                if tiktoken_encoding and len(word) < _LONG_WORD
                else self._by_merges.encode(word, add_special_tokens=False).ids
            )
            for word in words
        ]

    @cached_property
    def _settings(self) -> dict:
        settings = json.loads(self.content)
        pre_tokenizer = settings["pre_tokenizer"] or {}
        is_plain = not settings["normalizer"] and all(
            token["special"] for token in settings["added_tokens"]
        )
        if (
            not is_plain
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError("The file is not a plain byte-level BPE tokenizer")
        return settings

    @cached_property
    def _by_merges(self) -> tokenizers.Tokenizer:
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _by_rank(self) -> tiktoken.Encoding | None:
        """The equivalent tiktoken encoding, or None unless ids follow merge order and every byte has a token."""
        vocabulary = self._settings["model"]["vocab"]
        merges = self._settings["model"]["merges"]
        merged_ids = [vocabulary["".join(pair).replace(" ", "")] for pair in merges]
        byte_ids = [
            token_id for token_id, data in enumerate(self.token_bytes) if len(data) == 1
        ]
        if len(byte_ids) != 256 or (np.diff(merged_ids) <= 0).any():
            return None
        ranks = {
            self.token_bytes[token_id]: token_id
            for token_id in (*byte_ids, *merged_ids)
        }
        return tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )


class PieceBpe(Tokenizer):
    """A SentencePiece BPE model that prepends a space to each text."""

    @cached_property
    def token_bytes(self) -> list[bytes]:
        pieces = enumerate(
            self._model.id_to_piece(list(range(self._model.vocab_size())))
        )
        return [
            (
                bytes.fromhex(piece[3:5])
                if self._model.is_byte(token_id)
                else piece.replace(_WORD_START_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        ]

    def encode(self, words: list[str]) -> list[list[int]]:
        return self._model.encode([word[1:] for word in words], num_threads=1)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


def encode_with_each(texts: list[bytes], *encoders: Tokenizer) -> list[Tokens]:
    """Prefix each text with a space and encode it with every tokenizer. Each distinct word is encoded only once.

    A text that is empty, or fails to round-trip through any tokenizer, has no tokens in any of the results.
    """
    words = Words.of(
        texts, split=all(encoder.keeps_words_apart for encoder in encoders)
    )
    encoded, mismatches = zip(
        *(encoder.encode_distinct(words.distinct) for encoder in encoders)
    )
    mismatch_counts = np.diff(
        boundary_offsets(np.any(mismatches, axis=0)[words.numbers])[words.edges]
    )
    is_valid = np.repeat(mismatch_counts == 0, np.diff(words.edges))
    results = []
    for tokens in encoded:
        counts = np.diff(tokens.edges)[words.numbers] * is_valid
        word_idx, token_idx = expand_indices(counts)
        results.append(
            Tokens(
                tokens.ids[tokens.edges[words.numbers][word_idx] + token_idx],
                boundary_offsets(counts)[words.edges],
            )
        )
    return results
