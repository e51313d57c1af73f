"""Subword tokenization using a public byte-level BPE vocabulary."""

from __future__ import annotations

import base64
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from tricorn.llm.batches import add_affixes, pack_binary_array, unpack_binary_array

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Limit BPE merges to one word, or a 64-character chunk of a longer word, to bound their cost.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


class SubwordTokenizer:
    """A tokenizer loaded from a BPE rank file, by default ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.

    The ranks are pickled with the object, so executors do not need the file. Words longer than 64
    characters are encoded in chunks of that length, with no truncation and no merges across chunks.
    """

    def __init__(self, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "name a .tiktoken file, or set TOKENIZER_DIR to a folder of them"
            )
        vocab_path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        entries = map(bytes.split, vocab_path.read_bytes().splitlines())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self.end = max(self._ranks.values()) + 1
        self.dtype = _token_id_dtype(self.end)
        self._opens_word = np.zeros(self.end, dtype=bool)
        self._opens_word[
            [rank for token, rank in self._ranks.items() if token[:1] == b" "]
        ] = True
        self._encoding: tiktoken.Encoding | None = None

    def __getstate__(self) -> dict:
        return vars(self) | {"_encoding": None}

    def encode(self, words: pa.Array) -> pa.Array:
        """Encode each word with a leading space, packing its ``dtype`` ids into a binary value."""
        self._encoding = self._encoding or tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )
        text = unpack_binary_array(add_affixes(words, before=b" "))[0].decode(
            errors="replace"
        )
        token_ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.dtype
        )
        offsets = np.append(np.flatnonzero(self._opens_word[token_ids]), len(token_ids))
        return pack_binary_array(token_ids, offsets * self.dtype.itemsize)


def unpack_subword_ids(encoded: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ids and the token count per value, given the tokenizer's ``end``."""
    data, offsets = unpack_binary_array(encoded)
    return (
        np.frombuffer(data, _token_id_dtype(end_id)),
        np.diff(offsets) // _token_id_dtype(end_id).itemsize,
    )


def _token_id_dtype(end_id: int) -> np.dtype:
    return np.min_scalar_type(end_id).newbyteorder("<")
