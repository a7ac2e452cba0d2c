"""Encode texts as token ids using a vocabulary file from the `tokenizers` library.

Each text's ids are serialized as one binary value of little-endian unsigned 32-bit integers.
"""

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from syntaxmill.llm import arrays
from syntaxmill.session import broadcast_by_value

ID_TYPE = np.dtype("<u4")
SLICE_BYTES = 4 * 2**20
WORD_CACHE_SIZE = 690_000
MAX_VOCABULARY_CHARS = 2**27

# Config of a BPE tokenizer that lowercases, drops whitespace and splits letters from non-letters.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_PRE_TOKENIZERS = [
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
LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
LATIN_WORD = re.compile(f"[{LATIN_LETTERS}]+")


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding word by word is guaranteed to match encoding the whole text."""
    return (
        (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
        and (config["pre_tokenizer"] or {}).get("pretokenizers") == WORD_PRE_TOKENIZERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\S*[a-z]\S*>", token["content"])
            for token in config["added_tokens"]
        )
    )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()


class _WordIdCache(dict):
    """Lazily populated cache of token ids by word.

    Latin-1 words take a fast path: they are mapped to the tokenizer's byte-level alphabet and passed
    directly to the BPE model, with trailing punctuation encoded separately. When the cache is full,
    the newest half is evicted, since words first seen later tend to be rarer.
    """

    def __init__(self, tokenizer: Tokenizer):
        normalize = tokenizer.normalizer.normalize_str
        pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._spelling = {
            ord(letter): pre_tokenize(normalize(letter))[0][0]
            for letter in LATIN_LETTERS
        }
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def __missing__(self, word: str) -> bytes:
        stripped = word.rstrip(punctuation)
        if not (
            stripped.isalpha()
            and (stripped.isascii() or LATIN_WORD.fullmatch(stripped))
        ):
            ids = _encode_text(self._tokenizer, word)
        elif (lowercased := stripped.lower()) != word:
            ids = self[lowercased] + self[word[len(stripped) :]]
        else:
            tokens = self._merge(
                word if word.isascii() else word.translate(self._spelling)
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) >= WORD_CACHE_SIZE:
            for _ in range(WORD_CACHE_SIZE // 2):
                self.popitem()
        self[word] = ids
        return ids


class Encoder:
    """Tokenizer wrapper that appends `end_id` to every text, without padding or truncation.

    Token ids are cached per word when the tokenizer config guarantees identical results.
    """

    def __init__(self, path: str, end_id: int):
        self.definition = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self._by_word = _encodes_words_independently(json.loads(self.definition))
        self._encode = None

    def max_id(self) -> int:
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def __getstate__(self) -> dict:
        return {**vars(self), "_encode": None}

    def _load(self) -> Callable[[str], bytes]:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return (
            _WordIdCache(tokenizer).__getitem__
            if self._by_word
            else partial(_encode_text, tokenizer)
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets. Nulls are treated as empty texts."""
        self._encode = self._encode or self._load()
        if self._by_word:
            strings, indices, lengths = arrays.split_words(texts)
        else:
            strings = texts.fill_null("").to_pylist()
            indices = np.arange(len(strings))
            lengths = np.ones(len(strings), int)
        encoded = pa.array(list(map(self._encode, strings)), pa.large_binary()).take(
            indices
        )
        _, offsets, data = encoded.buffers()
        offsets = (
            np.frombuffer(offsets, np.int64)[arrays.lengths_to_offsets(lengths)]
            // ID_TYPE.itemsize
        )
        ids = np.insert(
            np.frombuffer(data, ID_TYPE, offsets[-1]), offsets[1:], self.end_id
        )
        return ids, offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield batch slices, each with the token ids and offsets of its `text` column."""
        for batch in arrays.slice_batches_by_bytes(batches, SLICE_BYTES):
            yield batch, *self.encode(batch["text"])


def broadcast_encoder(spark: SparkSession, encoder: Encoder) -> Broadcast:
    """Broadcast an encoder so that each Python worker loads it once and reuses it across tasks."""
    if len(encoder.definition) > MAX_VOCABULARY_CHARS:
        raise ValueError("the vocabulary file is too large to send to every executor")
    return broadcast_by_value(spark, encoder)


def ids_column(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array in which each value holds the ids between two consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * ID_TYPE.itemsize
    data = ids.astype(ID_TYPE, copy=False)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
