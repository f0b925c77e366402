"""Encode text as token ids on executors, using a pretrained tokenizer file from the ``tokenizers`` library."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Pre-tokenizer pattern that byte-level BPE uses to split text before applying merges.
_BYTE_LEVEL_SPLIT_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""

Encoder = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition read on the driver and broadcast, so executors do not need a copy of the file."""

    version: str
    """The file name and a content hash, so that counts from different tokenizer versions are never mixed."""
    definition: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Load and broadcast a tokenizer file (a few MB), by default :data:`DEFAULT_VOCABULARY` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        content = file.read_bytes()
        version = f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}"
        return cls(version, spark.sparkContext.broadcast(content.decode()))

    def encoder(self) -> Encoder:
        """Return a function that encodes a full text as uint32 ids, adding no special tokens. Create one per task."""
        definition = self.definition.value
        if not (tiktoken_encoding := _to_tiktoken_encoding(json.loads(definition))):
            return _general_encoder(definition)

        def encode(text: str) -> np.ndarray:
            try:
                return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
            except ValueError:
                # tiktoken's regex engine fails on runs of about a million spaces.
                return _general_encoder(definition)(text)

        return encode


def _general_encoder(definition: str) -> Encoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, np.uint32
    )


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE to a ``tiktoken`` encoding (same ids, 10x faster). Return None if unsupported."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        model["type"] == "BPE"
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_plain_bpe:
        return None
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    if merged_ids != sorted(set(merged_ids)):
        return None

    # Byte-level vocabularies map printable bytes to themselves and all others to code points starting at U+0100.
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(unprintable)}
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    regular_tokens = {
        token: rank
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in regular_tokens.items()
    }
    return tiktoken.Encoding(
        "byte-level",
        pat_str=_BYTE_LEVEL_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
