"""Encoding many texts at once with a tokenizer that drops white space, by asking it about each distinct word once."""

import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

TOKEN_IDS_TYPE = pa.large_list(pa.uint32())

_REMEMBERED_BYTES = 96 * 2**20
_WORDS_PER_CALL = 512

# The steps of a tokenizer file that lower-cases a text, drops its white space, and spells each piece by its bytes.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _SPLIT_PATTERN},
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
# All that those steps do to such a word is to lower-case it, part it from the mark, and read its UTF-8 as Latin-1.
_PLAIN_WORD_PATTERN = "^[A-Za-zá-ìî-öø-ÿ]+[.,]?$"


class WordEncoder:
    """Gives the ids of the ``tokenizers`` library several times as fast. Its memory of words has a fixed bound."""

    def __init__(self, definition: str):
        # A task has one core, and the library's idle threads would spin on the others.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._whole = Tokenizer.from_str(definition)
        self._whole.no_truncation()
        self._whole.no_padding()
        self._model_only = Tokenizer(self._whole.model)
        self._model_only.pre_tokenizer = WhitespaceSplit()
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    @staticmethod
    def suits(definition: str) -> bool:
        """Whether a tokenizer file is of the kind that gives every text the ids of its words, one after the other."""
        parts = json.loads(definition)
        return (
            parts["normalizer"] == {"type": "Sequence", "normalizers": _NORMALIZERS}
            and parts["pre_tokenizer"]
            == {"type": "Sequence", "pretokenizers": _PRE_TOKENIZERS}
            and all(
                re.fullmatch(r"<\S+>", token["content"])
                for token in parts["added_tokens"]
            )
            and not parts["model"].get("dropout")
        )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """A list of ids for each text, none of which is null."""
        return _encode_by_word(
            texts.cast(pa.large_string()),
            lambda words: _encode_by_word(_normalize_words(words), self._recall),
        )

    def _recall(self, distinct: pa.Array) -> pa.Array:
        """The ids of some distinct words. When memory is full the newer half goes, as common words come early."""
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._ids = (
                held[: len(held) // 2] for held in (self._words, self._ids)
            )
        asked_at = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        known = np.flatnonzero(asked_at >= 0)
        places = np.full(len(distinct), -1)
        places[asked_at[known]] = known

        unknown = np.flatnonzero(places < 0)
        is_plain = pc.match_substring_regex(
            distinct.take(unknown), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        plain = unknown[is_plain]
        others = unknown[~is_plain]
        learned = [
            *self._encode(distinct.take(plain), True),
            *self._encode(distinct.take(others), False),
        ]
        added = np.concatenate([plain, others])
        places[added] = len(self._words) + np.arange(len(added))
        self._words = pa.concat_arrays([self._words, distinct.take(added)])
        self._ids = pa.concat_arrays([self._ids, *learned])
        return self._ids.take(places)

    def _encode(self, words: pa.Array, are_plain: bool) -> Iterator[pa.Array]:
        """One call for many words costs half as much. They are asked singly if one of them holds the separator."""
        tokenizer, between = (
            (self._model_only, " 0 ") if are_plain else (self._whole, " \a ")
        )
        separator = _ids(tokenizer, between)
        for start in range(0, len(words), _WORDS_PER_CALL):
            some = (
                words[start : start + _WORDS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            text = between.join(["", *some, ""])
            ids = _ids(
                tokenizer, text.encode().decode("latin-1") if are_plain else text
            )
            if (
                len(separator) == 1
                and len(borders := np.flatnonzero(ids == separator)) == len(some) + 1
            ):
                yield pa.LargeListArray.from_arrays(
                    borders - np.arange(len(borders)), np.delete(ids, borders)
                )
            else:
                yield pa.array(
                    [_ids(self._whole, word) for word in some], TOKEN_IDS_TYPE
                )


def _encode_by_word(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """The ids of some texts, given a function for those of their distinct words."""
    words = pc.ascii_split_whitespace(texts)
    coded = words.flatten().dictionary_encode()
    per_word = encode(coded.dictionary).take(coded.indices)
    return pa.LargeListArray.from_arrays(
        per_word.offsets.take(words.offsets), per_word.values
    )


def _normalize_words(words: pa.Array) -> pa.Array:
    """Plain words in lower case and apart from their mark, which leaves far fewer distinct ones."""
    parted = pc.replace_substring(
        pc.replace_substring(pc.ascii_lower(words), ".", " ."), ",", " ,"
    )
    return pc.if_else(
        pc.match_substring_regex(words, _PLAIN_WORD_PATTERN), parted, words
    )


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
    return np.array(encoding.ids, np.uint32)
