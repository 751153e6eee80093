"""Produce the same token ids as the tokenizers library while encoding each distinct word once."""

import json
from functools import cached_property
from itertools import count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from strandwise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    run_starts,
)
from strandwise.llm.merging import MergeTable, merge_words

# Matches words of Latin-1 letters, digits and ASCII punctuation other than ' and <. These are
# unchanged by Unicode normalisation and cannot contain a contraction or a special token.
PLAIN_WORD = "^[!-&(-;=-~À-ÖØ-öø-ÿ]*$"
PROBE_TEXT = (
    " Ünbelievable  ÉTÉ,\tx2+310=y_z?!\r\nit's <|endoftext|>é\x0b́ß ΟΔΟΣ a\xa0b\x0c. "
)


class WordTokenizer:
    """Applies a ``tokenizer.json`` without special tokens, truncation or padding.

    A lowercasing BPE model with an end-of-word suffix encodes each word independently. For these
    models, plain words are encoded in bulk and the rest fall back to the tokenizers library. For
    any other model, whole texts are passed to the library.
    """

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        model = config["model"]
        self.size = max(self._library.get_vocab().values()) + 1
        self.by_word = False
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix")
        byte_chars = _bytes_to_unicode()
        if (
            word_suffix
            and all(
                char in vocab and char + word_suffix in vocab for char in byte_chars
            )
            and all("<" in token["content"] for token in config["added_tokens"])
        ):
            self.inner = np.array([vocab[char] for char in byte_chars], np.int32)
            self.final = np.array(
                [vocab[char + word_suffix] for char in byte_chars], np.int32
            )
            pairs = (
                pair.split(" ") if isinstance(pair, str) else pair
                for pair in model["merges"]
            )
            self.merges = MergeTable(
                (vocab[left], vocab[right], rank, vocab[left + right])
                for rank, (left, right) in enumerate(pairs)
            )
            probe = pa.array([PROBE_TEXT])
            self.by_word = self._word_by_word(probe).equals(self._by_library(probe))
        del self._library

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the list of token ids for each text."""
        return self._word_by_word(texts) if self.by_word else self._by_library(texts)

    def _by_library(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._library.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings],
            pa.list_(pa.int32()),
        )

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.values.dictionary_encode()
        is_plain = pc.match_substring_regex(words.dictionary, PLAIN_WORD)
        needs_fallback = pc.invert(is_plain)
        plain_encodings = self._merge(words.dictionary.filter(is_plain))
        encodings = pa.concat_arrays(
            [plain_encodings, self._by_library(words.dictionary.filter(needs_fallback))]
        )
        inverse_order = np.empty(len(encodings), np.int32)
        inverse_order[pc.sort_indices(needs_fallback).to_numpy()] = np.arange(
            len(encodings)
        )
        token_ids = encodings.take(inverse_order).take(words.indices)
        return to_list_array(
            token_ids.values, token_ids.offsets.take(word_lists.offsets)
        )

    def _merge(self, words: pa.Array) -> pa.Array:
        """Split plain words into letter runs, punctuation runs and single digits, then apply BPE."""
        data, offsets = flatten_bytes(pc.utf8_lower(words))
        is_letter = (data - ord("a") < 26) | (data > 127)
        is_digit = data - ord("0") < 10
        is_boundary = np.append(run_starts(is_letter, is_digit) | is_digit, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        pretokens = to_binary_array(data, bounds).dictionary_encode()
        data, pretoken_offsets = flatten_bytes(pretokens.dictionary)
        symbols = self.inner[data]
        symbols[pretoken_offsets[1:] - 1] = self.final[data[pretoken_offsets[1:] - 1]]
        merged = to_list_array(*merge_words(symbols, pretoken_offsets, self.merges))
        token_ids, pretoken_offsets = flatten_lists(merged.take(pretokens.indices))
        return to_list_array(
            token_ids, pretoken_offsets[np.searchsorted(bounds, offsets)]
        )


def _bytes_to_unicode() -> list[str]:
    """Map each byte to a character: itself if printable, otherwise the next unused from U+0100."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    unused_code_points = count(256)
    return [
        chr(byte if byte in printable else next(unused_code_points))
        for byte in range(256)
    ]
