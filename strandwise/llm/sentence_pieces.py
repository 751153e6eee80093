"""Vectorized SentencePiece encoding and decoding for byte-pair encoding (BPE) models."""

import codecs
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from strandwise.errors import SettingError
from strandwise.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    bounded_slices,
)
from strandwise.llm.frames import chunked_text_udf, text_or_empty
from strandwise.llm.merging import ENCODE_BATCH_BYTES, MergeTable, merge_words

SPACE_MARK = "▁"
PROBE_TEXT = "  Ｗide ﬁne  unbelievable\ttokenisation of 1234 études\n\U00010330   "


def encode_pieces(
    documents: DataFrame,
    model_path: str,
    text_col: str = "text",
    output_col: str = "ids",
    add_bos: bool = True,
    add_eos: bool = True,
) -> DataFrame:
    """Add the token IDs of each full text, matching the SentencePiece library without sampling.

    ``model_path`` is a local file on the driver; see :class:`SentencePieceModel` for supported
    models. BPE merges run on each batch's distinct words together. No shuffle is required.

    A null text is treated as empty and gets only the BOS and EOS IDs. Rows are processed
    independently, so duplicate rows and null IDs pass through. An existing ``output_col`` is
    overwritten. Empty input gives empty output.
    """
    model = SentencePieceModel(model_path)
    encode_udf = chunked_text_udf(
        lambda texts: model.encode(texts, add_bos, add_eos),
        "array<int>",
        ENCODE_BATCH_BYTES,
    )
    return documents.withColumn(output_col, encode_udf(text_or_empty(text_col)))


def decode_pieces(
    encoded: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "text"
) -> DataFrame:
    """Add the text decoded from each list of token IDs, matching the SentencePiece library.

    A null list decodes to an empty string. Null and out-of-vocabulary IDs are treated as the
    unknown token. Each invalid UTF-8 byte is replaced with U+FFFD.
    """
    model = SentencePieceModel(model_path)

    def decode(id_lists: pa.Array) -> pa.Array:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        chunks = bounded_slices(offsets, CHUNK_BYTES)
        return pa.concat_arrays([model.decode(id_lists[chunk]) for chunk in chunks])

    return encoded.withColumn(output_col, arrow_udf(decode, "string")(ids_col))


def round_trip_pieces(
    documents: DataFrame, model_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, to store token IDs and check for lossy tokenization.

    Adds ``ids`` (including BOS and EOS), packed as little-endian 32-bit integers as in a training
    file, and the ``decoded`` text. Edge cases are handled as in :func:`encode_pieces`.
    """
    model = SentencePieceModel(model_path)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        id_lists = model.encode(texts, add_bos=True, add_eos=True)
        ids, offsets = flatten_lists(id_lists)
        fields = [to_binary_array(ids.astype("<u4"), offsets), model.decode(id_lists)]
        return pa.StructArray.from_arrays(fields, ["ids", "decoded"])

    round_trip_udf = chunked_text_udf(
        encode_and_decode, "ids binary, decoded string", ENCODE_BATCH_BYTES
    )
    result = documents.withColumn("ids", round_trip_udf(text_or_empty(text_col)))
    return result.withColumns({"ids": result.ids.ids, "decoded": result.ids.decoded})


class SentencePieceModel:
    """Vocabulary and merge tables of a SentencePiece model.

    The library is used only to load the model and to validate the encoding of one probe text.

    The model must use BPE with byte fallback, apply no normalization other than a leading space,
    and have no pieces that cross word boundaries. Other models raise ``SettingError``.
    """

    def __init__(self, path: str):
        processor = SentencePieceProcessor(model_file=path)
        self.bos = processor.bos_id()
        self.eos = processor.eos_id()
        self.unknown = processor.unk_id()
        vocab, surfaces, byte_ids = {}, [], []
        for token_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(token_id).replace(SPACE_MARK, " ")
            if processor.is_byte(token_id):
                surfaces.append(bytes([int(piece[1:-1], 16)]))
                byte_ids.append(token_id)
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                surfaces.append(piece.encode())
                vocab[piece] = token_id
        self.byte_ids = np.array(byte_ids, np.int32)
        self.letters = {
            ord(piece): token_id for piece, token_id in vocab.items() if len(piece) == 1
        }
        # The second half of self.surfaces holds the start-of-text forms, with one leading space removed.
        initial_surfaces = list(surfaces)
        for token_id in vocab.values():
            initial_surfaces[token_id] = surfaces[token_id].removeprefix(b" ")
        self.surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

        scores = {
            token_id: processor.get_score(token_id) for token_id in vocab.values()
        }
        ranks = {
            score: rank
            for rank, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        merges = [
            (
                vocab[piece[:split]],
                vocab[piece[split:]],
                ranks[scores[token_id]],
                token_id,
            )
            for piece, token_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        ]
        self.merges = MergeTable(merges)
        if (
            len(byte_ids) != 256
            or len({merge[-1] for merge in merges}) + len(self.letters) != len(vocab)
            or any(re.search("[^ ] ", piece) for piece in vocab)
            or self.encode(pa.array([PROBE_TEXT]), False, False)[0].as_py()
            != processor.encode(PROBE_TEXT)
        ):
            raise SettingError(
                f"{path} is not a plain byte-pair model with byte fallback"
            )

    def encode(self, texts: pa.Array, add_bos: bool, add_eos: bool) -> pa.Array:
        """Encode each text as token IDs, splitting into words at the start of each run of spaces."""
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, offsets = flatten_bytes(pc.if_else(pc.equal(texts, ""), texts, prefixed))
        is_boundary = np.append(data == 32, True)
        is_boundary[1:-1] &= data[:-1] != 32
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = to_binary_array(data, bounds).dictionary_encode()
        merged = to_list_array(
            *merge_words(*self._symbols(words.dictionary), self.merges)
        )
        ids, word_offsets = flatten_lists(merged.take(words.indices))
        offsets = word_offsets[np.searchsorted(bounds, offsets)]
        if add_bos:
            ids = np.insert(ids, offsets[:-1], self.bos)
            offsets = offsets + np.arange(len(offsets))
        if add_eos:
            ids = np.insert(ids, offsets[1:], self.eos)
            offsets = offsets + np.arange(len(offsets))
        return to_list_array(ids, offsets)

    @cached_property
    def _letter_ids(self) -> np.ndarray:
        ids = np.full(max(self.letters) + 2, -1, np.int32)
        ids[list(self.letters)] = list(self.letters.values())
        return ids

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return pre-merge IDs and word offsets, using byte fallback for unknown characters."""
        data, offsets = flatten_bytes(words)
        code_points = np.frombuffer(codecs.decode(data).encode("utf-32-le"), "<u4")
        symbol_ids = self._letter_ids.take(code_points, mode="clip")
        symbol_starts = np.flatnonzero(data & 0xC0 != 0x80)
        if symbol_ids.min(initial=0) < 0:
            symbol_ids = np.repeat(symbol_ids, np.diff(symbol_starts, append=len(data)))
            symbol_starts = np.flatnonzero((data & 0xC0 != 0x80) | (symbol_ids < 0))
            symbol_ids = np.where(symbol_ids < 0, self.byte_ids[data], symbol_ids)[
                symbol_starts
            ]
        return symbol_ids, np.searchsorted(symbol_starts, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        vocab_size = len(self.surfaces) // 2
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown)
        is_visible = (pc.binary_length(self.surfaces).to_numpy() > 0)[ids]
        visible_indices = np.append(np.flatnonzero(is_visible), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        ids[first_visible[first_visible < offsets[1:]]] += vocab_size
        data, byte_offsets = flatten_bytes(self.surfaces.take(ids))
        # A control token terminates a byte run, even in the middle of a multi-byte character.
        control_offsets = byte_offsets[np.flatnonzero(~is_visible)]
        bounds = np.union1d(control_offsets, byte_offsets[offsets])
        runs = [_decode_utf8(run) for run in to_binary_array(data, bounds).to_pylist()]
        grouped = to_list_array(
            pa.array(runs, pa.string()), np.searchsorted(bounds, byte_offsets[offsets])
        )
        return pc.binary_join(grouped, "")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub("[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))
