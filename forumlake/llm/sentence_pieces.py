"""SentencePiece encoding and decoding of a corpus, for BPE models with byte fallback.

The ``sentencepiece`` library only loads the vocabulary; ``prefix_table`` does the tokenization. Rows are
processed independently, without a shuffle, so duplicate rows and rows with a null id are handled
normally. A null text is treated as empty and yields no ids, and other columns are ignored.
"""

from __future__ import annotations

import codecs
from array import array
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from forumlake.llm.arrays import RaggedArray, sizes_to_offsets
from forumlake.llm.chunks import CHUNKED_SLICE_BYTES, ChunkEncoder
from forumlake.llm.inputs import sanitized_text
from forumlake.llm.prefix_table import PrefixTable
from forumlake.llm.words import to_binary_array, concat_parts, text_bytes
from forumlake.llm.workers import ColumnArrays, get_or_build_cached, map_slices

# SentencePiece's representations of a space within a piece and of the unknown token in decoded text.
_SPACE_MARKER = "▁"
_UNKNOWN_TEXT = " ⁇ "

_REPLACE_EACH_BYTE = "replace_each_byte"
codecs.register_error(_REPLACE_EACH_BYTE, lambda error: ("�", error.start + 1))


def encode(documents: DataFrame, model_path: Path) -> DataFrame:
    """Return each ``doc_id`` with the token ``ids`` of its ``text``, without BOS or EOS ids."""
    model = _broadcast_model(documents, model_path)

    def encode_batch(batch: pa.RecordBatch) -> ColumnArrays:
        return (
            batch["doc_id"],
            get_or_build_cached(model, SentencePieceCodec)
            .encode(batch["text"])
            .to_arrow(),
        )

    texts = documents.select("doc_id", sanitized_text())
    return map_slices(
        texts, encode_batch, "doc_id long, ids array<int>", CHUNKED_SLICE_BYTES
    )


def decode(encoded: DataFrame, model_path: Path) -> DataFrame:
    """Return each ``doc_id`` with its ``ids`` decoded to ``text``. Null and out-of-range ids decode as unknown."""
    model = _broadcast_model(encoded, model_path)

    def decode_batch(batch: pa.RecordBatch) -> ColumnArrays:
        return batch["doc_id"], get_or_build_cached(model, SentencePieceCodec).decode(
            RaggedArray.from_arrow(batch["ids"])
        )

    return map_slices(
        encoded.select("doc_id", "ids"), decode_batch, "doc_id long, text string"
    )


def encode_and_decode(documents: DataFrame, model_path: Path) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids`` and the text ``decoded`` from them, in a single pass."""
    model = _broadcast_model(documents, model_path)

    def round_trip_batch(batch: pa.RecordBatch) -> ColumnArrays:
        codec = get_or_build_cached(model, SentencePieceCodec)
        ids = codec.encode(batch["text"])
        return batch["doc_id"], ids.to_arrow(), codec.decode(ids)

    texts = documents.select("doc_id", sanitized_text())
    return map_slices(
        texts,
        round_trip_batch,
        "doc_id long, ids array<int>, decoded string",
        CHUNKED_SLICE_BYTES,
    )


class SentencePieceCodec:
    """Encodes and decodes batches of texts with one model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self._unknown = processor.unk_id()
        self._ids: dict[str, bytes] = {}
        self._byte_ids: dict[int, bytes] = {}
        scores, surfaces = {}, []
        self._has_space = np.zeros(len(processor), bool)
        can_merge = np.zeros((256, 256), bool)
        # Never split before a UTF-8 continuation byte.
        can_merge[:, 0x80:0xC0] = True
        for token_id in range(len(processor)):
            piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
            packed_id = array("i", [token_id]).tobytes()
            if processor.is_byte(token_id):
                surface = bytes.fromhex(piece[3:5])
                self._byte_ids[surface[0]] = packed_id
            elif processor.is_control(token_id) or token_id == self._unknown:
                surface = _UNKNOWN_TEXT.encode() if token_id == self._unknown else b""
            else:
                surface = piece.encode()
                self._ids[piece], scores[piece] = packed_id, processor.get_score(
                    token_id
                )
                self._has_space[token_id] = piece.startswith(" ")
                can_merge[list(surface[:-1]), list(surface[1:])] = True
            surfaces.append(surface)
        if len(self._byte_ids) < 256:
            raise ValueError("The model has no byte fallback")
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._is_silent = np.array([not surface for surface in surfaces])
        self._continues = np.array(
            [b"\x80" <= surface < b"\xc0" for surface in surfaces]
        )
        self._invalid_byte = surfaces.index(b"\xff")
        self._table = PrefixTable(scores)
        self._encoder = ChunkEncoder(
            ~can_merge, lambda chunks: map(self._encode_chunk, chunks)
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode texts to token ids, first splitting them between bytes that are never adjacent in any piece."""
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARKER, " "), 0, 0, " "
        )
        return self._encoder(pc.if_else(pc.equal(texts, ""), texts, prefixed))

    def decode(self, ids: RaggedArray) -> list[str]:
        """Decode token ids to texts, stripping the leading space added during encoding."""
        is_known = (ids.values >= 0) & (ids.values < len(self._surfaces))
        token_ids = np.where(is_known, ids.values, self._unknown).astype(np.int32)
        # Bytes separated by a control token must not combine into one UTF-8 character.
        token_ids[1:][
            self._is_silent[token_ids[:-1]] & self._continues[token_ids[1:]]
        ] = self._invalid_byte
        surfaces = self._surfaces.take(token_ids)
        texts = concat_parts(surfaces, ids.offsets)
        first_nonempty = (
            np.searchsorted(
                sizes_to_offsets(text_bytes(surfaces).sizes),
                texts.offsets[:-1],
                "right",
            )
            - 1
        )
        starts = self._has_space[
            np.append(token_ids, self._unknown)[first_nonempty]
        ].tolist()
        return [
            text[start:].decode(errors=_REPLACE_EACH_BYTE)
            for text, start in zip(to_binary_array(texts).to_pylist(), starts)
        ]

    def _encode_chunk(self, chunk: bytes) -> bytes:
        return b"".join(
            [
                self._ids.get(token) or self._spell(token)
                for token in self._table.split(chunk.decode())
            ]
        )

    def _spell(self, character: str) -> bytes:
        return b"".join(self._byte_ids[byte] for byte in character.encode())


def _broadcast_model(df: DataFrame, model_path: Path) -> Broadcast[bytes]:
    """Broadcast the serialized model, raising ``ValueError`` if it normalizes text beyond marking spaces."""
    model = Path(model_path).read_bytes()
    probe = " A  ﬁ\t"
    if SentencePieceProcessor(model_proto=model).normalize(
        probe
    ) != f" {probe}".replace(" ", _SPACE_MARKER):
        raise ValueError(f"{model_path} normalizes texts, which is not supported")
    return df.sparkSession.sparkContext.broadcast(model)
