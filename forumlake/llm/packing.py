"""Pack tokenized documents into as few training sequences as possible."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from forumlake.llm.arrays import RaggedArray, sizes_to_offsets, concat_ranges, to_numpy
from forumlake.llm.chunks import CHUNKED_SLICE_BYTES, ChunkEncoder
from forumlake.llm.inputs import sanitized_text
from forumlake.llm.packing_plan import PackingPattern, plan_sequences
from forumlake.llm.words import to_binary_array, is_space, text_bytes
from forumlake.llm.workers import ColumnArrays, get_or_build_cached, map_slices
from forumlake.operators.sequences import SlicedWindow
from forumlake.sources.scratch import materialize

# Possible final bytes of a UTF-8 whitespace character; Unicode has no whitespace above U+3000.
_WHITESPACE_LAST_BYTES = [
    chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()
]
_CHUNKS_PER_CALL = 64
# Full-length pieces and duplicates heavily skew the length distribution, regardless of corpus size.
_MIN_SLICE_PIECES = 100
_SLOT_SCHEMA = "slot_length long, first_rank long, end_rank long, copies long, first_sequence long, first_offset long"


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: Path, capacity: int = 2048, eos_id: int = 0
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, and split documents longer than ``capacity`` into pieces.

    Only a document's first piece can be shorter than ``capacity``. Each row has the ``doc_id``, the ``piece``
    index, its ``start`` offset in the document, its ``length`` and its ``ids`` as little-endian 32-bit
    integers. A null or empty text yields one piece containing only the EOS id. Duplicate rows and rows
    with a null id are processed normally, and other columns are ignored.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )

    def tokenize_batch(batch: pa.RecordBatch) -> ColumnArrays:
        tokens = get_or_build_cached(tokenizer_json, ByteLevelEncoder).encode(
            batch["text"]
        )
        ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype("<u4")
        sizes = tokens.sizes + 1
        piece_counts = -(-sizes // capacity)
        row = np.repeat(np.arange(len(sizes)), piece_counts)
        piece = concat_ranges(0, piece_counts)
        end = sizes[row] - (piece_counts[row] - 1 - piece) * capacity
        length = end.clip(max=capacity)
        serialized_ids = [
            part.tobytes() for part in np.split(ids, np.cumsum(length)[:-1])
        ]
        return batch["doc_id"].take(row), piece, end - length, length, serialized_ids

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_slices(
        documents.select("doc_id", sanitized_text()),
        tokenize_batch,
        schema,
        CHUNKED_SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within that sequence, contiguous from 0.

    Only the length histogram is collected to the driver, where a single plan is built for the whole corpus.
    Each piece is joined to its slot by its rank among pieces of the same length, however many there are.
    Raises ``ValueError`` if a length is not between 1 and ``capacity``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    sort_key = F.xxhash64("doc_id", "piece").alias("position")
    tiebreaker = F.monotonically_increasing_id().alias("arrival")
    materialized = materialize(
        pieces.select(F.struct("*").alias("record"), "length", sort_key, tiebreaker)
    )
    counts = dict(materialized.groupBy("length").count().take(capacity + 1))
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece must have 1 to {capacity} tokens")
    # Safe to broadcast: the plan has only a few patterns per length, regardless of the number of pieces.
    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(
            _iter_slots(plan_sequences(counts, capacity)), _SLOT_SCHEMA
        )
    )
    window = SlicedWindow(
        materialized,
        ["length"],
        ["position", "arrival"],
        sum(counts.values()),
        _MIN_SLICE_PIECES,
    )
    ranked = window.number(materialized, 0, "rank")
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    return ranked.join(slots, join_condition).select(
        "record.*",
        F.expr("first_sequence + (rank - first_rank) div copies").alias("sequence_id"),
        F.expr("first_offset + (rank - first_rank) % copies * length").alias("offset"),
    )


def compute_packing_layout(
    documents: DataFrame, tokenizer_path: Path, capacity: int = 2048
) -> DataFrame:
    """Split and pack documents, replacing each piece's ids with the checksum ``ids_crc32`` to avoid shuffling tokens."""
    pieces = tokenize_and_split(documents, tokenizer_path, capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its pieces' ``ids``, ``doc_ids`` and ``lengths`` in offset order."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["length"].alias("lengths"),
    )


def _iter_slots(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_SCHEMA`` row per pattern run, with its range of piece ranks, first sequence and first offset."""
    next_rank: Counter[int] = Counter()
    first_sequence = 0
    for pattern in patterns:
        offset = 0
        for length, copies in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += copies * pattern.sequences
            yield length, first_rank, next_rank[length], copies, first_sequence, offset
            offset += length * copies
        first_sequence += pattern.sequences


class ByteLevelEncoder:
    """Wraps a byte-level tokenizer with a cache of recent words. Other tokenizers fall back to encoding whole texts."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        self.encode = self._encode_whole
        if _is_standard_byte_level(tokenizer):
            byte_lengths = {
                token_id: len(token)
                for token, token_id in tokenizer.get_vocab().items()
            }
            for token_id, token in tokenizer.get_added_tokens_decoder().items():
                byte_lengths[token_id] = len(token.content.encode())
            self._token_bytes = np.bincount(
                list(byte_lengths), list(byte_lengths.values())
            ).astype(np.int64)
            self._cuts = _find_safe_split_pairs(tokenizer)
            self.encode = ChunkEncoder(self._cuts, self._encode_chunks)

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        return RaggedArray.from_arrow(
            pa.array(
                [encode([text])[0].ids for text in texts.to_pylist()],
                pa.list_(pa.int32()),
            )
        )

    def _encode_chunks(self, chunks: list[bytes]) -> list[bytes]:
        """Encode chunks, concatenating them at safe split points to amortize the tokenizer's per-call overhead."""
        data, offsets = text_bytes(pa.array(chunks, pa.large_binary()))
        is_boundary = np.ones(len(offsets), bool)
        is_boundary[1:-1] = ~self._cuts[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        is_boundary[::_CHUNKS_PER_CALL] = True
        ids = self._encode_whole(
            to_binary_array(RaggedArray(data, offsets[is_boundary])).cast(
                pa.large_string()
            )
        ).values
        id_bytes = RaggedArray(
            ids.view(np.uint8),
            ids.itemsize
            * sizes_to_offsets(self._token_bytes[ids]).searchsorted(offsets),
        )
        return to_numpy(to_binary_array(id_bytes)).tolist()


def _is_standard_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits only on the default ByteLevel regex and preserves the input bytes exactly."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and isinstance(model, BPE)
        and pre_tokenizer.use_regex
        and not any(
            (
                tokenizer.normalizer,
                tokenizer.truncation,
                tokenizer.padding,
                pre_tokenizer.add_prefix_space,
            )
        )
        and not any((model.continuing_subword_prefix, model.end_of_word_suffix))
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
    )


def _find_safe_split_pairs(tokenizer: Tokenizer) -> np.ndarray:
    """Return a 256x256 mask of the byte pairs between which a text can be split without changing its tokens.

    The default ByteLevel regex always splits at the start of a whitespace run, and between a letter and
    a following ASCII digit or punctuation mark.
    """
    all_bytes = np.arange(256)
    is_visible = (all_bytes > 0x20) & (all_bytes < 0x7F)
    is_letter = np.array([bytes([value]).isalpha() for value in range(256)])
    can_split = np.outer(
        ~np.isin(all_bytes, _WHITESPACE_LAST_BYTES), is_space(all_bytes)
    ) | np.outer(is_letter, is_visible & ~is_letter)
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        can_split[token_bytes[:-1], token_bytes[1:]] = False
    return can_split
