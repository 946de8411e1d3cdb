"""Load a SentencePiece model, expose its vocabulary, and pre-tokenize text without running the encoder."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from io import BytesIO
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from formline.llm.blocks import as_bytes
from formline.llm.words import counts_to_offsets

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# SentencePiece's whitespace marker. This module replaces it with a plain space in both pieces and texts.
_SPACE_MARK = "▁"

# Protobuf field numbers for the trainer and normaliser specs, and the model type enum values.
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_NORMALIZER_SPEC = 3
_CHARACTER_MAP = 2
_ADD_LEADING_SPACE = 3
_REMOVE_EXTRA_SPACES = 4
_MODEL_TYPES = {1: "unigram", 2: "bpe"}

# Appending this normaliser spec to a serialised model disables the leading space and extra whitespace removal.
_PRESERVE_WHITESPACE_SPEC = b"\x1a\x04\x18\x00\x20\x00"

# SentencePiece scores an unknown character this much below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE SentencePiece model, backed by its serialised bytes."""

    content: bytes

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "PieceModel":
        """Load a model from any Spark-readable path, or the default model in `TOKENIZER_DIR` if none is given."""
        if path is None:
            with open(
                os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE), "rb"
            ) as file:
                return cls(file.read())
        return cls(bytes(spark.read.format("binaryFile").load(path).first().content))

    def __getstate__(self) -> dict:
        # Pickle the precomputed lookup tables, since rebuilding them takes longer than running a small task.
        return {
            name: getattr(self, name)
            for name in ("content", "joinable", "_spellings", "_normalizer")
        }

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        """The `SentencePieceProcessor` for this model."""
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def kind(self) -> str:
        """The model type, either `unigram` or `bpe`."""
        model_type = self._settings(_TRAINER_SPEC).get(_MODEL_TYPE, 1)
        if model_type not in _MODEL_TYPES:
            raise ValueError("Only unigram and BPE models segment a lattice")
        return _MODEL_TYPES[model_type]

    @cached_property
    def pieces(self) -> list[tuple[str, int, float]]:
        """The text, id and score of each piece, excluding control, unknown, byte and unused pieces."""
        processor = self.processor
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            id_
            for id_ in range(len(processor))
            if not any(check(id_) for check in special_checks)
        ]
        return [
            (
                processor.id_to_piece(id_).replace(_SPACE_MARK, " "),
                id_,
                processor.get_score(id_),
            )
            for id_ in regular_ids
        ]

    @property
    def unknown_score(self) -> float:
        """The score of an out-of-vocabulary character."""
        return min(score for _, _, score in self.pieces) - _UNKNOWN_PENALTY

    @property
    def byte_ids(self) -> list[int]:
        """The ids of the 256 byte pieces, or an empty list if the model has no byte fallback."""
        ids = [self.processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        return ids if self.processor.is_byte(ids[0]) else []

    @cached_property
    def has_ordered_merges(self) -> bool:
        """Whether no piece outranks the merges it depends on, so one pass in rank order applies all merges.

        This holds for trained models, but may not for a manually extended vocabulary.
        """
        costs = {piece: -score for piece, _, score in self.pieces}
        for piece in costs:
            boundaries, applied_merges = list(range(len(piece) + 1)), []
            while candidate_merges := [
                (costs[piece[start:end]], end, -start, middle)
                for start, middle, end in zip(
                    boundaries, boundaries[1:], boundaries[2:]
                )
                if piece[start:end] in costs
            ]:
                applied_merges.append(min(candidate_merges))
                boundaries.remove(applied_merges[-1][-1])
            if applied_merges != sorted(applied_merges):
                return False
        return True

    @cached_property
    def joinable(self) -> np.ndarray:
        """A flat lookup table of the byte pairs that can be adjacent within a piece or a UTF-8 character."""
        table = np.zeros((256, 256), bool)
        table[:, 0x80:0xC0] = True
        for first, second in {
            pair for piece, _, _ in self.pieces for pair in pairwise(piece.encode())
        }:
            table[first, second] = True
        return table.ravel()

    def words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Normalise texts and split them at boundaries no piece can span, so words can be encoded independently.

        Returns:
            The words of all texts, and an offsets array with each text's first word index followed by the total count.
        """
        normalized = [
            text and self._normalized(text).replace(_SPACE_MARK.encode(), b" ")
            for text in as_bytes(texts)
        ]
        data = np.frombuffer(b"".join(normalized), np.uint8)
        text_starts = counts_to_offsets(list(map(len, normalized)))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pa.Array.from_buffers(
            pa.large_string(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        return words.dictionary_encode(), np.searchsorted(boundaries, text_starts)

    def encode_words(self, words: pa.Array) -> list[list[int]]:
        """Encode already normalised words to token ids with the SentencePiece library."""
        processor = SentencePieceProcessor(
            model_proto=self.content + _PRESERVE_WHITESPACE_SPEC
        )
        return processor.encode(words.to_pylist(), num_threads=1)

    def decode(self, token_ids: pa.ListArray) -> list[str]:
        """Decode each list of token ids to text."""
        offsets = counts_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        token_bytes = self._spellings.take(token_ids.flatten()).fill_null(b"")
        data = token_bytes.buffers()[2]
        byte_offsets = np.frombuffer(token_bytes.buffers()[1], np.int64)[offsets]
        texts = (data[start:end].to_pybytes() for start, end in pairwise(byte_offsets))
        return [
            text.removeprefix(self._leading_space).decode(errors="replace")
            for text in texts
        ]

    def _settings(self, spec_field: int) -> dict[int, int | bytes]:
        return dict(
            _iter_protobuf_fields(
                b"".join(
                    value
                    for field, value in _iter_protobuf_fields(self.content)
                    if field == spec_field
                )
            )
        )

    @cached_property
    def _normalizer(self) -> dict[int, int | bytes]:
        return {
            _CHARACTER_MAP: b"",
            _ADD_LEADING_SPACE: 1,
            _REMOVE_EXTRA_SPACES: 1,
        } | self._settings(_NORMALIZER_SPEC)

    @property
    def _leading_space(self) -> bytes:
        return b" " * self._normalizer[_ADD_LEADING_SPACE]

    def _normalized(self, text: bytes) -> bytes:
        if self._normalizer[_CHARACTER_MAP] or self._normalizer[_REMOVE_EXTRA_SPACES]:
            return self.processor.normalize(text)
        return self._leading_space + text

    @cached_property
    def _spellings(self) -> pa.Array:
        bytes_by_id = {id_: piece.encode() for piece, id_, _ in self.pieces}
        bytes_by_id |= {id_: bytes([byte]) for byte, id_ in enumerate(self.byte_ids)}
        bytes_by_id[self.processor.unk_id()] = self.processor.decode(
            [self.processor.unk_id()]
        ).encode()
        return pa.array(
            [bytes_by_id.get(id_, b"") for id_ in range(len(self.processor))],
            pa.large_binary(),
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) pairs from a serialised protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field, wire_type = divmod(_read_varint(stream), 8)
        size = _read_varint(stream) if wire_type in (0, 2) else {1: 8, 5: 4}[wire_type]
        yield field, stream.read(size) if wire_type else size


def _read_varint(stream: BytesIO) -> int:
    byte = stream.read(1)[0]
    return byte if byte < 0x80 else byte & 0x7F | _read_varint(stream) << 7
