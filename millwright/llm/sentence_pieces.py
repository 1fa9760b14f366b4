"""SentencePiece tokenization: encode text to token ids and decode it back.

Each task splits a batch of texts at word-start markers, sorts the distinct words, segments each once
with a shared-prefix Viterbi search and reassembles the results in text order. There is no
shuffle: joining a corpus-wide dictionary to every word would cost more than it saves.

The ``sentencepiece`` library is used only to parse the model file and normalise text.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from millwright.llm.batches import (
    BATCH_BYTES,
    chunked_udf,
    iter_chunks,
    build_list_array,
    lengths_to_offsets,
    configure_arrow_batch_size,
    encode_utf8,
)
from millwright.llm.frames import document_text, with_struct_fields
from millwright.llm.viterbi import Lattice

DEFAULT_MODEL = "piece_bpe_32k.model"
WORD_START_MARKER = "▁"

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame, model_file: str | None = None, verify: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns. Null or empty text yields no tokens.

    Each row is encoded independently, without truncation or BOS/EOS tokens. A model's
    user-defined pieces are matched first, leftmost-longest, and become one token each.

    Args:
        model_file: Local path to a unigram or BPE model. Defaults to ``DEFAULT_MODEL`` in the
            folder given by the ``TOKENIZER_DIR`` environment variable.
        verify: Also add ``round_trip``, whether the ids decode back to the text. It is false if
            normalisation changes the text, or if the text contains the word-start marker, which
            decodes as a space.
    """
    tokenizer = _Tokenizer(model_file)
    fields = [("token_ids", _TOKEN_IDS_TYPE), ("n_tokens", pa.int64())] + [
        ("round_trip", pa.bool_())
    ] * verify

    def encode_chunk(texts: pa.Array) -> list:
        ids = tokenizer.encode(texts)
        result = [ids, ids.value_lengths().to_numpy()]
        if verify:
            chunks = iter_chunks([ids, texts])
            matches = [
                pc.equal(tokenizer.decode(chunk_ids), chunk_texts)
                for chunk_ids, chunk_texts in chunks
            ]
            result.append(pa.concat_arrays(matches))
        return result

    configure_arrow_batch_size(docs.sparkSession)
    # Each batch builds one trie, so larger batches segment fewer words overall.
    encode_udf = chunked_udf(encode_chunk, pa.struct(fields), BATCH_BYTES)
    return with_struct_fields(docs, encode_udf(document_text()))


def decode(df: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column. A null or empty array yields an empty string.

    Control pieces are dropped. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 bytes as U+FFFD.
    """
    tokenizer = _Tokenizer(model_file)
    decode_udf = chunked_udf(
        lambda ids: [tokenizer.decode(ids)], pa.struct([("text", pa.string())])
    )
    return with_struct_fields(df, decode_udf(col("token_ids").cast("array<long>")))


class _Tokenizer:
    """A tokenizer for one model's vocabulary. Derived structures are built lazily in each task."""

    def __init__(self, model_file: str | None) -> None:
        path = model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        self._serialised = Path(path).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(self._serialised)
        trainer_spec = model.trainer_spec
        piece_types = model.SentencePiece
        normal_pieces = {
            entry.piece: (token_id, entry.score)
            for token_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.NORMAL
        }
        if (
            trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE)
            or any(entry.type == piece_types.UNUSED for entry in model.pieces)
            or any(
                WORD_START_MARKER in piece.lstrip(WORD_START_MARKER)
                for piece in normal_pieces
            )
        ):
            raise ValueError(
                f"{path} must be a unigram or BPE model without unused pieces,"
                " and none of its pieces may reach into the next word."
            )
        self._is_bpe = trainer_spec.model_type == trainer_spec.BPE
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._unknown = trainer_spec.unk_id
        # From here on, represent the word-start marker as a space, which takes only one byte.
        self._ids = {
            piece.replace(WORD_START_MARKER, " "): token_id
            for piece, (token_id, _) in normal_pieces.items()
        }
        self._scores = dict(
            zip(self._ids, (score for _, score in normal_pieces.values()))
        )
        self._user_defined = {
            entry.piece.replace(WORD_START_MARKER, " "): token_id
            for token_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.USER_DEFINED
        }
        self._ids |= self._user_defined
        self._byte_ids = {
            int(entry.piece[1:-1], 16): token_id
            for token_id, entry in enumerate(model.pieces)
            if entry.type == piece_types.BYTE
        }
        surfaces = {
            self._unknown: trainer_spec.unk_surface.encode(),
            **{token_id: piece.encode() for piece, token_id in self._ids.items()},
            **{token_id: bytes([byte]) for byte, token_id in self._byte_ids.items()},
        }
        self._surfaces = pa.array(
            [surfaces.get(token_id, b"") for token_id in range(len(model.pieces))],
            pa.large_binary(),
        )

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._serialised)

    @cached_property
    def _user_defined_pattern(self) -> re.Pattern[bytes]:
        longest_first = sorted(self._user_defined, key=len, reverse=True)
        return re.compile("|".join(map(re.escape, longest_first)).encode())

    @cached_property
    def _lattice(self) -> Lattice:
        return (Lattice.of_merges if self._is_bpe else Lattice.of_unigrams)(
            self._scores
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        word_chunks = [self._marked_words(chunk) for (chunk,) in iter_chunks([texts])]
        dictionary_encoded = pa.chunked_array(
            [chunk.values for chunk in word_chunks]
        ).dictionary_encode()
        words = dictionary_encoded.combine_chunks()
        order = pc.sort_indices(words.dictionary)
        segmented = self._segment(words.dictionary.take(order)).take(
            pc.sort_indices(order)
        )
        ids_per_word = segmented.take(words.indices)
        word_offsets = lengths_to_offsets(
            np.concatenate([chunk.value_lengths() for chunk in word_chunks])
        )
        return build_list_array(
            ids_per_word.offsets.to_numpy()[word_offsets], ids_per_word.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._surfaces)), flat_ids, self._unknown
        )
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        separator = pa.scalar(b"", pa.large_binary())
        joined = pc.binary_join(
            build_list_array(offsets, self._surfaces.take(valid_ids)), separator
        )
        dummy_prefix = b" " * self._adds_space
        texts = [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in joined.to_pylist()
        ]
        return pa.array(texts, pa.string())

    def _marked_words(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it into words, each keeping all its leading markers.

        A user-defined piece is treated as a separate word.
        """
        marker = WORD_START_MARKER.encode()
        normalised = [
            self._normaliser.normalize(text).replace(marker, b" ")
            for text in encode_utf8(texts)
        ]
        text_starts = lengths_to_offsets([len(text) for text in normalised])
        data = b"".join(normalised)
        is_marker = np.frombuffer(data, np.uint8) == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_marker[1:] & ~is_marker[:-1]
        is_word_start[text_starts] = True
        if self._user_defined:
            for text_range in pairwise(text_starts):
                for match in self._user_defined_pattern.finditer(data, *text_range):
                    start, stop = match.span()
                    is_word_start[start:stop] = False
                    is_word_start[start] = is_word_start[stop] = True
        word_bounds = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_bounds) - 1, buffers)
        return build_list_array(np.searchsorted(word_bounds, text_starts), words)

    def _segment(self, sorted_words: pa.Array) -> pa.ListArray:
        vocab = self._ids
        user_defined = self._user_defined
        words = sorted_words.to_numpy(zero_copy_only=False)
        ids, offsets = array("i"), array("i", [0])
        for word, pieces in zip(words, self._lattice.segment(words)):
            for piece in [word] if word in user_defined else pieces:
                if piece in vocab:
                    ids.append(vocab[piece])
                elif self._byte_ids:
                    ids.extend([self._byte_ids[byte] for byte in piece.encode()])
                elif len(ids) == offsets[-1] or ids[-1] != self._unknown:
                    ids.append(self._unknown)
            offsets.append(len(ids))
        return build_list_array(np.asarray(offsets), np.asarray(ids))
