"""Token IDs match the sentencepiece library and decode back to the original text."""

from __future__ import annotations

import os
import random
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from millwright.llm import queries
from millwright.llm.sentence_pieces import (
    DEFAULT_MODEL,
    WORD_START_MARKER,
    decode,
    encode,
)
from millwright.llm.viterbi import Lattice
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, create_documents_df, read_sample_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def write_model(path, model_type, scores, user_defined=()):
    """Write a SentencePiece model with the given pieces and no byte fallback; return its path."""
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type = getattr(model.trainer_spec, model_type)
    model.normalizer_spec.name = "identity"
    model.pieces.add(piece="<unk>", type=model.SentencePiece.UNKNOWN)
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score)
    for piece in user_defined:
        model.pieces.add(piece=piece, type=model.SentencePiece.USER_DEFINED)
    path.write_bytes(model.SerializeToString())
    return str(path)


def test_edge_case_encodings_match_library_and_round_trip(spark, library):
    rng = random.Random(1)
    fragments = [
        *"aeinrst.;1\n\r\té漢😀",
        " ",
        " ",
        "   ",
        "the",
        "ing",
        "<s>",
        "<0x41>",
        WORD_START_MARKER,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(1500)]
    texts += [" " * count + "a" * (count % 7) for count in range(70)]
    texts += ["".join(rng.choices("abcdeé", k=200_000)), "=" * 1000]
    rows = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    encoded_df = encode(
        create_documents_df(spark, rows), verify=True
    ).withColumnRenamed("text", "original")
    results = decode(encoded_df).collect()
    assert len(results) == len(rows)
    for row in results:
        text = row.original or ""
        assert row.token_ids == library.encode(text) and row.n_tokens == len(
            row.token_ids
        )
        assert row.text == text.replace(WORD_START_MARKER, " ") and row.round_trip == (
            WORD_START_MARKER not in text
        )


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_custom_model_encodings_match_library(spark, tmp_path, kind):
    rng = random.Random(2)
    stems = [
        "".join(letters)
        for size in range(1, 5)
        for letters in product("abc", repeat=size)
    ]
    pieces = [
        WORD_START_MARKER,
        *"abc",
        *rng.sample(stems[3:], 50),
        *[WORD_START_MARKER + stem for stem in stems[:9]],
    ]
    scores = {piece: -rng.randrange(1, 2**14) / 2**10 for piece in pieces}
    model_file = write_model(tmp_path / "hand.model", kind, scores)
    processor = SentencePieceProcessor(model_file=model_file)
    rows = [(n, "".join(rng.choices("aabbcc ?", k=25))) for n in range(300)]
    for row in encode(create_documents_df(spark, rows), model_file).collect():
        expected = processor.encode(row.text)
        # A unigram model scores the same pieces equally in any order, so accept permutations.
        assert row.token_ids == expected or (
            kind == "UNIGRAM" and sorted(row.token_ids) == sorted(expected)
        )


@pytest.mark.parametrize("kind", ["UNIGRAM", "BPE"])
def test_user_defined_pieces_encode_as_single_tokens(spark, tmp_path, kind):
    pieces = [WORD_START_MARKER, *"abc<>", "ab", "<a", "b>", f"{WORD_START_MARKER}a"]
    scores = {piece: -2 - index / 8 for index, piece in enumerate(pieces)}
    user_symbols = ["<a>", "<a>c", f"<{WORD_START_MARKER}b>", "[é]"]
    model_file = write_model(tmp_path / "markers.model", kind, scores, user_symbols)
    processor = SentencePieceProcessor(model_file=model_file)
    rng = random.Random(3)
    fragments = [
        *"abc<>",
        " a",
        *[symbol.replace(WORD_START_MARKER, " ") for symbol in user_symbols],
    ]
    texts = [
        "<",
        "b>",
        *["".join(rng.choices(fragments, k=20)).strip() for _ in range(300)],
    ]
    for row in encode(
        create_documents_df(spark, [*enumerate(texts)]), model_file, verify=True
    ).collect():
        assert row.token_ids == processor.encode(row.text) and row.round_trip


def test_rejects_model_with_pieces_spanning_word_boundaries(spark, tmp_path):
    model_file = write_model(
        tmp_path / "phrases.model", "BPE", {f"a{WORD_START_MARKER}b": -1.0}
    )
    with pytest.raises(ValueError, match="next word"):
        encode(create_documents_df(spark, []), model_file)


def test_shared_prefix_is_scored_only_once():
    scored_pieces = []
    lattice = Lattice("abcxy", lambda _, piece: scored_pieces.append(piece) or -1.0)
    assert list(lattice.segment(["abc", "abcx", "abcy"])) == [
        [*"abc"],
        [*"abcx"],
        [*"abcy"],
    ]
    assert scored_pieces == [*"abcxy"]


def test_decode_handles_null_special_and_invalid_ids(spark, library):
    hello_ids = library.encode("hello")
    lead_byte_id = library.piece_to_id("<0xC3>")
    expected = [
        (None, ""),
        ([], ""),
        ([library.bos_id(), *hello_ids, library.eos_id()], "hello"),
        ([*hello_ids, lead_byte_id], "hello\ufffd"),
        ([*hello_ids, None, -1, 2**40], "hello" + " ⁇ " * 3),
    ]
    tokens_df = spark.createDataFrame(
        [(ids,) for ids, _ in expected], "token_ids array<long>"
    )
    assert decode(tokens_df).collect() == expected


def test_report_on_sample_corpus(spark, sample_corpus, library):
    texts = dict(read_sample_rows(sample_corpus, "documents", "doc_id", "text"))
    results = queries.document_tokens(spark, sample_corpus).collect()
    assert len(results) == len(texts)
    for row in results:
        assert row.round_trip and row.token_ids == library.encode(texts[row.doc_id])
