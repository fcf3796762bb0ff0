"""Test encoding, decoding and token counting against the SentencePiece library."""

import hashlib
import random
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from seasonstats.llm.piece_codec import (
    PieceDecoder,
    PieceEncoder,
    decode_pieces,
    encode_pieces,
)
from seasonstats.llm.prefixes import build_trie
from seasonstats.llm.queries import piece_round_trip, unigram_token_counts
from seasonstats.llm.token_counts import UnigramCounter, count_tokens, unigram_scores
from seasonstats.llm.vocabulary import (
    MERGES,
    UNIGRAM,
    default_model_path,
    load_vocabulary,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    assert_clashing_columns_survive,
    documents,
    table,
)
from tests.support.compare import assert_same_rows, collect_dicts


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(default_model_path())


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=default_model_path())


@pytest.fixture(scope="module")
def jumbles(vocabulary):
    """Generate synthetic texts from random pieces, runs of spaces, control strings and rare characters."""
    rng = random.Random(0)
    edge_cases = [" " * n for n in range(1, 40)] + [
        "▁",
        "\n",
        "\0",
        "\r",
        "<s>",
        "<0x41>",
        "𓀀",
        "﻿",
        "=" * 21,
    ]
    parts = vocabulary.pieces + edge_cases * 200
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(4000)]


def write_model_file(
    directory: Path, scores: dict[str, float], model_type: int, lossless: bool = True
) -> str:
    """Write a SentencePiece model with the standard control and byte pieces, then the given pieces."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    special_pieces = [
        ("<unk>", 0, 2),
        ("<s>", 0, 3),
        ("</s>", 0, 3),
        *((f"<0x{n:02X}>", 0, 6) for n in range(256)),
    ]
    entries = [
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )
        for piece, score, piece_type in [
            *special_pieces,
            *((piece, score, 1) for piece, score in scores.items()),
        ]
    ]
    settings = [
        encode_field(2, bytes([24, model_type, 0x98, 2, 1])),
        encode_field(3, bytes([32, not lossless])),
    ]
    (directory / "pieces.model").write_bytes(b"".join(entries + settings))
    return str(directory / "pieces.model")


def test_encode_matches_sentencepiece(vocabulary, library, jumbles):
    encoded = PieceEncoder(vocabulary).encode(pa.array(jumbles)[5:], [1], [2])
    assert encoded.to_pylist() == library.encode(
        jumbles[5:], add_bos=True, add_eos=True
    )


@pytest.mark.parametrize("seed", range(10))
def test_encode_matches_sentencepiece_with_tied_scores_and_unreachable_pieces(
    tmp_path, seed
):
    rng = random.Random(seed)
    pieces = [
        "▁",
        "a",
        "b",
        *("".join(rng.choices("ab", k=rng.randint(2, 6))) for _ in range(40)),
    ]
    path = write_model_file(
        tmp_path, {piece: -rng.randrange(4) for piece in pieces}, MERGES
    )
    texts = ["".join(rng.choices("aaaabbb c", k=size)) for size in range(200)]
    encoded = PieceEncoder(load_vocabulary(path)).encode(pa.array(texts), [], [])
    assert encoded.to_pylist() == SentencePieceProcessor(model_file=path).encode(texts)


def test_decode_matches_sentencepiece_for_random_ids(vocabulary, library):
    rng = random.Random(1)
    ids = [0, 1, 2, 259, 264, 5000, 28705, *(3 + value for value in " a▁é𓀀".encode())]
    sequences = [rng.choices(ids, k=rng.randrange(8)) for _ in range(5000)]
    decoded = PieceDecoder(vocabulary).decode(pa.array(sequences, pa.list_(pa.int32())))
    assert decoded == [library.decode(sequence) for sequence in sequences]


def test_rejects_unsupported_models_and_out_of_vocabulary_ids(tmp_path, vocabulary):
    with pytest.raises(ValueError, match="drops spaces"):
        load_vocabulary(write_model_file(tmp_path, {"▁": 0}, MERGES, lossless=False))
    with pytest.raises(ValueError, match="merge-type"):
        PieceEncoder(load_vocabulary(write_model_file(tmp_path, {"▁": 0}, UNIGRAM)))
    with pytest.raises(ValueError, match="not in the vocabulary"):
        PieceDecoder(vocabulary).decode(pa.array([[32_000]]))


def test_round_trip_handles_edge_case_rows(spark, vocabulary, library):
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "a" * 300_000,
        TextGenerator(0).words(50_000),
    ]
    encoded = encode_pieces(
        documents(spark, [(None, text) for text in texts]), vocabulary
    )
    result = collect_dicts(decode_pieces(encoded, vocabulary))
    assert_clashing_columns_survive(result)
    assert [row["ids"] for row in result] == library.encode(
        [text or "" for text in texts], add_eos=True
    )
    assert [row["decoded"] for row in result] == [text or "" for text in texts]
    with_nulls = table(spark, [(None,), ([],), ([None, 264],)], "ids array<long>")
    assert [row.decoded for row in decode_pieces(with_nulls, vocabulary).collect()] == [
        "",
        "",
        "a",
    ]


def test_sample_digests_and_token_counts_match_sentencepiece(
    spark, sample_root, library
):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    docs = pq.read_table(f"{sample_root}/documents.parquet").to_pydict()
    encoded = library.encode(docs["text"], add_eos=True)
    assert_same_rows(
        piece_round_trip(spark, sample_root).collect(),
        [
            (
                doc_id,
                len(ids),
                digest(" ".join(map(str, ids))),
                digest(library.decode(ids)),
            )
            for doc_id, ids in zip(docs["doc_id"], encoded)
        ],
    )
    estimate = sum(
        row.n_tokens for row in unigram_token_counts(spark, sample_root).collect()
    )
    assert estimate == pytest.approx(sum(map(len, encoded)), rel=0.03)


def test_trie_has_one_node_per_distinct_prefix():
    trie = build_trie(pa.array(["tea", "é", "to", "t", "ten"]))
    assert (trie.chars, trie.depths) == ("teanoé", [1, 2, 3, 3, 2, 1])
    assert trie.terminals.tolist() == [2, 5, 4, 0, 3]


def test_unigram_token_counts_match_sentencepiece(tmp_path, vocabulary, jumbles):
    path = write_model_file(tmp_path, unigram_scores(vocabulary), UNIGRAM)
    _, counts, _ = UnigramCounter(load_vocabulary(path))(pa.array(jumbles))
    assert counts.tolist() == list(
        map(len, SentencePieceProcessor(model_file=path).encode(jumbles))
    )


def test_count_tokens_handles_edge_case_rows(spark, tmp_path):
    vocabulary = load_vocabulary(
        write_model_file(tmp_path, {"▁": -1, "a": -1, "aa": -2, "▁a": -3}, UNIGRAM)
    )
    cases = [
        (None, 0, 0, 0),
        ("", 0, 0, 0),
        ("aa a", 2, 4, -5),
        ("aa a", 2, 4, -5),
        ("é", 1, 3, -14),
    ]
    cases.append(("a" * 400_000, 1, 200_001, -400_001))
    result = collect_dicts(
        count_tokens(documents(spark, [(None, case[0]) for case in cases]), vocabulary)
    )
    assert_clashing_columns_survive(result)
    assert [
        (row["text"], row["n_pre_tokens"], row["n_tokens"], row["log_prob"])
        for row in result
    ] == cases


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode_pieces(
            encode_pieces(documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
    assert count_tokens(documents(spark, []), vocabulary).collect() == []
