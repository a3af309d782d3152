"""Test encoding and decoding against the sentencepiece library's output on whole texts."""

import struct
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from salesloom.llm import queries
from salesloom.llm.piece_model import PieceModel
from salesloom.llm.pieces import OUTPUT_TYPES, decode_documents, encode_documents
from salesloom.llm.ragged import Ragged
from salesloom.llm.tables import read_table
from tests.llm.corpora import make_documents, edge_case_texts

# Whitespace, combining accents, ligatures, half-width kana, jamo, control and out-of-vocabulary characters.
CHARACTERS = "the ai  \n\r\t▁\u00a0\u3000e\u0301\u0308\u0323ﬁ½㈱ｶﾞ\u1112\u1161\u11ab\x00\x01\u200b´😀𒀀漢<s>1"


@pytest.fixture(scope="module")
def plain() -> PieceModel:
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def mapped(plain) -> PieceModel:
    """Return the ``plain`` model with the library's NFKC normalisation and extra whitespace removal enabled."""
    normaliser = SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return PieceModel(plain.serialised + normaliser.serialized_model_proto())


@pytest.fixture(scope="module")
def tiny() -> PieceModel:
    """Return a small synthetic unigram model without byte fallback."""
    pieces = [("<unk>", 2), ("<s>", 3), ("</s>", 3)] + [
        (text, 1) for text in ("▁", "t", "h", "e", "the", "e▁a", "a")
    ]
    piece_protos = [
        b"\x0a"
        + bytes([len(text.encode())])
        + text.encode()
        + b"\x18"
        + bytes([piece_type])
        for text, piece_type in pieces
    ]
    return PieceModel(
        b"".join(b"\x0a" + bytes([len(proto)]) + proto for proto in piece_protos)
    )


def _decode_token_spans(row):
    source_bytes = (row.text or "").encode()
    return [
        source_bytes[start:end].decode() for start, end in pairwise(row.token_offsets)
    ]


@pytest.mark.parametrize("name", ["plain", "mapped", "tiny"])
def test_token_ids_and_decoded_text_match_sentencepiece(spark, request, rng, name):
    model = request.getfixturevalue(name)
    processor = SentencePieceProcessor(model_proto=model.serialised)
    texts = edge_case_texts(rng) + [" " * 37 + "a" + " " * 19]
    texts += ["".join(rng.choices(CHARACTERS, k=i % 25)) for i in range(1500)]
    rows = sorted(
        encode_documents(
            make_documents(spark, texts), model, list(OUTPUT_TYPES)
        ).collect()
    )
    for row, text in zip(rows, texts, strict=True):
        ids = processor.encode(text or "", add_bos=True, add_eos=True)
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            processor.decode(ids),
        )
        assert row.packed_ids == struct.pack(f"<{len(ids)}I", *ids)
        assert len(row.token_offsets) == len(ids) + 1 and row.token_offsets == sorted(
            row.token_offsets
        )
        assert name != "plain" or "".join(_decode_token_spans(row)) == (text or "")


def test_token_offsets_map_to_source_bytes(spark, plain):
    row = encode_documents(make_documents(spark, ["the café\n𒀀!"]), plain).first()
    assert _decode_token_spans(row) == [
        "",
        "the",
        " café",
        "\n",
        "",
        "",
        "",
        "𒀀",
        "!",
        "",
    ]


def test_token_offsets_refer_to_text_before_normalisation(spark, mapped):
    row = encode_documents(
        make_documents(spark, ["  ｔｈｅ   ﬁrst cafe\u0301 "]),
        mapped,
        ["token_offsets", "decoded"],
    ).first()
    assert row.decoded == "the first café"
    assert _decode_token_spans(row) == ["", "ｔｈｅ", "   ﬁrst", " cafe\u0301", ""]


def test_normalisation_and_alignment_match_sentencepiece(mapped):
    processor = SentencePieceProcessor(model_proto=mapped.serialised)

    @settings(deadline=None, max_examples=200)
    @given(st.text(CHARACTERS, max_size=12).map("a{}".format))
    def check(text):
        expected, offsets = processor.normalize(text, with_offsets=True)
        code_points, source_offsets, end_offsets = mapped.normalise(
            Ragged.of_bytes(pa.array([text]))
        )
        assert "".join(map(chr, code_points.values)) == expected
        assert [*source_offsets, *end_offsets] == [
            len(text[:offset].encode()) for offset in offsets
        ]

    check()


def test_encode_decode_round_trip(spark, plain):
    texts = ["  two spaces, a\ttab and 😀\n", "", None]
    encoded_df = encode_documents(make_documents(spark, texts), plain)
    nullable_ids_df = encoded_df.withColumn(
        "token_ids", F.when(F.col("text").isNotNull(), F.col("token_ids"))
    )
    assert [
        row.decoded
        for row in sorted(decode_documents(nullable_ids_df, plain).collect())
    ] == texts


def test_encode_and_decode_query_matches_sentencepiece(spark, sample_dir, plain):
    processor = SentencePieceProcessor(model_proto=plain.serialised)
    texts = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    rows = queries.encode_and_decode(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        ids = processor.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        decoded = processor.decode(ids).encode()
        assert row[1:4] == (
            len(ids),
            sha256(packed).hexdigest(),
            sha256(decoded).hexdigest(),
        )
