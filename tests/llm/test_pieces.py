import struct
from collections import Counter
from hashlib import sha256
from importlib.resources import files
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from audiloom.llm.piece_model import PieceModel, _fields
from audiloom.llm.pieces import decode_ids, encode_texts, piece_overlap_mask, round_trip
from audiloom.llm.queries import PIECE_MODEL, piece_digests
from audiloom.llm.tables import read_table
from audiloom.llm.token_counts import resolve_tokenizer_path
from audiloom.sources.literals import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_and_check_extra_columns,
    documents,
    prose,
    with_edge_case_rows,
)

# Characters that normalisation composes, decomposes, drops or maps to spaces, plus some that require byte fallback.
EDGE_CASE_ALPHABET = [
    *"ab E.1 \n\t\x00\x01\x7f▁ＡｶﾞﷺΩ㍿ﬁİ¨漢😀🫨̣́ 　​�각",
    "the",
    "<s>",
]
UNIGRAM, BPE, WORDS, CHARACTERS = 1, 2, 3, 4
USER_DEFINED_PIECE_TYPE = 4


def field(field_number, payload):
    size, varint_prefix = len(payload), b""
    while size > 127:
        size, varint_prefix = size >> 7, varint_prefix + bytes([size & 127 | 128])
    return bytes([field_number << 3 | 2]) + varint_prefix + bytes([size]) + payload


@pytest.fixture(scope="module")
def definition():
    return resolve_tokenizer_path(PIECE_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(definition):
    return SentencePieceProcessor(model_proto=definition)


@pytest.fixture(scope="module")
def without_bytes(definition):
    """Return the model proto without its 256 byte-fallback pieces, so it can emit unknown tokens."""
    proto_fields = _fields(definition)
    no_byte_fallback = b"\x98\x02\x00"
    pieces = b"".join(
        field(1, piece) for piece in proto_fields[1][:3] + proto_fields[1][3 + 256 :]
    )
    return (
        pieces
        + field(2, proto_fields[2][0] + no_byte_fallback)
        + field(3, proto_fields[3][0])
    )


def encode_normaliser_spec(rules, leading_space, squeeze_spaces):
    charsmap = (
        (files("sentencepiece") / f"package_data/{rules}.bin").read_bytes()
        if rules
        else b""
    )
    return field(
        3, field(2, charsmap) + bytes([3 << 3, leading_space, 4 << 3, squeeze_spaces])
    )


@pytest.mark.parametrize("rules", [None, "nmt_nfkc", "nfkc_cf"])
@pytest.mark.parametrize(
    ("leading_space", "squeeze_spaces"), [(1, 0), (1, 1), (0, 0), (0, 1)]
)
def test_ids_and_byte_offsets_match_sentencepiece_for_each_normaliser(
    definition, rules, leading_space, squeeze_spaces
):
    assert_matches_sentencepiece(
        definition + encode_normaliser_spec(rules, leading_space, squeeze_spaces)
    )


@pytest.mark.parametrize("rules", [None, "nmt_nfkc"])
@pytest.mark.parametrize(
    ("kind", "byte_fallback"), [(UNIGRAM, True), (UNIGRAM, False), (BPE, False)]
)
def test_unigram_models_and_unknown_pieces_match_sentencepiece(
    definition, without_bytes, rules, kind, byte_fallback
):
    base_proto = definition if byte_fallback else without_bytes
    assert_matches_sentencepiece(
        base_proto
        + field(2, bytes([3 << 3, kind]))
        + encode_normaliser_spec(rules, 1, bool(rules))
    )


@pytest.mark.parametrize(
    ("rules", "squeeze_spaces"), [(None, 0), (None, 1), ("nmt_nfkc", 1), ("nfkc_cf", 0)]
)
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_user_defined_pieces_are_not_normalised(
    definition, kind, rules, squeeze_spaces
):
    user_symbols = ["<Mask>", "<Mask>Ａ", "Ａﬁ", "ﬁE", "\n\n", "▁<Sep>", "ｶ\t"]
    pieces = b"".join(
        field(1, field(1, piece.encode()) + bytes([3 << 3, USER_DEFINED_PIECE_TYPE]))
        for piece in user_symbols
    )
    specs = field(2, bytes([3 << 3, kind])) + encode_normaliser_spec(
        rules, 1, squeeze_spaces
    )
    assert_matches_sentencepiece(
        definition + pieces + specs,
        [*EDGE_CASE_ALPHABET, *user_symbols * 2, "<Sep>", "<Mas", "k>"],
    )


def test_unigram_model_without_bos_id_encodes_edge_case_rows(spark, without_bytes):
    missing_bos_piece = b"\xf2\x02\x08<absent>"
    model_proto = (
        without_bytes
        + field(2, bytes([3 << 3, UNIGRAM]) + missing_bos_piece)
        + encode_normaliser_spec("nmt_nfkc", 1, 1)
    )
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(model_proto)
    assert (
        reference.bos_id() < 0
        and model.encode(pa.array([], pa.string())).ids.to_pylist() == []
    )
    for row in collect_and_check_extra_columns(
        decode_ids(
            encode_texts(documents(spark, with_edge_case_rows([])), model), model
        )
    ):
        assert row.ids == reference.encode(
            row.text or "", add_eos=True
        ) and row.decoded == reference.decode(row.ids)
        assert len(row.starts) == len(row.ids) and row.starts[-1] == row.ends[
            -1
        ] == len((row.text or "").encode())


def assert_matches_sentencepiece(model_proto, alphabet=EDGE_CASE_ALPHABET):
    reference = SentencePieceProcessor(model_proto=model_proto)
    model = PieceModel(model_proto)
    rng = Random(0)
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(9))) for _ in range(3000)]
    texts += [*EDGE_CASE_TEXTS[1:], " " * 70 + "x", "ab" * 3000, prose(1, 3000)]
    encoded = model.encode(pa.array(texts), begin_and_end=False)
    for text, ids, starts, ends in zip(
        texts, *(column.to_pylist() for column in encoded), strict=True
    ):
        expected = reference.encode(text.encode(), out_type="offset_mapping")
        assert (ids, list(zip(starts, ends))) == (
            expected["ids"],
            expected["offsets"],
        ), repr(text)
    assert model.decode(encoded.ids).to_pylist() == [
        reference.decode(reference.encode(text)) for text in texts
    ]


def test_edge_case_rows_round_trip_and_spans_reconstruct_text(
    spark, definition, library
):
    input_rows = with_edge_case_rows([])
    model = PieceModel(definition)
    docs = documents(spark, input_rows).withColumnRenamed("lang", "IDS")
    rows = collect_and_check_extra_columns(decode_ids(encode_texts(docs, model), model))
    assert Counter((row.doc_id, row.decoded) for row in rows) == Counter(
        (doc_id, text or "") for doc_id, text in input_rows
    )
    for row in rows:
        text_bytes = (row.text or "").encode()
        assert row.ids == library.encode(row.text or "", add_bos=True, add_eos=True)
        assert (
            b"".join(
                text_bytes[start:end]
                for start, end in zip(row.starts, row.ends, strict=True)
            )
            == text_bytes
        )
    assert round_trip(docs.limit(0), model).collect() == []
    assert round_trip(
        docs.filter("text IS NULL"), model, keep=[]
    ).first().packed_ids == struct.pack("<2I", 1, 2)


def test_decode_handles_null_and_invalid_ids(spark, definition, library):
    id_lists = [None, [], [1, 2], [264, None, -5, 2**40], [243, 162, 264]]
    decoded = decode_ids(
        create_local_df(spark, zip(id_lists), "ids array<bigint>"),
        PieceModel(definition),
    ).collect()
    assert [row.decoded for row in decoded] == [
        "",
        "",
        "",
        library.decode([264, 0, 0, 0]),
        library.decode(id_lists[-1]),
    ]


def test_overlap_mask_selects_pieces_in_byte_span(spark, definition, library):
    encoded = encode_texts(
        documents(spark, [(1, "é: 🫨walrus, more")]), PieceModel(definition)
    )
    row = encoded.withColumn("mask", piece_overlap_mask(lit(4), lit(14))).first()
    assert (
        library.decode(
            [piece_id for piece_id, overlaps in zip(row.ids, row.mask) if overlaps]
        )
        == "🫨walrus"
    )


def test_rejects_unsupported_model_types(definition):
    unsupported_protos = [
        definition + field(2, bytes([3 << 3, kind])) for kind in (WORDS, CHARACTERS)
    ]
    for model_bytes in (*unsupported_protos, b"", b'{"model": {}}'):
        with pytest.raises(ValueError):
            PieceModel(model_bytes)


def test_piece_digests_query_matches_sentencepiece(spark, data_root, library):
    data_dir, expected = str(data_root / "sf0.01"), []
    for row in read_table(spark, data_dir, "documents").collect():
        ids = library.encode(row.text, add_bos=True, add_eos=True)
        packed, decoded = (
            struct.pack(f"<{len(ids)}I", *ids),
            library.decode(ids).encode(),
        )
        digests = (sha256(payload).hexdigest() for payload in (packed, decoded))
        spans = library.encode(row.text.encode(), out_type="offset_mapping")["offsets"]
        expected.append((row.doc_id, len(ids), *digests, spans[:2047][-1][1]))
    assert sorted(map(tuple, piece_digests(spark, data_dir).collect())) == sorted(
        expected
    )
