import base64
import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor

from classmill.errors import DataError
from classmill.frames import create_local_df
from classmill.llm import queries
from classmill.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from classmill.llm.tokenizing import SPLIT_PATTERN, ByteLevelTokenizer, tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def make_edge_case_texts():
    rng = random.Random(0)
    whitespace = " \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000"
    fragments = [
        *whitespace,
        "\x00",
        "  ",
        "'s",
        "'",
        "é",
        "Ā",
        "▁",
        "a",
        "the",
        "7",
        ".",
    ]
    unicode_chars = [
        chr(code_point)
        for code_point in rng.sample(range(0xE000, 0x30000), 3_000) + list(range(0x900))
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)]
    return (
        texts
        + [f"a{character}'s 1{character}" for character in unicode_chars]
        + ["x" * 5_000, " " * 5_000 + "y"]
    )


@pytest.fixture(scope="module")
def vocabulary():
    return ByteBpe.from_rank_file(tokenizer_path(queries.MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def by_tiktoken():
    with open(tokenizer_path(queries.MULTILINGUAL_RANKS), "rb") as file:
        ranks = {
            base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)
        }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_chunked_encoding_matches_reference_tokenizer(tokenizer, library_ids):
    texts = EDGE_CASE_TEXTS + make_edge_case_texts()
    assert tokenizer.encode(pa.array(texts)).to_lists().to_pylist() == list(
        map(library_ids, texts)
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(DataError, match="not a plain byte-level"):
        ByteLevelTokenizer(tokenizer_path("word_bpe_49k.json"))


def test_serialised_model_scores_pieces_by_negative_rank(vocabulary):
    processor = SentencePieceProcessor(model_proto=vocabulary.model)
    assert [processor.get_score(rank) for rank in (0, 300, 50_255)] == [
        0,
        -300,
        -50_255,
    ]
    assert processor.normalize("ﬁ  Ａ ") == "ﬁ  Ａ "


def test_token_ids_match_tiktoken_and_decode_to_original_bytes(
    spark, vocabulary, by_tiktoken, no_docs
):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *enumerate(make_edge_case_texts())], clashing=True
    )
    rows = decode_ids(encode_texts(docs_df, vocabulary), vocabulary).collect()
    assert [row[:2] for row in rows[: len(EDGE_CASE_ROWS)]] == EDGE_CASE_ROWS
    for row in rows:
        assert (row.ids, row.decoded) == (
            by_tiktoken(row.text or ""),
            (row.text or "").encode(),
        )
    assert encode_texts(no_docs, vocabulary).collect() == []


def test_tokenizes_million_character_runs(spark, vocabulary, tokenizer):
    texts = ["z" * 1_100_000, " " * 1_100_000 + "z"]
    docs_df = documents(spark, list(enumerate(texts)))
    assert [
        row[0].decode()
        for row in docs_df.select(vocabulary.round_trip(docs_df.text).decoded).collect()
    ] == texts
    assert tokenizer.encode(pa.array(texts)).lengths.min() > 100_000


def test_token_unreachable_by_merges_matches_only_whole_pre_token(spark):
    rows = encode_texts(
        documents(spark, [(1, "abc"), (2, "abcd")]), ByteBpe([*SINGLE_BYTES, b"abc"])
    ).collect()
    assert [row.ids for row in rows] == [[256], list(b"abcd")]


def test_rejects_unknown_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(Exception, match="out of bounds"):
        decode_ids(
            create_local_df(spark, [([256],)], "ids array<int>"), ByteBpe(SINGLE_BYTES)
        ).collect()
    with pytest.raises(DataError, match="every single byte"):
        ByteBpe(SINGLE_BYTES[1:])


def test_job_returns_digests_of_token_ids_and_decoded_bytes(
    spark, sample_dir, by_tiktoken
):
    def make_expected_row(doc_id, text):
        ids = by_tiktoken(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(x.encode()).hexdigest()
                for x in (",".join(map(str, ids)), text)
            ),
        )

    docs = (
        queries.read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(queries.encode_and_decode(spark, sample_dir).collect()) == sorted(
        make_expected_row(*row) for row in docs
    )
