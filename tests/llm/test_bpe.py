import hashlib
import os
import random
import string
import struct

import pytest
import tiktoken
from pyspark.sql import functions as F

from tests.llm.support import (
    create_documents_df,
    make_edge_case_documents,
    generate_prose,
    get_sample_dir,
    read_sample_rows,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from wardbook.llm import bpe
from wardbook.llm.queries import RANK_FILE, read_vocabulary, token_digests
from wardbook.llm.unicode_classes import to_java_regex

PUBLISHED_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TEXTS = [
    (" " + "qz" * 63 + " " + "qz" * 64 + " ÿþ\x00\x01") * 50,
    "Hello world, it's we'll I'M 'tis they've  spaced   out \n\n\t x\u00a0\u2003y\u0085z\x1c\x1d ",
    "naïve café Straße ǅ 3.14159 ½ ٣٤ 2024年 日本語のテキスト 한국어 привет e\u0301 \U0001f468\u200d\U0001f469",
    "<|endoftext|> aaa aaaa aaaaa ababab ...... ------- \ufeff\ufffd",
    "".join(
        f"{chr(code_point)}'s {chr(code_point)}7 "
        for code_point in (0x870, 0x31350, 0x1E4D0, 0x11F50)
    ),
    "a" * 30_001 + " " * 5_000 + "ha" * 3_000 + "=" * 2_500 + "語" * 900,
    "".join(random.Random(1).choices("acgt", k=bpe.LONG_WORD_BYTES + 1)),
    "".join(random.Random(2).choices("etaoin", k=bpe.LONG_WORD_BYTES)),
    "".join(random.Random(3).choices("ab1 '\nsé.\t", k=3_000)),
    "".join(random.Random(4).choices(string.ascii_lowercase, k=20_000)),
    "".join(random.Random(5).choices("aZéЖ語\U00020000", k=2_000)),
    "".join(random.Random(6).choices("\x00\x7f.-=€\U0001f600", k=2_000)),
]


def build_tiktoken_encoding(vocabulary: bpe.Vocabulary) -> tiktoken.Encoding:
    ranks = {piece: rank for rank, piece in enumerate(vocabulary.pieces)}
    return tiktoken.Encoding(
        "test", pat_str=PUBLISHED_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize(
    ("rank_file", "max_table_bytes"),
    [(RANK_FILE, 10_000), ("byte_bpe_50k.tiktoken", 0)],
)
def test_token_ids_match_tiktoken_and_round_trip(spark, rank_file, max_table_bytes):
    vocabulary = read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], rank_file))
    rows = [*enumerate(TEXTS), *make_edge_case_documents()]
    encoded_df = bpe.encode(
        create_documents_df(spark, rows), vocabulary, max_table_bytes
    )
    actual = collect_rows(bpe.decode(encoded_df, vocabulary))
    reference = build_tiktoken_encoding(vocabulary)
    assert len(actual) == len(rows)
    for row in actual:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or ""), row[
            "doc_id"
        ]
        assert row["decoded"] == (row["text"] or "").encode()


def test_sample_digests_match_tiktoken(spark):
    reference = build_tiktoken_encoding(read_vocabulary())

    def compute_expected_row(document):
        text = document["text"] or ""
        ids = reference.encode_ordinary(text)
        return {
            "doc_id": document["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }

    assert_same_rows(
        token_digests(spark, get_sample_dir()),
        map(compute_expected_row, read_sample_rows("documents")),
    )


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s", r"[^\s\p{L}\p{N}]"])
def test_unicode_classes_match_tiktoken_for_all_code_points(spark, pattern):
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    ranks = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    matches = F.regexp_extract_all("text", F.lit(to_java_regex(f"{pattern}+")), 0)
    (actual,) = (
        create_documents_df(spark, [(1, all_chars)])
        .select(F.array_join(matches, ""))
        .collect()[0]
    )
    assert set(actual) == set(reference.decode(reference.encode_ordinary(all_chars)))


def test_encode_plan_has_no_python_udfs_or_per_row_table_copies(spark):
    encoded_df = bpe.encode(
        create_documents_df(spark, [(1, generate_prose(1, 50))]), read_vocabulary()
    )
    assert "Python" not in get_physical_plan(
        encoded_df
    ) and "spare_" not in get_physical_plan(encoded_df)


def test_unknown_ids_decode_to_replacement_character(spark):
    df = spark.createDataFrame(
        [([1, None, -1, 9, 0],), ([],), (None,)], "token_ids array<int>"
    )
    decoded_rows = bpe.decode(df, bpe.Vocabulary([b"\xff", b"ab"])).collect()
    assert [row.decoded for row in decoded_rows] == [
        b"ab" + "\ufffd".encode() * 3 + b"\xff",
        b"",
        None,
    ]


def test_rejects_vocabulary_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="every byte"):
        bpe.Vocabulary.read(tmp_path / "ranks")
