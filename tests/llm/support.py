"""Small synthetic corpora and the edge-case rows that every operator must handle."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

Document = tuple[int | None, str | None]

SYLLABLES = "ba be do en er fi ga he in ka lo mu na or pe ra si th un ve".split()
VOCABULARY = SYLLABLES + [first + second for first in SYLLABLES for second in SYLLABLES]


def generate_prose(seed: int, num_words: int) -> str:
    """Generate synthetic sentences; texts from different seeds share no long word sequence."""
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=num_words)
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def make_edge_case_documents() -> list[Document]:
    """Return documents with null, empty or very long text, unusual characters, and null or duplicate IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\x0b\x0c\r "),
        (9004, "word"),
        (9005, "Ünï\u00a0cödé \U0001f600\x00 İ\u2028x\r\nsecond\x1cline\n\n"),
        (9006, generate_prose(9006, 30_000)),
        (9007, generate_prose(9007, 60)),
        (9007, generate_prose(9007, 60)),
        (9008, generate_prose(9008, 70)),
        (9008, generate_prose(9007, 60) + " " + generate_prose(9009, 20)),
        (None, generate_prose(9008, 70)),
        (None, None),
        (-(2**63), generate_prose(9010, 60)),
        (2**63 - 1, generate_prose(9010, 60)),
    ]


def make_hash_collision_words() -> list[str]:
    """Return the Thue-Morse word and its complement, which collide in polynomial hashes mod 2**64."""
    return [
        "".join(alphabet[i.bit_count() % 2] for i in range(1_024))
        for alphabet in ("ab", "ba")
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]


def positions_to_spans(positions: set[int]) -> list[dict]:
    """Merge consecutive positions into maximal half-open spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def get_sample_dir(name: str | None = None) -> str:
    return str(
        Path(os.environ["TEST_DATA_DIR"])
        / (name or os.environ.get("TEST_SAMPLE", "sf0.01"))
    )


def read_sample_rows(table: str, name: str | None = None) -> list[dict]:
    return pq.read_table(f"{get_sample_dir(name)}/{table}.parquet").to_pylist()
