"""Helpers for building small test corpora. All text is synthetic."""

import os
import random
from functools import cache
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from quarterbook.llm.tokens import DEFAULT_VOCABULARY

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's 3.14, isn't it?  Yes NO maybe\x1cso",
    "Été ÉTÉ été ́x ΟΔΟΣ İ straße 漢字かな 🙂🙂",
    "a<|endoftext|>b <|startoftext|> nul\x00byte",
    "x" * 3000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 2000) -> str:
    """Generate ``num_words`` alphabetic words, sampled uniformly from a vocabulary of ``vocab_size`` words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioukstnr")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def create_df(spark, rows, schema: str = DOCS_SCHEMA, partitions: int = 2):
    return spark.createDataFrame(
        spark.sparkContext.parallelize(list(rows), partitions), schema
    )


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(get_vocabulary_path(name)))


def encode_with_reference_tokenizer(
    text: str | None, name: str = DEFAULT_VOCABULARY
) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def ascii_lower(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return (text or "").encode().lower().decode()
