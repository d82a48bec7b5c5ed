from __future__ import annotations

import base64
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import tiktoken

from footfall.llm.byte_pairs import SPLIT_PATTERN, Vocabulary
from footfall.llm.words import get_tokenizer_path


@pytest.fixture(scope="session")
def corpus_dir(samples: Path) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_texts(corpus_dir: str) -> dict[int, str]:
    return {
        row["doc_id"]: row["text"] or ""
        for row in pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    }


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def known_encoding() -> tiktoken.Encoding:
    lines = Path(get_tokenizer_path("byte_bpe_50k.tiktoken")).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
