"""Token files: a round trip, and the ids of the tokenizer itself."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from odoframe.llm import token_files
from odoframe.session import run_folder

PIECES = ["a", "word", "'s", " ", " ", "  ", "\n", "\t", "\xa0", "\x1c", "\x85", "é", "漢", "1", "²", "-", "'", "ll", "​", "\r\n", "<|endoftext|>"]


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_text()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_agrees_with_the_tokenizer(name):
    definition, rng = Path(os.environ["TOKENIZER_DIR"], name).read_text(), random.Random(3)
    encoder, plain = token_files.Encoder(definition), Tokenizer.from_str(definition)
    for _ in range(2000):
        text = "".join(rng.choices(PIECES, [5] * (len(PIECES) - 1) + [1], k=rng.randrange(12)))
        assert np.frombuffer(encoder(text), "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("file_bytes", [1 << 20, 500])
def test_documents_come_back(spark, definition, file_bytes):
    rng = random.Random(4)
    texts = [None, "", "   ", "short", "word " * 30_000, *(" ".join(f"w{rng.randrange(99)}" for _ in range(rng.randrange(200))) for _ in range(60))]
    rows = [*((3 * i, t) for i, t in enumerate(texts)), (9, "short")]
    folder, plain = run_folder(spark, "token-test"), Tokenizer.from_str(definition)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as id", "2 as start").repartition(5)
    token_files.write_token_files(docs, folder, definition, 0, file_bytes=file_bytes)
    found = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda r: r.start)
    expected = {i: plain.encode(t or "", add_special_tokens=False).ids + [0] for i, t in rows}
    assert [r.id for r in found] == sorted(i for i, _ in rows)
    at = 0
    for row in found:
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (at, len(expected[row.id]), expected[row.id])
        at += row.n_tokens
    assert token_files.read_document(spark, folder, 12).tolist() == expected[12]
    assert token_files.read_document(spark, folder, 13) is None


def test_no_documents(spark, definition):
    folder = run_folder(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, definition)
    assert token_files.read_token_files(spark, folder).collect() == []
