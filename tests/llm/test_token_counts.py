"""Tests that chunked token counts match the tokenizer libraries' counts for unsplit texts."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tablewright.llm.arrays import get_bytes_and_offsets
from tablewright.llm.queries import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    count_document_tokens,
)
from tablewright.llm.token_counts import count_tokens, find_safe_split_offsets
from tablewright.llm.tokenizer_files import read_tokenizer_file
from tests.helpers import to_sorted_rows, table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_random_text,
    read_sample_table,
)


def count_tokens_with_library(tokenizer: str, texts: list[str]) -> list[int]:
    content = read_tokenizer_file(tokenizer)
    if tokenizer.endswith(".model"):
        return list(map(len, SentencePieceProcessor(model_proto=content).encode(texts)))
    encodings = Tokenizer.from_buffer(content).encode_batch(
        texts, add_special_tokens=False
    )
    return list(map(len, encodings))


@pytest.mark.parametrize(
    "tokenizer", [WORD_TOKENIZER, BYTE_TOKENIZER, "piece_bpe_32k.model"]
)
def test_counts_match_tokenizer_library(spark, tokenizer):
    rng = random.Random(1)
    fragments = [*"    \n\t 　▁́'.7é東", "the", "'s", "<|endoftext|>", "</s>"]
    fuzz_texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 20))) for _ in range(3_000)
    ]
    texts = [*EDGE_CASE_TEXTS, *fuzz_texts, make_random_text(1, 5_000)]
    results = index_by_id(
        count_tokens(documents(spark, *texts), tokenizer, batch_bytes=1_000)
    )
    texts = [text or "" for text in texts]
    for doc_id, (text, n_tokens) in enumerate(
        zip(texts, count_tokens_with_library(tokenizer, texts))
    ):
        assert results[doc_id]["n_tokens"] == n_tokens, text
        assert results[doc_id]["n_bytes"] == len(text.encode())


def test_ignores_tokenizer_truncation_and_padding(spark, tmp_path):
    tokenizer = Tokenizer.from_buffer(read_tokenizer_file(WORD_TOKENIZER))
    tokenizer.enable_truncation(2)
    tokenizer.enable_padding(length=9)
    tokenizer.save(path := str(tmp_path / "truncating.json"))
    line = f"{make_random_text(2, 100)} "
    result = (
        count_tokens(documents(spark, line * 5_000), path).select("n_tokens").first()
    )
    assert (
        result.n_tokens == 5_000 * count_tokens_with_library(WORD_TOKENIZER, [line])[0]
    )


@pytest.mark.parametrize("tokenizer", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_splits_long_texts_without_spaces_at_line_breaks(spark, tokenizer):
    texts = [
        make_random_text(3, 5_000).replace(" ", "\n"),
        "きょうの東京は晴れ。\n" * 2_000,
    ]
    assert (
        np.diff(
            find_safe_split_offsets(
                *get_bytes_and_offsets(pa.array(texts)), at_line_breaks=True
            )
        ).max()
        < 40
    )
    results = index_by_id(count_tokens(documents(spark, *texts), tokenizer))
    assert [results[i]["n_tokens"] for i in (0, 1)] == count_tokens_with_library(
        tokenizer, texts
    )


def test_splits_only_at_spaces_when_tokenizer_merges_lines(spark, tmp_path):
    config = json.loads(read_tokenizer_file(BYTE_TOKENIZER))
    config["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": ".\n"},
        "content": ".",
    }
    (path := tmp_path / "joining.json").write_text(json.dumps(config))
    text = "First line.\nSecond line.\nThird"
    result = count_tokens(documents(spark, text), str(path)).first()
    assert [result.n_tokens] == count_tokens_with_library(str(path), [text])


def test_rejects_tokenizer_when_splitting_at_spaces_is_unsafe(spark, tmp_path):
    config = json.loads(read_tokenizer_file(BYTE_TOKENIZER))
    config["normalizer"] = {"type": "Prepend", "prepend": "start"}
    (path := tmp_path / "prefixing.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="do not end at the spaces"):
        count_tokens(documents(spark), str(path))


def test_handles_duplicates_column_collisions_and_empty_input(spark):
    row = (None, "to be", "old")
    docs_df = table(spark, "doc_id long, text string, n_tokens string", row, row)
    result_df = count_tokens(docs_df, WORD_TOKENIZER).select(
        "doc_id", "n_bytes", "n_tokens"
    )
    assert to_sorted_rows(result_df) == [(None, 5, 2)] * 2
    assert count_tokens(documents(spark), WORD_TOKENIZER).collect() == []


def test_job_counts_tokens_for_every_document(spark, small_dir):
    docs = read_sample_table(small_dir, "documents").to_pydict()
    counts = zip(
        docs["doc_id"],
        docs["text"],
        count_tokens_with_library(WORD_TOKENIZER, docs["text"]),
    )
    expected = [(doc_id, len(text.encode()), n, n > 2048) for doc_id, text, n in counts]
    assert to_sorted_rows(count_document_tokens(spark, small_dir)) == to_sorted_rows(
        expected
    )
