"""Test that the transducer codec encodes and decodes identically to the tokenizers library."""

from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tablewright.llm.arrays import (
    to_list_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)
from tablewright.llm.bpe import fit_codec
from tablewright.llm.byte_pairs import WordSplitter, merge_words, parse_vocabulary
from tablewright.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, encode_documents
from tablewright.llm.tokenizer_files import read_tokenizer_file
from tablewright.llm.transducer import (
    Transducer,
    compile_transducer,
    build_minimal_states,
)
from tests.helpers import to_sorted_rows, table, values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    make_random_text,
    read_sample_table,
    tricky_texts,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_buffer(read_tokenizer_file(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def vocabulary():
    return parse_vocabulary(read_tokenizer_file(BYTE_TOKENIZER))


def encode_with_library(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(texts=st.lists(tricky_texts, min_size=1, max_size=4))
def test_splitting_and_merging_match_library(library, vocabulary, texts):
    words, word_offsets = WordSplitter(vocabulary.added)(pa.array(texts))
    ids, counts = merge_words(vocabulary, words)
    merged = zip(
        words.to_pylist(), to_list_array(ids, lengths_to_offsets(counts)).to_pylist()
    )
    ids_per_word = [
        [vocabulary.added[w]] if w in vocabulary.added else token_ids
        for w, token_ids in merged
    ]
    for text, start, stop in zip(texts, word_offsets, word_offsets[1:]):
        assert sum(ids_per_word[start:stop], []) == encode_with_library(library, text)


@settings(max_examples=100, deadline=None)
@given(
    lexicon=st.dictionaries(
        st.text("ab\x00ÿ", min_size=1, max_size=5).map(str.encode),
        st.lists(st.integers(0, 3), min_size=1, max_size=4),
    ),
    others=st.lists(st.text("abc", max_size=6).map(str.encode)),
)
def test_transducer_lookup_matches_lexicon(tmp_path_factory, lexicon, others):
    path = tmp_path_factory.mktemp("lexicon") / "words.fst"
    path.write_bytes(compile_transducer(lexicon))
    words = [*others, *lexicon]
    ids, counts = Transducer(str(path)).look_up(
        *get_bytes_and_offsets(pa.array(words, pa.binary()))
    )
    assert to_list_array(ids, lengths_to_offsets(counts)).to_pylist() == [
        lexicon.get(w, []) for w in words
    ]


def test_common_suffixes_share_states():
    prefixes = {b"w": 1, b"t": 2, b"b": 3}
    suffixes = {b"alking": 7, b"alked": 8}
    lexicon = {
        prefix + suffix: [i, j]
        for prefix, i in prefixes.items()
        for suffix, j in suffixes.items()
    }
    single_prefix_lexicon = {
        word: ids for word, ids in lexicon.items() if word.startswith(b"w")
    }
    assert (
        len(build_minimal_states(lexicon)[0])
        == len(build_minimal_states(single_prefix_lexicon)[0])
        == 10
    )


@pytest.mark.parametrize("n_words", [0, 5, 10_000])
def test_encoding_is_independent_of_lexicon_size_and_round_trips(
    spark, library, n_words
):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_random_text(1, 3_000)]
    docs = documents(spark, *texts)
    codec = fit_codec(docs, BYTE_TOKENIZER, n_words=n_words)
    encoded = docs.withColumn("ids", codec.encode("text"))
    actual = index_by_id(encoded.withColumn("back", codec.decode("ids")))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["ids"] == encode_with_library(library, text)
        assert actual[doc_id]["back"] == (text or "")


def test_text_longer_than_chunk_is_fully_encoded(spark, library):
    line = f" {make_random_text(2, 100)}"
    docs = documents(spark, "first", line * 4_000, "last")
    actual = index_by_id(
        docs.withColumn("ids", fit_codec(docs, BYTE_TOKENIZER).encode("text"))
    )
    assert actual[1]["ids"] == encode_with_library(library, line) * 4_000
    assert actual[2]["ids"] == encode_with_library(library, "last")


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark, library):
    truncated_ids = encode_with_library(library, "é 🙂")[:-1]
    id_arrays = values(
        spark, "array<int>", None, [], [64, None, -1, 999_999, 65], truncated_ids
    )
    decoded = id_arrays.select(fit_codec(documents(spark), BYTE_TOKENIZER).decode("x"))
    assert to_sorted_rows(decoded) == to_sorted_rows(
        [("",), ("",), ("ab",), (library.decode(truncated_ids),)]
    )


def test_handles_duplicate_rows_column_name_collisions_and_empty_input(spark, library):
    row = (None, "to be", "kept", 7)
    docs = table(spark, "doc_id long, text string, word string, n int", row, row)
    encoded = fit_codec(docs, BYTE_TOKENIZER).encode("text")
    assert (
        to_sorted_rows(docs.withColumn("ids", encoded))
        == [(*row, encode_with_library(library, "to be"))] * 2
    )
    assert documents(spark).select(encoded).collect() == []


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        fit_codec(documents(spark), WORD_TOKENIZER)


def test_job_digests_match_library(spark, library, small_dir):
    digests = index_by_id(encode_documents(spark, small_dir))
    docs = index_by_id(read_sample_table(small_dir, "documents"))
    assert digests.keys() == docs.keys()
    for doc_id, doc in docs.items():
        ids = encode_with_library(library, doc["text"])
        decoded = library.decode(ids, skip_special_tokens=False)
        assert digests[doc_id]["n_tokens"] == len(ids)
        assert (
            digests[doc_id]["ids_sha256"]
            == sha256(",".join(map(str, ids)).encode()).hexdigest()
        )
        assert digests[doc_id]["decoded_sha256"] == sha256(decoded.encode()).hexdigest()
