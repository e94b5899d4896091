"""Integration tests that run the corpus pipeline stages in sequence."""

from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from tablewright.llm.queries import BYTE_TOKENIZER
from tablewright.llm.tokenizer_files import read_tokenizer_file
from tablewright.sources.scratch import materialize
from tests.helpers import table
from tests.llm.corpus import index_by_id, make_random_text, read_sample_table

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score int, kept int"


def test_each_stage_processes_previous_stage_output(spark):
    valid = [
        (doc_id, make_random_text(seed, 80))
        for seed, doc_id in enumerate([None, 0, *range(20)])
    ]
    valid.append((20, make_random_text(99, 20_000)))
    no_language = [(30, None), (31, ""), (32, "1 2 3 " * 9)]
    low_quality = [(40, "short"), (41, "a b " * 50)]
    duplicates = [valid[5], (50, valid[6][1]), (51, f"{valid[7][1]} more")]
    rows = [*valid, *no_language, *low_quality, *duplicates]
    labelled_rows = [
        (doc_id, text, *(("xx", "s") if doc_id else (None, None)), 0, 1, 2)
        for doc_id, text in rows
    ]
    docs_df = table(spark, DOCS, *labelled_rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, ""))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(
            Counter(map(tuple, docs_df.select("doc_id", "text").collect()))
        )
    assert stage_outputs[:3] == [
        Counter(valid + low_quality + duplicates),
        Counter(valid + duplicates),
        Counter(valid),
    ]
    assert stage_outputs[3].keys() == set(valid) and set(stage_outputs[3].values()) == {
        1,
        2,
    }
    tokenized_rows = corpus_pipeline.tokenize(spark, docs_df, "").collect()
    assert len(tokenized_rows) == stage_outputs[3].total() and all(
        row.decodes_back for row in tokenized_rows
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    table(spark, DOCS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_run_tokenizes_mix_of_deduplicated_texts(spark, small_dir):
    docs = index_by_id(read_sample_table(small_dir, "documents"))
    reference_tokenizer = Tokenizer.from_buffer(read_tokenizer_file(BYTE_TOKENIZER))
    mixed_rows = corpus_pipeline.run(spark, small_dir).collect()
    for row in mixed_rows:
        assert row.token_ids == reference_tokenizer.encode(docs[row.doc_id]["text"]).ids
    id_counts = Counter(row.doc_id for row in mixed_rows)
    assert (
        len({docs[doc_id]["text"] for doc_id in id_counts})
        == len(id_counts)
        > len(docs) / 2
    )
    assert max(id_counts.values()) == 2
