"""Tests that results are independent of row order and file layout, so task retries are safe."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablewright.llm import queries
from tests.helpers import assert_same_rows
from tests.llm.corpus import read_sample_table


@pytest.fixture(scope="module")
def shuffled_dir(small_dir, tmp_path_factory) -> str:
    """Shuffle each small sample table into three Parquet files and return the root directory."""
    root = tmp_path_factory.mktemp("shuffled")
    rng = np.random.default_rng(1)
    for table_name in ("documents", "embeddings", "labels", "pages"):
        rows = read_sample_table(small_dir, table_name)
        table_dir = Path(root, f"{table_name}.parquet")
        table_dir.mkdir()
        for file_index, row_indices in enumerate(
            np.array_split(rng.permutation(len(rows)), 3)
        ):
            pq.write_table(rows.take(row_indices), table_dir / f"{file_index}.parquet")
    return str(root)


@pytest.mark.parametrize(
    "job",
    [
        queries.extract_page_texts,
        queries.deduplicate_embeddings,
        queries.score_document_toxicity,
        queries.mix_documents,
        queries.deduplicate_documents,
        queries.predict_languages,
    ],
)
def test_shuffled_input_produces_same_rows(spark, small_dir, shuffled_dir, job):
    assert_same_rows(job(spark, shuffled_dir), job(spark, small_dir), tolerance=1e-5)
