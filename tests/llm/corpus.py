"""Synthetic test texts and helpers for reading the sample tables."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession

from tests.helpers import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \n\t \r\n",
    "a",
    " leading and trailing ",
    "two  spaces,   three\n\nand\ttabs \n mixed\n",
    "It's they're we've I'm we'll he'd don't 'tis ''s  's\n's IT'S",
    "no break   wide　 space  x next\u0085 line \x1c ▁ marker▁ x",
    "naïve café ́ İstanbul ΟΔΟΣ ß 東京は 晴れ 🙂🙂 ½ ٣",
    "<|endoftext|>",
    "a<|endoftext|>b \n\n<|endoftext|>'s  <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "1234567890 3.14 --- *** \x00 nul",
    "x" * 3_000,
    "ab" * 500 + " " * 300 + "=" * 777,
]
_FRAGMENTS = [
    " ",
    " ",
    "\n",
    " ",
    "'",
    "s",
    "ll",
    "re",
    "the",
    "é",
    "7",
    ".",
    "<|endoftext|>",
]

tricky_texts = st.lists(
    st.sampled_from(_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words. Texts from different seeds have no passages in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 7))) for _ in range(n_words)
    )


def documents(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", *enumerate(texts))


def read_sample_table(input_dir: str, table_name: str) -> pa.Table:
    return pq.read_table(Path(input_dir) / f"{table_name}.parquet")


def index_by_id(rows: DataFrame | pa.Table, key: str = "doc_id") -> dict[int, dict]:
    """Return the rows indexed by ``key``, asserting that the key is unique."""
    records = (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist()
    records_by_key = {record[key]: record for record in records}
    assert len(records_by_key) == len(records)
    return records_by_key


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
