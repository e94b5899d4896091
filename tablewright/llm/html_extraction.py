"""Extract the main text of web pages using templates inferred from pages on the same host.

A token's occurrence vector has one entry per page of its host and is never materialized. It is
fingerprinted as a sum over pages instead, which allows partial aggregation on each partition before
the shuffle, regardless of how many pages a host has.

Tokens are counted per host but collected per *layout*, the set of elements on a page. A layout only
includes tokens present on all of its pages, so template size is bounded by the size of one page.
"""

import pickle
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col, make_unique_column_names
from tablewright.llm.html_pages import Page
from tablewright.llm.html_templates import (
    Template,
    Token,
    infer_template,
    extract_article_text,
    fingerprint_layout,
    tokenize_page,
)
from tablewright.llm.text import extract_host, map_texts, sanitize_text
from tablewright.operators.joins import broadcast_if_small, build_group_lookup
from tablewright.sources.scratch import materialize, materialize_result

_TOKEN_FIELDS = {
    "token": pa.int64(),
    "parent": pa.int64(),
    "tag": pa.string(),
    "n_times": pa.int64(),
    "position": pa.int64(),
    "chars": pa.int64(),
    "page_chars": pa.int64(),
    "layout": pa.int64(),
}
_PAGE_TOKENS_SCHEMA = """
    array<struct<
        token long, parent long, tag string, n_times long, position long, chars long,
        page_chars long, layout long
    >>
"""


def infer_templates(
    pages: DataFrame,
    min_pages: int = 3,
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
) -> DataFrame:
    """Return a materialized DataFrame with one ``template`` per ``host`` and ``layout``.

    A token is included if it appears on at least ``min_pages`` of the host's pages, regardless of
    their layouts or the host's total page count. Hosts with fewer pages get no template.
    """
    hosted = pages.select(extract_host(url).alias("host"), col(html).alias("html"))
    hosted = hosted.filter(F.col("host").isNotNull())
    return materialize_result(
        pages.sparkSession, partial(_infer_host_templates, hosted, min_pages)
    )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    url: ColumnOrName = "url",
    html: ColumnOrName = "html",
) -> DataFrame:
    """Add or replace the ``text`` and ``n_chars`` columns with each page's article and its length.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with a single space. Null or empty pages yield empty text, and long pages are not truncated.
    Pages with a null URL, or with no template for their host and layout, fall back to structural
    heuristics. Ties between slots go to the first. All rows are preserved, including duplicates.
    """

    @F.arrow_udf("string")
    def extract_articles(htmls: pa.Array, pickled_templates: pa.Array) -> pa.Array:
        encoded = pickled_templates.dictionary_encode()
        lookup = [
            Template(*pickle.loads(blob)) for blob in encoded.dictionary.to_pylist()
        ]
        lookup, indices = [*lookup, Template()], encoded.indices.fill_null(
            -1
        ).to_pylist()
        texts = (
            extract_article_text(Page(page.as_py()), lookup[i])
            for page, i in zip(htmls, indices)
        )
        return pa.array(texts, pa.string())

    row_bytes = F.octet_length("host") + F.octet_length("template") + 56
    temp_cols = make_unique_column_names(
        ["host", "layout", "template", "own_layout"], "_", pages.columns
    )
    host, layout, template, page_layout = temp_cols
    templates = broadcast_if_small(
        templates.select("host", "layout", "template"), row_bytes
    )
    join_condition = (extract_host(url) == F.col(host)) & (
        F.col(page_layout) == F.col(layout)
    )
    return (
        pages.withColumn(
            page_layout, map_texts(html, lambda: _fingerprint_layouts, "long")
        )
        .join(templates.toDF(host, layout, template), join_condition, "left")
        .withColumn("text", extract_articles(sanitize_text(html), template))
        .withColumn("n_chars", F.length("text").cast("long"))
        .drop(*temp_cols)
    )


def _infer_host_templates(hosted: DataFrame, min_pages: int) -> DataFrame:
    is_element = F.col("tag").isNotNull()
    is_recurring = F.col("n_pages") >= min_pages
    # Sum three independent 20-bit slices of the page hash: enough bits in total, with no overflow.
    hash_slices = {
        f"mark{i}": F.shiftright("page", 20 * i).bitwiseAND(2**20 - 1) for i in range(3)
    }
    sums = [
        F.sum(name).alias(name)
        for name in ("n_times", "position", "chars", "page_chars")
    ]
    counts = materialize(
        hosted.select(
            "host",
            F.xxhash64("html").alias("page"),
            map_texts("html", lambda: _tokenize_pages, _PAGE_TOKENS_SCHEMA).alias(
                "tokens"
            ),
        )
        # With plain inline, Spark would parse every page a second time to check that it has tokens.
        .select("host", "page", F.inline_outer("tokens"))
        # Aggregate elements per layout first; aggregate text tokens directly per host.
        .withColumn("layout", F.when(is_element, F.col("layout")))
        .groupBy("host", "layout", "token", "parent", "tag")
        .agg(
            *[
                F.sum(bits * F.col("n_times")).alias(name)
                for name, bits in hash_slices.items()
            ],
            F.count("*").alias("n_pages"),
            *sums,
        )
        .filter(is_element | is_recurring)
    )
    vector_hash = F.xxhash64(*map(F.sum, hash_slices))
    tokens = materialize(
        counts.groupBy("host", "token", "parent", "tag")
        .agg(vector_hash.alias("vector"), F.sum("n_pages").alias("n_pages"), *sums)
        .filter(is_recurring)
    )
    return (
        counts.filter(is_element)
        .select("host", "layout", F.col("token").alias("anchor"))
        .join(_assign_anchors(tokens), ["host", "anchor"])
        .groupBy("host", "layout")
        .agg(F.collect_list(F.struct(*Token._fields)).alias("tokens"))
        .mapInArrow(
            _infer_layout_templates, "host string, layout long, template binary"
        )
    )


def _assign_anchors(tokens: DataFrame) -> DataFrame:
    """Assign each token an ``anchor`` element with the same occurrence vector.

    An equivalence class must contain markup, so text tokens without an anchor are dropped and only
    contribute to their parent element's statistics.
    """
    is_element = F.col("tag").isNotNull()
    n_pages = F.col("n_pages")
    elements = tokens.filter(is_element)
    text_chars = F.when(~is_element, F.col("chars"))
    anchors = build_group_lookup(
        elements, ["host", "vector"], F.min("token").alias("anchor")
    )
    child_stats = tokens.groupBy("host", F.col("parent").alias("token")).agg(
        F.sum(text_chars).alias("stock"),
        F.sum(text_chars - text_chars / n_pages).alias("repeated"),
        F.sum(text_chars * (n_pages - 1.0)).alias("overlap"),
        F.max(F.when(is_element, n_pages)).alias("n_nested"),
    )
    anchored = tokens.join(anchors, ["host", "vector"])
    return materialize(anchored.join(child_stats, ["host", "token"], "left").fillna(0))


def _tokenize_pages(htmls: pa.Array) -> pa.Array:
    rows = []
    for page in map(Page, htmls.to_pylist()):
        tokens, layout = tokenize_page(page), fingerprint_layout(page)
        page_chars = sum(chars for _, _, tag, _, _, chars in tokens if tag)
        rows.append([(*token, page_chars, layout) for token in tokens])
    return pa.array(rows, pa.list_(pa.struct(_TOKEN_FIELDS)))


def _fingerprint_layouts(htmls: pa.Array) -> pa.Array:
    return pa.array(
        [fingerprint_layout(Page(html)) for html in htmls.to_pylist()], pa.int64()
    )


def _infer_layout_templates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        token_lists = (
            [Token(**row) for row in tokens.as_py()] for tokens in batch["tokens"]
        )
        templates = [
            pickle.dumps(tuple(infer_template(tokens))) for tokens in token_lists
        ]
        keys = batch.select(["host", "layout"])
        yield keys.append_column("template", pa.array(templates, pa.binary()))
