"""Jobs that apply the text operators to whole input tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import bpe, html_extraction, language, mixing, quality, toxicity
from tablewright.llm.embedding_duplicates import GraphSettings, find_similar_vectors
from tablewright.llm.near_duplicates import MinHashSettings, find_near_duplicates
from tablewright.llm.token_counts import count_tokens
from tablewright.operators.joins import broadcast_if_small
from tablewright.sources.tables import load_table

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def extract_page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Infer each host's page template and use it to extract the main text of its pages."""
    pages = load_table(spark, input_dir, "pages")
    texts = html_extraction.extract_main_text(
        pages, html_extraction.infer_templates(pages)
    )
    return texts.select("page_id", "url", "text", "n_chars")


def encode_documents(
    spark: SparkSession, input_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, and hash both its token ids and the decoded text."""
    docs = load_table(spark, input_dir, "documents")
    round_trip = bpe.fit_codec(docs, tokenizer).encode_and_decode("text")
    return docs.select("doc_id", round_trip.alias("coded")).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("coded.ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def deduplicate_embeddings(
    spark: SparkSession, input_dir: str, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Cluster each label's embeddings by cosine similarity and keep one per connected component."""
    return find_similar_vectors(load_table(spark, input_dir, "embeddings"), settings)


def score_document_toxicity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the labels from training.

    ``predicted`` compares the score with 0.5, while ``flagged`` uses a per-language threshold.
    """
    docs = load_table(spark, input_dir, "documents").select("doc_id", "text", "lang")
    held_out = _fold_id(5) == 0
    labels = (
        load_table(spark, input_dir, "labels")
        .filter(~held_out)
        .select("doc_id", "toxic")
    )
    model = toxicity.fit_toxicity(docs.join(broadcast_if_small(labels, 32), "doc_id"))
    predicted = (
        (F.col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted")
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "threshold", "flagged"
    )


def mix_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's word allocation for a two-epoch mix sized at 150% of the corpus."""
    docs = load_table(spark, input_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS)
    ).allocation()


def count_document_tokens(
    spark: SparkSession,
    input_dir: str,
    tokenizer: str = WORD_TOKENIZER,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context limit."""
    token_counts = count_tokens(load_table(spark, input_dir, "documents"), tokenizer)
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    return token_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def judge_document_quality(
    spark: SparkSession,
    input_dir: str,
    rules: quality.QualityRules = quality.QualityRules(),
) -> DataFrame:
    """Evaluate each document against the quality rules, using ``source`` as its host."""
    evaluated = quality.evaluate_documents(
        load_table(spark, input_dir, "documents"), rules
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    reason_columns = ["rule_failed", "host", "host_failure_rate", "host_rejected"]
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", *reason_columns
    )


def deduplicate_documents(
    spark: SparkSession, input_dir: str, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag one per cluster as ``kept``."""
    return find_near_duplicates(
        load_table(spark, input_dir, "documents"), settings
    ).drop("digest")


def predict_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    docs = load_table(spark, input_dir, "documents")
    held_out = _fold_id(3) == 1
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.identify_languages(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _fold_id(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
