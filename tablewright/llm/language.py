"""Language identification by cross parsing (Ziv and Merhav, 1993).

Each text is greedily split into the longest phrases that occur in a language's sample text, using
the sample's suffix automaton at one transition per byte. The phrase count times the log of the
sample length estimates the text's cross-entropy under that language, and the lowest is selected.
"""

from collections import defaultdict
from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.names import ColumnOrName, col
from tablewright.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    concat_ranges,
)
from tablewright.llm.text import to_struct_array, map_texts, sanitize_text
from tablewright.operators.joins import build_group_lookup

UNDETERMINED = "und"
# Texts are parsed in windows of this many bytes, vectorized across thousands of windows.
WINDOW_BYTES = 256
_EXCERPT_CHARS = 250
# Sample about this many texts per excerpt, since near-duplicates may yield identical excerpts.
_CANDIDATES_PER_EXCERPT = 20
# A script absent from all samples needs one phrase per byte; a known one at most half as many.
_MIN_PHRASE_BYTES = 1.5
# This byte never occurs in valid UTF-8.
_PADDING = 0xFF

# The byte-to-column mapping and the flattened state transition table.
Parser = tuple[np.ndarray, np.ndarray]


class LanguageModel:
    """One suffix automaton per language, each using about 200 bytes of memory per sample byte."""

    def __init__(self, spark: SparkSession, samples: Mapping[str, str]):
        self.languages = sorted(samples)
        data, offsets = _normalize_texts(
            pa.array(map(samples.get, self.languages), pa.string())
        )
        parsers = [
            build_parser(data[a:b].tobytes()) for a, b in zip(offsets, offsets[1:])
        ]
        self._phrase_costs = np.log(np.diff(offsets) + 2)
        self._parsers = spark.sparkContext.broadcast(parsers)

    def predict(self, text: ColumnOrName) -> Column:
        """Return a struct of the predicted language ``lang_pred`` and its confidence ``score``."""
        classify = partial(_classify, self.languages, self._parsers, self._phrase_costs)
        return map_texts(text, lambda: classify, "lang_pred string, score double")


def fit_language_model(
    docs: DataFrame,
    text: ColumnOrName = "text",
    language: ColumnOrName = "lang",
    sample_chars: int = 160_000,
) -> LanguageModel:
    """Fit a model on at most ``sample_chars`` characters, split evenly across languages.

    Each language's sample concatenates excerpts from the middle of distinct texts, sampled by hash.
    Excerpts are shorter when there are many texts, which limits the impact of any mislabelled one.
    Rows with a null language or no letters are ignored.
    """
    labelled = docs.select(
        col(language).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_counts = build_group_lookup(
        labelled, ["lang"], F.approx_count_distinct("text").alias("n_texts")
    )
    quota = sample_chars // max(1, text_counts.count())
    if quota < _EXCERPT_CHARS:
        raise ValueError(
            f"sample_chars must give each language at least {_EXCERPT_CHARS}"
        )
    n_excerpts = F.least("n_texts", F.lit(quota // _EXCERPT_CHARS))
    length = F.floor(quota / n_excerpts).cast("int")
    start = F.greatest(F.lit(0), F.shiftright(F.length("text") - length, 1)) + 1
    sampling_modulus = F.ceil(F.col("n_texts") / n_excerpts / _CANDIDATES_PER_EXCERPT)
    # The quota check above bounds the number of languages, and therefore the broadcast size.
    excerpts = (
        labelled.join(F.broadcast(text_counts), "lang")
        .filter(F.xxhash64("text") % sampling_modulus == 0)
        .select("lang", F.substring("text", start, length).alias("excerpt"))
        .distinct()
    )
    candidates = defaultdict(list)
    for _, lang, excerpt in sorted(
        excerpts.select(F.xxhash64("excerpt"), "*").collect()
    ):
        candidates[lang].append(excerpt)
    samples = {
        lang: " ".join(texts[: quota // _EXCERPT_CHARS])
        for lang, texts in candidates.items()
    }
    return LanguageModel(docs.sparkSession, samples)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: ColumnOrName = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred`` and ``score`` (0 to 1) columns.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Texts in a script unknown to the model get the closest language with score 0.
    Long texts are not truncated. Ties go to the language that sorts first. All rows are preserved,
    including duplicates.
    """
    prediction = model.predict(text)
    return docs.withColumns(
        {"lang_pred": prediction["lang_pred"], "score": prediction["score"]}
    )


def drop_unidentified(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text: ColumnOrName = "text",
) -> DataFrame:
    """Keep rows scoring at least ``min_score``, unchanged. A model with no languages keeps all."""
    return (
        docs.filter(model.predict(text)["score"] >= min_score)
        if model.languages
        else docs
    )


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the transitions of the minimal automaton that matches every substring from state 0."""
    transitions = [{}]
    suffix_links = [-1]
    depths = [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        depths.append(depths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        suffix_links[last] = target = transitions[state][byte]
        if depths[target] > depths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            depths.append(depths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state].get(byte) == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions


def build_parser(sample: bytes) -> Parser:
    """Compile the automaton into a transition table in which a mismatch starts a new phrase.

    Column 0 is for bytes absent from the sample and the last column is for padding. The first rows,
    one per column, are the states entered when a phrase starts with that byte, so the number of
    visits to them is the phrase count. States are stored as offsets into the flattened table.
    """
    transitions = suffix_automaton(sample)
    alphabet = sorted(set(sample))
    width = len(alphabet) + 2
    columns = np.zeros(256, np.uint8)
    columns[[*alphabet, _PADDING]] = np.arange(1, width)
    edges = [
        (state, *edge) for state, row in enumerate(transitions) for edge in row.items()
    ]
    states, labels, targets = np.array(edges, np.int32).reshape(-1, 3).T
    table = np.tile(np.arange(width, dtype=np.int32), (width + len(transitions), 1))
    table[width + states, columns[labels]] = width + targets
    table[1 : width - 1] = table[table[width, 1:-1]]
    table[:, -1] = width
    return columns, table.ravel() * width


def count_phrases(
    data: np.ndarray, offsets: np.ndarray, parsers: list[Parser]
) -> np.ndarray:
    """Return a matrix of phrase counts with one row per text and one column per parser."""
    lengths = np.diff(offsets)
    window_offsets = lengths_to_offsets(-(-lengths // WINDOW_BYTES))
    padded = np.full(window_offsets[-1] * WINDOW_BYTES, _PADDING, np.uint8)
    padded[concat_ranges(window_offsets[:-1] * WINDOW_BYTES, lengths)] = data
    steps = np.ascontiguousarray(padded.reshape(-1, WINDOW_BYTES).T)
    counts = []
    for columns, table in parsers:
        phrase_start_limit = (int(columns[_PADDING]) + 1) ** 2
        states, phrase_counts = np.zeros((2, steps.shape[1]), np.int32)
        for step in steps:
            states = table.take(states + columns.take(step))
            phrase_counts += states < phrase_start_limit
        counts.append(np.diff(lengths_to_offsets(phrase_counts)[window_offsets]))
    return np.column_stack(counts)


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercase bytes and offsets, collapsing runs of ASCII non-letters to one space."""
    data, offsets = get_bytes_and_offsets(
        pc.utf8_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    dropped_before = np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    return np.where(is_letter, data, ord(" "))[keep_mask], offsets - dropped_before


def _classify(
    languages: list[str], parsers: Broadcast, phrase_costs: np.ndarray, texts: pa.Array
) -> pa.StructArray:
    if not languages:
        return to_struct_array(
            lang_pred=pa.repeat(UNDETERMINED, len(texts)), score=np.zeros(len(texts))
        )
    data, offsets = _normalize_texts(texts)
    phrase_counts = count_phrases(data, offsets, parsers.value)
    costs = phrase_counts * (phrase_costs / phrase_costs.mean())
    score = 1 / np.exp(costs.min(axis=1, keepdims=True) - costs).sum(axis=1)
    score[phrase_counts.min(axis=1) * _MIN_PHRASE_BYTES > np.diff(offsets)] = 0
    predictions = pa.array(languages).take(costs.argmin(axis=1))
    has_letter = pc.match_substring_regex(texts, r"\pL")
    return to_struct_array(
        lang_pred=pc.if_else(has_letter, predictions, UNDETERMINED),
        score=pc.if_else(has_letter, score, 0.0),
    )
