"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A suffix automaton indexes every substring of a language's reference text. Running a document through it greedily splits
the document into the longest phrases found in the reference. Each phrase costs log2 of the reference length in bits,
which makes languages with different amounts of reference text comparable. The lowest-cost language is predicted.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    create_map,
    left,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from carelens.llm.arrays import expand_ranges, flatten_bytes, row_slices
from carelens.llm.corpus import (
    configure_arrow_batch_size,
    unpack_row,
    pack_row,
    with_fields,
)
from carelens.llm.words import normalise_texts
from carelens.operators.rows import repartition_if_small, with_column_once

UNDETERMINED = "und"

_STRETCH_BYTES, _RUN_UP_BYTES = 512, 96
# Select the lowest hashes within this many buckets per language first, so that no task ranks all of a language's texts.
_SAMPLE_SHARES = 64
_LETTERS_AND_MARKS = "LM"
_BYTES_PER_BATCH = 4 << 20
_PREDICTION_SCHEMA = "lang_pred string, score double, bits_per_byte double"
_AUTOMATON_SCHEMA = "lang string, reference_bytes int, sources array<int>, symbols array<int>, targets array<int>"


class SuffixAutomaton(NamedTuple):
    """A suffix automaton stored as an edge list. Paths from state 0 match the substrings of the reference text."""

    reference_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, reference: bytes) -> "SuffixAutomaton":
        edges = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last = 0
        for symbol in reference:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol], state = last, suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                max_lengths.append(max_lengths[state] + 1)
                suffix_links[target] = suffix_links[last] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol], state = clone, suffix_links[state]
        edge_list = [
            (source, *edge)
            for source, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        return cls(
            len(reference), *np.array(edge_list, np.int32).reshape(-1, 3).T.copy()
        )

    def steps(self) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the byte-to-column mapping, the flattened transition table and the restart offset.

        Rows are addressed by offset. A byte with no edge leads to a row at or past the restart offset, which signals
        that a new phrase begins with that byte. The row at the restart offset has no edges and is the initial state.
        """
        alphabet = np.unique(self.symbols)
        width = len(alphabet) + 1
        num_states = int(self.targets.max(initial=0)) + 1
        columns = np.zeros(256, np.uint8)
        columns[alphabet] = np.arange(1, width)
        table = np.tile(
            (num_states + np.arange(width, dtype=np.int32)) * width,
            (num_states + width, 1),
        )
        table[self.sources, columns[self.symbols]] = self.targets * width
        table[num_states + 1 :] = table[table[0, 1:] // width]
        return columns, table.ravel(), num_states * width


def count_phrases(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Count the phrases in the greedy longest-match parse of each text against each automaton.

    Texts are split into chunks that are parsed in lockstep. Parses from different offsets converge quickly, so each
    chunk's start state is predicted from a warm-up over the preceding bytes. If the previous chunk ends in a different
    state, the chunk is reparsed from that state.
    """
    data, offsets = flatten_bytes(texts)
    chunk_counts = -(-np.diff(offsets) // _STRETCH_BYTES)
    rows = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = offsets[rows] + _STRETCH_BYTES * expand_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    lengths = np.minimum(offsets[rows + 1] - starts, _STRETCH_BYTES)
    is_continuation = np.append(starts > offsets[rows], False)
    continuations = np.flatnonzero(is_continuation)
    chunks = _ByteRanges(data, starts, lengths)
    warmups = _ByteRanges(
        data,
        starts[continuations] - _RUN_UP_BYTES,
        np.full(len(continuations), _RUN_UP_BYTES),
    )

    counts = np.zeros((len(texts), len(automata)))
    for index, automaton in enumerate(automata):
        transitions = columns, table, restart_offset = automaton.steps()
        start_states = np.full(len(starts), restart_offset, np.int32)
        next_state = memoryview(table)
        start_states[continuations], _ = warmups.parse(
            transitions, start_states[continuations]
        )
        end_states, phrase_counts = chunks.parse(transitions, start_states)
        for chunk in continuations[
            start_states[continuations] != end_states[continuations - 1]
        ].tolist():
            while (
                is_continuation[chunk] and start_states[chunk] != end_states[chunk - 1]
            ):
                start_states[chunk] = state = int(end_states[chunk - 1])
                num_phrases = 0
                for column in columns[
                    data[starts[chunk] : starts[chunk] + lengths[chunk]]
                ].tobytes():
                    state = next_state[state + column]
                    num_phrases += state >= restart_offset
                end_states[chunk], phrase_counts[chunk], chunk = (
                    state,
                    num_phrases,
                    chunk + 1,
                )
        counts[:, index] = np.bincount(rows, phrase_counts, len(texts))
    return counts


class _ByteRanges:
    """Byte ranges laid out so that each automaton step is vectorised across all of them."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        max_length = int(lengths.max(initial=1))
        self._order = np.argsort(-lengths, kind="stable")
        self._still_running = np.searchsorted(
            -lengths[self._order], -np.arange(max_length)
        ).tolist()
        self._by_step = sliding_window_view(np.pad(data, (0, max_length)), max_length)[
            starts[self._order]
        ].T.copy()

    def parse(
        self, transitions: tuple[np.ndarray, np.ndarray, int], start_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each range's end state and the number of phrases that begin in it."""
        columns, table, restart_offset = transitions
        states = start_states[self._order]
        phrase_counts = np.zeros(len(start_states), np.int16)
        for symbols, num_active in zip(self._by_step, self._still_running):
            states[:num_active] = table.take(
                states[:num_active] + columns.take(symbols[:num_active])
            )
            phrase_counts[:num_active] += states[:num_active] >= restart_offset
        inverse_order = np.argsort(self._order)
        return states[inverse_order], phrase_counts[inverse_order]


@dataclass(frozen=True)
class LanguageModel:
    """One suffix automaton per language, sorted by language name."""

    automata: dict[str, SuffixAutomaton]

    def judge(self, texts: pa.Array) -> pa.StructArray:
        normalised = pa.concat_arrays(
            [
                normalise_texts(texts[rows], _LETTERS_AND_MARKS)
                for rows in row_slices(texts)
            ]
        )
        byte_lengths = pc.binary_length(normalised).to_numpy()
        has_letter = pc.match_substring_regex(normalised, r"[^\pM ]").to_numpy(
            zero_copy_only=False
        )
        valid_rows = np.flatnonzero(has_letter & bool(self.automata))
        langs = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        entropies = np.full(len(texts), np.nan)
        if len(valid_rows):
            automata = list(self.automata.values())
            # Each phrase costs at least 8 bits; otherwise a near-empty reference would have the lowest cost.
            phrase_bits = np.log2(
                [256 + automaton.reference_bytes for automaton in automata]
            )
            bits = count_phrases(normalised, automata)[valid_rows] * phrase_bits
            extra_phrases = (
                bits - bits.min(axis=1, keepdims=True)
            ) / phrase_bits.mean()
            langs[valid_rows] = np.array(list(self.automata), object)[
                bits.argmin(axis=1)
            ]
            scores[valid_rows] = 1 / np.exp(-extra_phrases).sum(axis=1)
            entropies[valid_rows] = bits.min(axis=1) / byte_lengths[valid_rows]
        fields = [
            pa.array(langs, pa.string()),
            pa.array(scores),
            pa.array(entropies, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            fields, ["lang_pred", "score", "bits_per_byte"]
        )


def fit_languages(
    labelled_df: DataFrame,
    reference_bytes: int = 1 << 16,
    sample_texts: int = 500,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on `text` and `lang`, sampling up to `sample_texts` distinct texts per language by hash.

    The sampled texts contribute equally to a reference of at most `reference_bytes`. An automaton has fewer than three
    edges per byte, so `max_languages` bounds the size of the broadcast model; more labels than that raise ValueError.
    Rows with no label or no letters are ignored, and empty input produces a model with no languages.
    """
    valid_df = labelled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    hashed_df = valid_df.select(
        col("lang").cast("string"), xxhash64("text").alias("draw"), "text"
    )
    lowest_hashes_df = hashed_df.select(
        "lang", "draw", pmod("draw", _SAMPLE_SHARES).alias("share")
    ).distinct()
    for partition_cols in (["lang", "share"], ["lang"]):
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy("draw"))
        lowest_hashes_df = lowest_hashes_df.withColumn("place", rank).where(
            col("place") <= sample_texts
        )
    hash_thresholds = (
        lowest_hashes_df.groupBy("lang")
        .agg(F.max("draw"))
        .orderBy("lang")
        .limit(max_languages + 1)
        .collect()
    )
    if len(hash_thresholds) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages.")
    if not hash_thresholds:
        return LanguageModel({})

    def build_automaton(sample: pa.Table) -> pa.Table:
        texts = normalise_texts(
            sample.sort_by("draw")["text"].combine_chunks(), _LETTERS_AND_MARKS
        )
        automaton = SuffixAutomaton.of(
            _build_reference_text(
                texts.cast(pa.large_binary()).to_pylist(), reference_bytes
            )
        )
        edges = {
            name: [getattr(automaton, name)]
            for name in ("sources", "symbols", "targets")
        }
        return pa.table(
            {
                "lang": sample["lang"][:1],
                "reference_bytes": np.int32([automaton.reference_bytes]),
                **edges,
            }
        )

    hash_threshold = create_map(
        *[lit(value) for row in hash_thresholds for value in row]
    )[col("lang")]
    sample_df = hashed_df.where(col("draw") <= hash_threshold).withColumn(
        "text", left("text", lit(reference_bytes))
    )
    automata_table = (
        sample_df.distinct()
        .groupBy("lang")
        .applyInArrow(build_automaton, _AUTOMATON_SCHEMA)
        .toArrow()
        .sort_by("lang")
    )
    return LanguageModel(
        {
            lang.as_py(): SuffixAutomaton(
                size.as_py(), *[column.values.to_numpy() for column in edges]
            )
            for lang, size, *edges in zip(*automata_table.columns)
        }
    )


def _build_reference_text(texts: list[bytes], byte_budget: int) -> bytes:
    """Concatenate equal-length excerpts from the middle of each text, reallocating unused budget to longer texts."""
    excerpts = []
    for index, text in enumerate(sorted(texts, key=len)):
        length = min(len(text), byte_budget // (len(texts) - index))
        start = (len(text) - length) // 2
        excerpts.append(text[start : start + length])
        byte_budget -= length
    return b"".join(excerpts)


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    configure_arrow_batch_size(docs.sparkSession)
    broadcast_automata = docs.sparkSession.sparkContext.broadcast(
        {lang: tuple(fields) for lang, fields in model.automata.items()}
    )

    @arrow_udf(_PREDICTION_SCHEMA)
    def cross_parse(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(
            {
                lang: SuffixAutomaton(*fields)
                for lang, fields in broadcast_automata.value.items()
            }
        )
        return pa.concat_arrays(
            [
                local_model.judge(texts[rows])
                for rows in row_slices(texts, _BYTES_PER_BATCH)
            ]
        )

    return cross_parse(col("text").cast("string"))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte`. Each row's full `text` is scored independently, without a shuffle.

    Case, digits and punctuation are ignored. `score` is the predicted language's softmax probability over normalised
    phrase counts, and `bits_per_byte` is its estimated cross-entropy. Ties go to the first language by name. Texts
    that are null or contain no letters get `und`, 0 and null, as do all texts if the model has no languages.
    Duplicate rows are preserved, and empty input produces an empty result.
    """
    return with_fields(
        repartition_if_small(docs, "text"),
        _predict_language(docs, model),
        ["lang_pred", "score", "bits_per_byte"],
    )


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows, unchanged, whose `identify_language` prediction meets the score and cross-entropy thresholds.

    By default the predicted language must be at least as likely as all others combined, and its phrases must cost no
    more than the raw bytes, which excludes unknown scripts and random letters. Texts that are null, empty or contain
    no letters are dropped.
    """
    scored_df = repartition_if_small(docs, "text").select(pack_row(), "text")
    scored_df = with_column_once(scored_df, "verdict", _predict_language(docs, model))
    is_confident = (col("verdict.score") >= min_score) & (
        col("verdict.bits_per_byte") <= max_bits_per_byte
    )
    return unpack_row(scored_df.where(is_confident))
