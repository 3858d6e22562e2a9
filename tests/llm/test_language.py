import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from carelens.llm import language, queries
from carelens.llm.words import normalise_texts
from tests.llm.support import collect_sorted_by_id, make_documents, generate_text
from tests.support import make_df, read_rows, records

# Syllables for two synthetic languages.
SYLLABLES = {"north": "sk tr ö ng vik hal", "south": "la mi po que ra ñe"}


def phrases_by_brute_force(text: bytes, reference: bytes) -> int:
    phrase_count = 0
    while text:
        match_length = next(
            (size for size in range(1, len(text)) if text[: size + 1] not in reference),
            len(text),
        )
        text, phrase_count = text[match_length:], phrase_count + 1
    return phrase_count


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(
    strategies.text("abé", max_size=40),
    strategies.lists(strategies.text("abéc", max_size=30), max_size=5),
)
def test_automaton_phrase_counts_match_brute_force(reference, texts):
    texts = [*texts, "".join(texts) * 20]
    counts = language.count_phrases(
        pa.array(texts), [language.SuffixAutomaton.of(reference.encode())]
    )
    assert counts[:, 0].tolist() == [
        phrases_by_brute_force(text.encode(), reference.encode()) for text in texts
    ]


def test_count_phrases_handles_long_matches():
    reference = generate_text(1, 1000) + "ab" * 50 + "a"
    texts = [
        reference,
        reference[700:] + generate_text(2, 500) + reference,
        "",
        "ab" * 3000,
        generate_text(3, 2000),
    ]
    counts = language.count_phrases(
        pa.array(texts), [language.SuffixAutomaton.of(reference.encode())]
    )[:, 0].tolist()
    assert (
        counts
        == [phrases_by_brute_force(text.encode(), reference.encode()) for text in texts]
        and counts[0] == 1
    )


def test_normalises_each_text_independently():
    texts = pa.array(["  Éa,, B4 ", None, "", "!x", "y", "?!"])
    assert normalise_texts(texts, "L").to_pylist() == ["éa b ", "", "", "x", "y", ""]


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    """Fit a model on two languages with a 100:1 class imbalance."""
    labelled_rows = [
        (generate_text(seed, 100, SYLLABLES["north"]), "north") for seed in range(100)
    ]
    labelled_rows += [
        (generate_text(0, 100, SYLLABLES["south"]), "south"),
        ("unlabelled", None),
        (None, "silent"),
        ("1 2", "digits"),
    ]
    return language.fit_languages(
        make_df(spark, labelled_rows, "text string, lang string")
    )


def test_predicts_from_full_text_and_returns_undetermined_without_letters(spark, model):
    north, south = (
        generate_text(500, 40, syllables) for syllables in SYLLABLES.values()
    )
    mixed_text = f"{generate_text(1, 20_000, SYLLABLES['north'])} {generate_text(2, 200_000, SYLLABLES['south'])}"
    predictions_df = language.identify_language(
        make_documents(spark, [north, south.upper(), mixed_text, None, "", "12 ?!"]),
        model,
    )
    assert list(model.automata) == ["north", "south"]
    assert collect_sorted_by_id(predictions_df, "lang_pred") == [
        "north",
        "south",
        "south",
        "und",
        "und",
        "und",
    ]
    assert collect_sorted_by_id(predictions_df, "score") == pytest.approx(
        [1, 1, 1, 0, 0, 0], abs=0.01
    )


def test_filters_out_unknown_scripts_and_texts_without_letters(spark, model):
    texts = [
        generate_text(501, 30, SYLLABLES["north"]),
        "совсем другой язык",
        "404",
        None,
    ]
    assert (
        collect_sorted_by_id(
            language.filter_by_language_confidence(make_documents(spark, texts), model),
            "text",
        )
        == texts[:1]
    )


def test_model_respects_size_limits(spark):
    labelled_df = make_df(
        spark,
        [(generate_text(seed, 500), str(seed % 3)) for seed in range(30)],
        "text string, lang string",
    )
    automata = language.fit_languages(
        labelled_df, reference_bytes=1000, sample_texts=4
    ).automata.values()
    assert [
        (automaton.reference_bytes, len(automaton.sources) < 3000)
        for automaton in automata
    ] == [(1000, True)] * 3
    with pytest.raises(ValueError, match="more than 2 languages"):
        language.fit_languages(labelled_df, max_languages=2)


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")}
    predictions = records(queries.language_predictions(spark, sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]]
        for row in predictions
        if row["held_out"]
    ]
    assert len(predictions) == len(labels) and sum(is_correct) / len(is_correct) > 0.98
