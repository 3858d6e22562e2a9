import math
import re
from collections import Counter

import pytest
from pyspark.sql.functions import size, when, xxhash64

from carelens.llm.fingerprints import (
    SubsetConfig,
    add_fingerprints,
    build_lexicon,
    fingerprint_similarity,
)
from tests.llm.support import collect_sorted_by_id, make_documents, generate_text
from tests.support import evaluate_expression, make_df, rows

TEXTS = [f"the {generate_text(seed, 150)} only{seed}" for seed in range(60)]


@pytest.fixture(scope="module")
def lexicon(spark):
    return build_lexicon(make_documents(spark, TEXTS))


def test_fingerprints_hash_sorted_terms_of_each_subset(spark, lexicon):
    word_sets = [set(re.findall(r"\w+", text)) for text in TEXTS]
    doc_freqs = Counter(word for words in word_sets for word in words)
    mid_idf_words = [
        word
        for word, doc_freq in doc_freqs.items()
        if 0.2 <= math.log(60 / doc_freq) / math.log(60) <= 0.8
    ]
    hashes = dict(
        zip(mid_idf_words, evaluate_expression(spark, xxhash64("x"), mid_idf_words))
    )
    assert (
        rows(lexicon) == sorted((value,) for value in hashes.values())
        and "the" not in hashes
    )

    masks = [0b0000, 0b0001, 0b0010, 0b0101, 0b1010]
    terms_per_doc = [
        sorted(hashes[word] for word in words if word in hashes) for words in word_sets
    ]
    subsets = [
        [term for term in terms if not term & mask]
        for terms in terms_per_doc
        for mask in masks
    ]
    expected = evaluate_expression(
        spark, when(size("x") > 0, xxhash64("x")), subsets, "array<bigint>"
    )
    actual = collect_sorted_by_id(
        add_fingerprints(
            make_documents(spark, TEXTS), lexicon, SubsetConfig(draws=2, halvings=2)
        ),
        "fingerprint",
    )
    assert [value for fingerprint in actual for value in fingerprint] == expected


def test_similarity_ignores_noise_and_decreases_with_edits(spark, lexicon):
    words = TEXTS[0].split()
    other_words = TEXTS[1].split()
    noisy = "THE typoo, " + " ".join(reversed(words)).upper()
    edited = [" ".join(words[count:] + other_words[:count]) for count in (12, 60)]
    texts = [TEXTS[0], noisy, *edited, TEXTS[1], "unknown", "unheard", "", None]
    fingerprints = collect_sorted_by_id(
        add_fingerprints(make_documents(spark, texts), lexicon), "fingerprint"
    )

    pairs = [
        (pair_id, fingerprints[a], fingerprints[b])
        for pair_id, (a, b) in enumerate(
            [(0, 1), (0, 2), (0, 3), (0, 4), (5, 6), (7, 8)]
        )
    ]
    similarity_df = make_df(
        spark, pairs, "doc_id int, a array<bigint>, b array<bigint>"
    ).withColumn("near", fingerprint_similarity("a", "b"))
    noise_only, light_edit, heavy_edit, unrelated, out_of_vocabulary, empty = (
        collect_sorted_by_id(similarity_df, "near")
    )
    assert 1 == noise_only > light_edit > heavy_edit > unrelated and unrelated < 0.1
    assert (out_of_vocabulary, empty) == (0, 1)


def test_fingerprints_match_with_and_without_lexicon_broadcast(spark, lexicon):
    docs = make_documents(spark, TEXTS)
    shuffled_df = add_fingerprints(docs, build_lexicon(docs, max_broadcast_terms=0))
    assert collect_sorted_by_id(shuffled_df, "fingerprint") == collect_sorted_by_id(
        add_fingerprints(docs, lexicon), "fingerprint"
    )


def test_text_with_few_lexicon_terms_falls_back_to_all_sorted_terms(spark, lexicon):
    texts = [
        "the unknown, unheard",
        "Unheard THE unknown unknown",
        "the unknown unseen",
        "?!",
        "!?",
    ]
    first, reordered, other, punctuation, other_punctuation = (
        hashes[0]
        for hashes in collect_sorted_by_id(
            add_fingerprints(make_documents(spark, texts), lexicon), "fingerprint"
        )
    )
    terms = sorted(
        evaluate_expression(spark, xxhash64("x"), ["the", "unknown", "unheard"])
    )
    assert (
        [first]
        == [reordered]
        == evaluate_expression(spark, xxhash64("x"), [terms], "array<bigint>")
    )
    assert len({first, other, punctuation, other_punctuation}) == 4
