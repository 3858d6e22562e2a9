import random
import re

import pytest

from carelens.llm import decontamination, queries
from carelens.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.support import collect_sorted_by_id, make_documents, generate_text
from tests.support import make_df, read_rows, records

# These questions are synthetic test data.
QUESTION = "{} buys {} {} of flour at the market and gives {} {} of it to {}. How many {} of flour does {} still have at home?"
ITEM = QUESTION.format("Mara", 12, "kg", 5, "kg", "Tomas", "kg", "Mara")
SERIES = "1 1 2 3 5 8 13 21 34 55 89 144 233 377"
BENCHMARK = [
    (1, ITEM),
    (1, ITEM),
    (2, SERIES),
    (3, "why is the große sky blue"),
    (4, "of the"),
    (5, None),
    (6, ""),
]

CASES = {
    ITEM: ([1], False),
    ITEM.upper().replace(" ", "!! "): ([1], False),
    ITEM.lower(): ([1], False),
    " ".join(ITEM.split()[4:17]): ([1], False),
    " ".join(ITEM.split()[4:16]): ([], False),
    QUESTION.format(
        "Ines", "7.5", "pounds", "three", "pounds", "Olu", "pounds", "Ines"
    ): ([1], True),
    QUESTION.format("Ines", 7, "pounds", 3, "pounds", "Olu", "pounds", "Olu"): (
        [],
        False,
    ),
    QUESTION.format("Ines", 7, "pounds", 3, "grams", "Olu", "pounds", "Ines"): (
        [],
        False,
    ),
    QUESTION.format("Mara", 12, "kg", 5, "kg", "Tomas", "kg", "Ines"): ([1], False),
    SERIES: ([2], False),
    "4 4 6 7 9 10 11 12 14 15 16 17 18 19": ([], False),
    "WHY IS THE GROSSE SKY BLUE?": ([3], False),
    "why is the große sky grey, of the": ([], False),
}


@pytest.mark.parametrize("max_broadcast_seeds", [1000, 0])
def test_flags_only_copies_and_consistently_reparameterised_variants(
    spark, max_broadcast_seeds
):
    docs = make_documents(
        spark,
        [
            f"{generate_text(seed, 30)} {text} {generate_text(seed + 1, seed)}"
            for seed, text in enumerate(CASES)
        ],
    )
    benchmark = make_df(spark, BENCHMARK, "item_id bigint, text string")
    actual = records(
        flag_contamination(
            docs, benchmark, MatchConfig(max_broadcast_seeds=max_broadcast_seeds)
        )
    )
    assert {
        list(CASES)[row["doc_id"]]: (row["item_ids"], row["reparameterised"])
        for row in actual
    } == CASES
    assert all(row["contaminated"] == bool(row["item_ids"]) for row in actual)


@pytest.mark.parametrize("other_items", [[], [(9, "why is the sky blue")]])
def test_matches_items_with_many_template_slots_regardless_of_other_items(
    spark, other_items
):
    # These questions are synthetic test data.
    items = [
        (1, "Tom drives 60 km in 2 hours. What is the average speed?"),
        (2, "Tom has 3 kg, Ann has 5 kg, Bob has 7 kg."),
        (3, "2 3 5 8 12 17 23 30 38 47 which number comes next"),
        (4, ITEM),
    ]
    cases = {
        "Ann drives 90 km in 3 hours. What is the average speed?": [1],
        f"{generate_text(1, 20)} Ann drives 90 km in 3 hours. What is the average speed? {generate_text(2, 20)}": [
            1
        ],
        "Ann drives 90 km in 90 hours. What is the average speed?": [],
        "Ann walks 90 km in 3 hours. What is the average speed?": [],
        "Ida has 4 lbs, Olu has 6 lbs, Eva has 9 lbs.": [2],
        "1 4 6 9 13 18 24 31 39 48 which number comes next": [3],
        "1 4 6 9 13 18 24 31 39 48 which bus comes next": [],
        " ".join(ITEM.split()[4:17]): [4],
    }
    docs = make_documents(spark, list(cases))
    benchmark = make_df(spark, items + other_items, "item_id bigint, text string")
    assert collect_sorted_by_id(
        flag_contamination(docs, benchmark), "item_ids"
    ) == list(cases.values())
    assert collect_sorted_by_id(drop_contaminated(docs, benchmark), "text") == [
        text for text, item_ids in cases.items() if not item_ids
    ]


def test_flags_copies_regardless_of_case_length_or_script(spark):
    # These questions are synthetic test data.
    long_item = "a farmer plants rows of beans and asks how long they will take to grow"
    chinese = "小明有{}个苹果，他给了小红{}个，请问小明还剩下多少个苹果？"
    items = [
        "why does the moon look larger near the horizon",
        long_item,
        "name the largest ocean",
    ]
    items += [chinese.format(5, 2), "yes"]
    cases = {
        "Why does the moon look larger near the horizon?": [0],
        f"{generate_text(1, 9)} {long_item.title()}": [1],
        f"{generate_text(2, 9)} Name the largest ocean. {generate_text(3, 9)}": [2],
        "name the largest river": [],
        f"题目如下{chinese.format(5, 2)}答案": [3],
        chinese.format(9, 4): [3],
        "Yes.": [4],
        "yes it does": [],
    }
    benchmark = make_df(spark, list(enumerate(items)), "item_id bigint, text string")
    assert collect_sorted_by_id(
        flag_contamination(make_documents(spark, list(cases)), benchmark), "item_ids"
    ) == list(cases.values())


def count_matches_brute_force(text: str, item: str) -> int:
    """Align the item with the text at every offset and count the item tokens matched by any alignment."""

    def tokenize(value: str) -> list[tuple[str, str, str]]:
        slots = dict.fromkeys(decontamination.UNIT_WORDS, "#unit") | dict.fromkeys(
            decontamination.NUMBER_WORDS, "#n"
        )
        tagged = [
            (token, "#n" if token.isdigit() else slots.get(token.lower()))
            for token in re.findall(r"\w+", value)
        ]
        return [
            (
                t.lower(),
                slot or t.lower(),
                slot or ("#name" if t.istitle() else t.lower()),
            )
            for t, slot in tagged
        ]

    item_tokens = tokenize(item)
    doc_tokens = tokenize(text)
    covered = set()
    width = min(8, len(item_tokens))
    for offset in range(-len(item_tokens), len(doc_tokens)):
        pairs = {
            pos: (item_tok, doc_tokens[pos + offset])
            for pos, item_tok in enumerate(item_tokens)
            if 0 <= pos + offset < len(doc_tokens)
        }

        def match_positions(*forms: int) -> set[int]:
            matching = {
                pos
                for pos, (item_tok, doc_tok) in pairs.items()
                if any(item_tok[form] == doc_tok[form] for form in forms)
            }
            windows = [set(range(pos, pos + width)) for pos in matching]
            return set().union(*[window for window in windows if window <= matching])

        template_matches = (
            match_positions(0, 2) if match_positions(1) or match_positions(2) else set()
        )
        slots = [
            (item_tok[0], doc_tok[0])
            for item_tok, doc_tok in map(pairs.get, template_matches)
            if item_tok[2][0] == doc_tok[2][0] == "#"
        ]
        is_consistent = (
            len(set(slots))
            == len(dict(slots))
            == len({doc_value for _, doc_value in slots})
        )
        covered |= (
            template_matches
            if is_consistent and 3 * (len(template_matches) - len(slots)) >= width
            else match_positions(0)
        )
    return len(covered) * (len(covered) >= min(13, len(item_tokens)))


def test_matches_brute_force_on_mutated_case_numbers_names_and_units(spark):
    rng = random.Random(5)
    slot_values = [
        ["3", "12", "40", "seven"],
        ["Ana", "Olu", "Ben", "Ida"],
        ["kg", "ml", "hours"],
    ]
    fixed_words = [f"word{a}{b}" for a in "abcd" for b in "efgh"]

    def generate_item() -> list[str]:
        length = rng.randint(6, 24)
        return [
            rng.choice(rng.choice(slot_values) if n % 3 == 0 else fixed_words)
            for n in range(length)
        ]

    def mutate(words: list[str]) -> str:
        swaps = {
            old: new
            for values in slot_values
            for old, new in zip(values, rng.sample(values, len(values)))
        }
        words = (
            [swaps.get(word, word) for word in words]
            if rng.random() < 0.7
            else list(words)
        )
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words))
            word = words[pos]
            words[pos] = rng.choice(
                [swaps.get(word, "other"), word.title(), f"{word} more"]
            )
        return rng.choice([str, str, str.lower, str.upper, str.title])(" ".join(words))

    items = [generate_item() for _ in range(8)]
    texts = [f"before {mutate(rng.choice(items))} after" for _ in range(300)]
    expected = [
        max(count_matches_brute_force(text, " ".join(item)) for item in items)
        for text in texts
    ]
    benchmark = make_df(
        spark, list(enumerate(map(" ".join, items))), "item_id bigint, text string"
    )
    assert (
        collect_sorted_by_id(
            flag_contamination(make_documents(spark, texts), benchmark),
            "matched_tokens",
        )
        == expected
    )
    assert 60 < sum(map(bool, expected)) < 240


def test_common_prefix_does_not_cause_candidate_pair_explosion(spark):
    prefix = "which of the following statements is true about the"
    items = [f"{prefix} {generate_text(seed, 12)}" for seed in range(100)]
    texts = [f"{prefix} other {generate_text(seed, 12)}" for seed in range(100, 200)]
    texts.append(f"{prefix} other {' '.join(items[7].split()[-8:])}")
    docs = make_documents(spark, texts)
    benchmark = make_df(spark, list(enumerate(items)), "item_id bigint, text string")
    templates = decontamination._build_item_templates(benchmark, MatchConfig())
    assert (
        decontamination._find_candidate_hits(
            docs.toDF("row_key", "text"), templates, MatchConfig()
        ).count()
        == 2
    )
    assert collect_sorted_by_id(flag_contamination(docs, benchmark), "item_ids") == [
        []
    ] * 100 + [[7]]


def test_flags_sample_documents_sharing_a_13_gram_with_the_benchmark(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_rows(sample_dir, "benchmark"))
    )
    expected = {
        row["doc_id"]: bool(extract_ngrams(row["text"]) & benchmark_ngrams)
        for row in read_rows(sample_dir, "documents")
    }
    actual = records(queries.benchmark_contamination(spark, sample_dir))
    assert {row["doc_id"]: row["contaminated"] for row in actual} == expected and any(
        expected.values()
    )
