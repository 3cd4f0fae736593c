"""Decontamination detects verbatim and reparameterised benchmark items without false positives."""

import random
import re
from itertools import combinations

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from branchwise.llm import queries
from branchwise.llm.decontamination import (
    drop_contaminated,
    flag_contaminated,
    get_item_classes,
)
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, edge_case_rows, random_text
from tests.meter import metered
from tests.support import row_multiset

# Synthetic benchmark questions.
WORD_PROBLEM_TEMPLATE = "{0} walks {1} {2} to the shop and {3} follows with her bags. How far is {0} from {3} now?"
SHORT_QUESTION = "What is the capital of the largest country on earth?"
BENCHMARK_ITEMS = [
    (1, WORD_PROBLEM_TEMPLATE.format("Alice", 12, "miles", "Tom")),
    (2, SHORT_QUESTION),
    (3, "1 km, 2 km, 3 km, 4 km, 5 km, 6 km, 7 km"),
    (4, "yes"),
    (5, None),
    (None, random_text(3, 20)),
]
# Each case is (text, expected item_ids, expected reparameterised_ids).
CASES = [
    (f"{random_text(1, 200_000)} {BENCHMARK_ITEMS[0][1]}", [1], []),
    (BENCHMARK_ITEMS[0][1].upper().replace(" ", " —\n"), [1], []),
    (
        WORD_PROBLEM_TEMPLATE.format("Mary Ann", "3.5", "km", "Émile").replace(
            "her", "his"
        ),
        [1],
        [1],
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Bo", "twenty-five", "yards", "Li")
        + f" and “{SHORT_QUESTION.lower()}”",
        [1, 2],
        [1],
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Bo", 1, "km", "Li")
        + " then "
        + WORD_PROBLEM_TEMPLATE.format("Cy", 2, "km", "Di"),
        [1],
        [1],
    ),
    (WORD_PROBLEM_TEMPLATE.format("Bob", 7, "km", "Bob"), [], []),
    (
        WORD_PROBLEM_TEMPLATE.replace("is {0}", "is Carol").format(
            "Bob", 7, "km", "Dan"
        ),
        [],
        [],
    ),
    ("9 kg, 8 kg, 7 kg, 6 kg, 5 kg, 4 kg, 3 kg", [], []),
    (BENCHMARK_ITEMS[2][1], [3], []),
    ("What is the capital of the largest country? yes", [], []),
]


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_flags_benchmark_items_without_false_positives(spark):
    docs = documents(spark, enumerate(text for text, _, _ in CASES))
    flagged = sorted(
        flag_contaminated(docs, benchmark(spark, BENCHMARK_ITEMS * 2)).collect()
    )
    actual = [
        (row.contaminated, row.item_ids, row.reparameterised_ids) for row in flagged
    ]
    assert actual == [
        (bool(item_ids), item_ids, reparameterised_ids)
        for _, item_ids, reparameterised_ids in CASES
    ]


def test_equivalent_spellings_count_as_the_same_value(spark):
    template = (
        "{} works {} on the farm and {} at the mill, then rests {} before going home"
    )
    texts = [
        template.format("Bo", "1 day", "4 days", "1 day"),
        template.format("Bo", "two years", "9 years", "2 years"),
        template.format("Bo", "1 day", "4 weeks", "1 day"),
        template.format("Bo", "two years", "9 years", "3 years"),
    ]
    items_df = benchmark(
        spark, [(1, template.format("Ann", "3 hours", "5 hours", "3 hours"))]
    )
    flagged = sorted(
        flag_contaminated(documents(spark, enumerate(texts)), items_df).collect()
    )
    assert [row.reparameterised_ids for row in flagged] == [[1], [1], [], []]
    assert [row.renumbered_ids for row in flagged] == [[], [], [1], [1]]


def test_flags_short_and_cjk_items_but_only_reports_very_short_items(spark):
    chinese = "小明有五个苹果，他又买了七个苹果，请问他现在一共有多少个苹果？"
    items = ["Who wrote the novel Pride and Prejudice?", chinese, "Yes."]
    texts = [
        f"Quiz: {items[0]}",
        f"练习一{chinese}答案见下页",
        "yes, yes and yes",
        "他有五个苹果",
    ]
    docs = documents(spark, enumerate(texts)).withColumn("item_ids", F.lit("replaced"))
    flagged = sorted(
        flag_contaminated(docs, benchmark(spark, list(enumerate(items)))).collect()
    )
    assert [
        (row.contaminated, row.item_ids, row.short_item_ids) for row in flagged
    ] == [
        (True, [0], []),
        (True, [1], []),
        (False, [], [2]),
        (False, [], []),
    ]


def test_shared_instruction_forms_one_class_and_is_not_contamination(spark):
    instruction = random_text(-1, 16)
    repeated_text = random_text(-2, 20)
    items = [(n, f"{instruction} q{n} {random_text(n + 10, 15)}") for n in range(1000)]
    items += [(n, f"{instruction} {repeated_text}") for n in range(1000, 1050)]
    texts = [f"{instruction} d{n} {random_text(n + 5000, 15)}" for n in range(1000)]
    docs = documents(spark, enumerate([*texts, items[7][1], repeated_text]))
    items_df = benchmark(spark, items)
    with metered(spark) as metrics:
        *clean_rows, single_match, multi_match = sorted(
            flag_contaminated(docs, items_df).collect()
        )
    assert metrics.rows_shuffled < 200_000
    ((contaminated, instruction_class),) = {
        (row.contaminated, *row.shared_classes) for row in clean_rows
    }
    assert not contaminated and instruction_class.n_items == 1050
    assert (single_match.item_ids, single_match.shared_classes) == (
        [7],
        [instruction_class],
    )
    (duplicate_class,) = multi_match.shared_classes
    assert multi_match.contaminated and multi_match.item_ids == [1000]
    members = {
        instruction_class.class_id: range(1050),
        duplicate_class.class_id: range(1000, 1050),
    }
    assert row_multiset(get_item_classes(items_df)) == {
        (class_id, n): 1 for class_id in members for n in members[class_id]
    }


def test_generated_variants_match_reference_value_comparison(spark):
    """Every 13-gram of the question contains a slot, and every slot gets a new value."""
    question = (
        "{} has {} apples and {} pears in a bag, gives {} of them to {} at the market, "
        "and asks what {} has left."
    )
    original = ("Tom", 3, 3, 2, "Eve", "Tom")
    name_slots = (0, 4, 5)
    rng = random.Random(4)
    names = ["Ann", "Bo", "Yesterday Ann", "Bo Lee"]
    variants = [
        [rng.choice(names if slot in name_slots else [4, 9]) for slot in range(6)]
        for _ in range(200)
    ]

    def get_expected_flags(values):
        def is_consistent(i, j):
            if original[i] == original[j]:
                return bool(set(values[i].split()) & set(values[j].split()))
            return values[i] != values[j]

        if not all(is_consistent(*pair) for pair in combinations(name_slots, 2)):
            return False, [], []
        return (True, [1], []) if values[1] == values[2] else (True, [], [1])

    texts = (
        f"{random_text(n, 9)}: {question.format(*values)}"
        for n, values in enumerate(variants)
    )
    items_df = benchmark(spark, [(1, question.format(*original))])
    flagged = sorted(
        flag_contaminated(documents(spark, enumerate(texts)), items_df).collect()
    )
    actual = [
        (row.contaminated, row.reparameterised_ids, row.renumbered_ids)
        for row in flagged
    ]
    assert (
        actual == list(map(get_expected_flags, variants))
        and len(set(map(repr, actual))) == 3
    )


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    contaminated_rows = [
        (3, SHORT_QUESTION),
        (None, SHORT_QUESTION),
        (90, SHORT_QUESTION),
        (90, SHORT_QUESTION),
        (91, random_text(3, 20)),
    ]
    clean_df = drop_contaminated(
        documents(spark, [*edge_case_rows(), *contaminated_rows]),
        benchmark(spark, BENCHMARK_ITEMS),
    )
    assert clean_df.columns == ["doc_id", "text", *CONFLICTING_COLUMNS]
    assert sorted(repr(row[:2]) for row in clean_df.collect()) == sorted(
        map(repr, edge_case_rows())
    )


def test_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, BENCHMARK_ITEMS)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, SHORT_QUESTION)]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_report_matches_ngram_reference_on_sample_data(spark, medium_dir):
    def extract_ngrams(text):
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[offset:] for offset in range(13))))

    items = pq.read_table(f"{medium_dir}/benchmark.parquet")["text"].to_pylist()
    benchmark_ngrams = set().union(*map(extract_ngrams, items))
    docs = pq.read_table(f"{medium_dir}/documents.parquet").to_pylist()
    expected = {
        doc["doc_id"]: not benchmark_ngrams.isdisjoint(extract_ngrams(doc["text"]))
        for doc in docs
    }
    report = queries.benchmark_contamination(spark, medium_dir).collect()
    assert (
        any(expected.values())
        and {row.doc_id: row.contaminated for row in report} == expected
    )
