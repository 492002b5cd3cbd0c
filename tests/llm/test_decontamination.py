import pytest

from tallycast.llm import decontamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.rows import table

# The questions and the people in them are fictional.
QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to school and {1} walks {3} {5}. If {6} sets out first, "
    "how much further than {7} does {0} have to walk?"
)
TEMPLATE_VALUES = ("Alice", "Bob", 3, 5, "miles", "miles", "Alice", "Bob")
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(*TEMPLATE_VALUES)
SUM = "What is 17 + 25 * 3?"
PASSAGE = prose("item", 50)
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, SUM),
    (4, PASSAGE),
    (3, PASSAGE),
    (None, prose(-1)),
]
EDGE_CASE_ITEMS = [(5, None), (6, ""), (7, "of the"), (8, "1 2 3 4 5 6 7 8 9")]
# Maps each injected text to the benchmark item it leaks and whether it was reparameterised.
CONTAMINATED_TEXTS = {
    ORIGINAL_QUESTION: (1, False),
    ORIGINAL_QUESTION.upper(): (1, False),
    ORIGINAL_QUESTION.lower().replace(" ", " *\n"): (1, False),
    QUESTION_TEMPLATE.format(
        "Kim", "Émile", 1.5, "1,200", "km", "km", "Kim", "Émile"
    ): (1, True),
    QUESTION_TEMPLATE.format(
        "Jo Ann", "Li", "two", "forty-one", "feet", "feet", "Jo Ann", "Li"
    ): (1, True),
    SUM: (2, False),
    PASSAGE: (3, False),
    " ".join(PASSAGE.split()[20:33]): (3, False),
    prose(-1): (None, False),
}
CLEAN_TEXTS = [
    QUESTION_TEMPLATE.format("Kim", "Li", 1, 2, "km", "km", "Sam", "Li"),
    QUESTION_TEMPLATE.format("Kim", "Kim", 1, 2, "km", "km", "Kim", "Kim"),
    QUESTION_TEMPLATE.format("Kim", "Li", 1, 2, "km", "hours", "Kim", "Li"),
    QUESTION_TEMPLATE.format(7, 8, "Kim", "Li", "km", "km", 7, 8),
    "What is 4 + 4 * 4?",
    "9 8 7 6 5 4 3 2 1",
    " ".join(PASSAGE.split()[20:30]),
]


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_detects_verbatim_and_consistently_reparameterised_items(
    spark, settings, monkeypatch, large_benchmark
):
    if large_benchmark:
        settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
        monkeypatch.setattr(decontamination, "_MAX_BITMAP_WORDS", 2)
    texts = [
        f"{prose(n + 2)} {text} {prose(n + 50)}"
        for n, text in enumerate([*CONTAMINATED_TEXTS, *CLEAN_TEXTS])
    ]
    texts[0] = f"{prose('long', 20_000)} {texts[0]}"
    docs = documents(spark, [*texts, *EDGE_CASE_TEXTS, *SUM.split("+")])
    benchmark_df = table(
        spark, "item_id long, text string", BENCHMARK + EDGE_CASE_ITEMS
    )
    rows = (
        decontamination.find_contamination(docs, benchmark_df).sort("doc_id").collect()
    )

    contaminated_rows = rows[: len(CONTAMINATED_TEXTS)]
    clean_rows = rows[len(CONTAMINATED_TEXTS) :]
    assert [(row.item_id, row.reparameterised) for row in contaminated_rows] == list(
        CONTAMINATED_TEXTS.values()
    )
    assert all(
        row.contaminated and row.n_items == 1 + (row.item_id == 3)
        for row in contaminated_rows
    )
    assert [row[1:] for row in clean_rows] == [(False, 0, None, None, None)] * len(
        clean_rows
    )
    assert len(rows) == docs.count()


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [ORIGINAL_QUESTION])
    benchmark_df = table(spark, "item_id long, text string", [])
    assert (
        decontamination.drop_contaminated(docs, benchmark_df).collect()
        == docs.collect()
    )


def test_shared_instruction_alone_is_not_contamination(spark):
    instruction = f"{prose('instruction', 30)} ask Alice {prose('more', 10)}"
    items = [
        (n, f"{instruction} {prose(n, 9)} thank Alice {prose(-n, 9)}")
        for n in range(1, 60)
    ]
    items += [
        (n, QUESTION_TEMPLATE.format(*TEMPLATE_VALUES[:2], n, *TEMPLATE_VALUES[3:]))
        for n in range(100, 140)
    ]
    leaked_text = items[6][1]
    texts = [
        f"{instruction} {prose('other')}",
        leaked_text.replace("Alice", "Kim"),
        leaked_text,
        QUESTION_TEMPLATE.format("Kim", "Li", 1.5, 2, "km", "km", "Kim", "Li"),
    ]
    benchmark_df = table(spark, "item_id long, text string", items)
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark_df
    )
    assert result_df.sort("doc_id").collect() == [
        (0, False, 0, None, None, None),
        (1, True, 1, 7, 1.0, True),
        (2, True, 1, 7, 1.0, False),
        (3, True, 40, 100, 1.0, True),
    ]


@pytest.mark.parametrize("holders", [16, 17, 60])
def test_detects_long_passage_shared_by_any_number_of_items(spark, holders):
    passage = f"{prose('reading', 148)} ask Alice {prose('on', 148)} thank Alice"
    markers = {n: "q" * n + " " for n in range(1, holders + 1)}
    items = [
        (n, f"{marker * n}{passage} {marker}{prose(n, 13)}")
        for n, marker in markers.items()
    ]
    texts = [
        f"{prose('before')} {passage} {prose('after')}",
        passage.replace("Alice", "Kim"),
        " ".join(passage.split()[20:70]),
        items[6][1],
        prose("other"),
    ]
    benchmark_df = table(spark, "item_id long, text string", items)
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark_df
    )
    assert result_df.sort("doc_id").collect() == [
        (0, True, holders, 1, 300 / 315, False),
        (1, True, holders, 1, 300 / 315, True),
        (2, True, holders, 1, 50 / 315, False),
        (3, True, holders, 7, 1.0, False),
        (4, False, 0, None, None, None),
    ]


def test_detects_reparameterised_items_with_many_parameters(spark):
    trip_template = (
        "{} drives {} {unit} in {} hours and {} {unit} in {} hours. Find the speed."
    )
    items = [
        trip_template.format("Tom", 60, 2, 90, 3, unit="miles"),
        "Add 3 cups, 4 grams, 5 ml and 6 kg to 7 liters, 8 ounces, then 9 tons.",
        "Sort these values by size: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12",
        "Find 60 miles per hour in km",
    ]
    texts = [
        trip_template.format("Ann", 80, 4, 50, 5, unit="km"),
        "Add 9 cups, 8 grams, 7 ml and 6 kg to 5 liters, 4 ounces, then 3 tons.",
        "Sort these values by size: 21, 2, 23, 4, 25, 6, 27, 8, 29, 10, 31, 12",
        "Find 5 feet per second in mph",
        "Ann drives 80 km in 4 hours and 50 feet in 5 hours. Find the speed.",
        "shoes of size 1, 2, 3, 4, 5, 6, 8, 7, 10, 9, 12, 11, 13",
    ]
    benchmark_df = table(spark, "item_id long, text string", enumerate(items))
    result_df = decontamination.find_contamination(
        documents(spark, texts), benchmark_df
    )
    assert result_df.sort("doc_id").collect() == [
        *((n, True, 1, n, 1.0, True) for n in range(4)),
        *((n, False, 0, None, None, None) for n in (4, 5)),
    ]
