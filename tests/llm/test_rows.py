import pytest

from tallycast.llm import rows
from tests.rows import table, collect_sorted_tuples


def test_deduplicate_by_id_keeps_row_with_min_text(spark):
    input_rows = [
        (1, "b", {}),
        (1, "a", {"k": 1}),
        (1, None, {}),
        (2, None, {}),
        (2, None, {}),
    ]
    docs_df = table(
        spark,
        "doc_id long, text string, row map<string, int>",
        [*input_rows, (None, "x", {})],
    )
    assert sorted(rows.deduplicate_by_id(docs_df).collect()) == [
        (1, "a", {"k": 1}),
        (2, None, {}),
    ]


@pytest.mark.parametrize("how", ["inner", "left", "anti"])
def test_undersized_bitmap_does_not_change_join_result(spark, monkeypatch, how):
    monkeypatch.setattr(rows, "_MAX_ID_BITMAP_WORDS", 2)
    docs_df = spark.range(-300, 300).selectExpr(
        "string(id) AS text", "nullif(int(id), 5) AS doc_id"
    )
    lookup_df = spark.range(-400, 400, 7).selectExpr("id AS doc_id", "id AS mark")
    expected_df = docs_df.join(lookup_df, "doc_id", how)
    assert collect_sorted_tuples(
        rows.bitmap_filtered_join(docs_df, lookup_df, how), *expected_df.columns
    ) == collect_sorted_tuples(expected_df)
