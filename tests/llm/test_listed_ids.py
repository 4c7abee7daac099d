"""Selecting by long lists of ids. All rows are made up for these tests."""

from pricelens.llm import near_duplicates
from pricelens.llm.listed_ids import listed_rows, unlisted_rows


def test_listed_and_unlisted_rows_are_the_whole_table(spark):
    rows = [(i, f"t{i}") for i in [*range(-300, 300), 7, 2**62]] + [(None, "no id")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    ids = spark.createDataFrame([(i,) for i in [*range(-300, 300, 3), 2**62, 10**9]], "doc_id long")
    wanted = {r[0] for r in ids.collect()}
    listed, others = listed_rows(table, ids, "doc_id"), unlisted_rows(table, ids, "doc_id")
    assert listed.columns == others.columns == table.columns
    assert sorted(map(tuple, listed.collect())) == sorted(r for r in rows if r[0] in wanted)
    assert sorted(map(str, map(tuple, others.collect()))) == sorted(str(r) for r in rows if r[0] not in wanted)


def test_grouping_broadcasts_no_table_of_documents(spark, capsys):
    texts = ["a b c d e f g h"] * 2 + ["one two three four five six"]
    groups = near_duplicates.groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    groups.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert sorted(r.component_id for r in groups.collect()) == [0, 0, 2]
