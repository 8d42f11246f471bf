"""Group sizes over every set of columns, with NULLs and without rows."""

from sparkveil.operators.exposure import group_sizes


def test_nulls_form_groups_and_empty_tables_have_every_set(spark):
    rows = [("x", None), ("x", None), ("y", 1), (None, 1)]
    df = spark.createDataFrame(rows, "b string, a int")
    assert {tuple(r) for r in group_sizes(df, ["b", "a"], small=2).collect()} == {("a", 2, 0, 0), ("b", 3, 2, 2), ("a,b", 3, 2, 2)}
    assert {tuple(r) for r in group_sizes(df.where("false"), ["b", "a"]).collect()} == {("a", 0, 0, 0), ("b", 0, 0, 0), ("a,b", 0, 0, 0)}
