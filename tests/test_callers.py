"""Callers' own functions over single values."""

from rivulet.operators.callers import table_function, value_function
from rivulet.plans.amounts import keyed_pseudonym
from rivulet.plans.text import word_pairs


def test_scalar_functions_skip_nulls_and_run_once_for_equal_values(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "bb"), (4, "a")], "id long, word string").coalesce(1)
    counted = value_function(lambda x, seen=[]: seen.append(x) or len(seen), "int")
    assert {r.id: r.n for r in rows.select("id", counted("word").alias("n")).collect()} == {1: 1, 2: None, 3: 2, 4: 1}
    short = value_function(lambda x: len(x) < 2, "boolean")
    assert sorted(r.id for r in rows.where(short("word")).collect()) == [1, 4]


def test_only_used_columns_are_read(spark, scratch):
    spark.createDataFrame([(1, "a", "b")], "id long, word string, unused string").write.parquet(f"{scratch}/t")
    plan = spark.read.parquet(f"{scratch}/t").select(value_function(str.upper, "string")("word"))
    assert "ReadSchema: struct<word:string>" in plan._jdf.queryExecution().toString()


def test_table_functions_give_any_number_of_rows(spark):
    lines = ["a, a b", None, "", "one", "ü-x_1 y\tz", "a a a a"]
    rows = spark.createDataFrame(list(enumerate(lines)), "id long, line string")
    got = table_function(rows, word_pairs, "line", "word string, following string", keep=["id"]).collect()
    want = [(k, *pair) for k, line in enumerate(lines) if line for pair in word_pairs(line)]
    assert sorted(tuple(r) for r in got) == sorted(want)


def test_pseudonyms_depend_on_the_key():
    assert keyed_pseudonym(b"sample-key")("user00000042").startswith("7991b40ca7633fb8")
    assert keyed_pseudonym(b"other")("user00000042") != keyed_pseudonym(b"sample-key")("user00000042")
