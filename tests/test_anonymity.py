"""Choosing levels, on rows made up for the test."""

from strata.operators.anonymity import anonymise

LADDERS = {"town": ["town_0", "town_1"], "year": ["year_0", "year_1"]}
SCHEMA = "town_0 string, town_1 string, year_0 string, year_1 string, sex int, note string"


def rows_of(*groups):
    return [(town, town and town[0], year, "*", sex, str(i)) for town, year, sex, n in groups for i in range(n)]


def test_the_finest_levels_that_lose_few_rows(spark):
    # Towns of 5 have to be joined; a single row stands out at every level and goes.
    rows = rows_of(("a1", "2020", 0, 5), ("a2", "2020", 0, 5), ("b1", "2020", 1, 300), (None, "2021", 1, 12), ("c1", "2020", 0, 1))
    release = anonymise(spark.createDataFrame(rows, SCHEMA), LADDERS, ["sex"])
    assert (release.levels, release.left_out, release.total) == ({"town": 1, "year": 0}, 1, 323)
    assert release.rows.columns == ["town", "year", "sex", "note"]
    counts = {(r.town, r.year, r.sex): r["count"] for r in release.rows.groupBy("town", "year", "sex").count().collect()}
    assert counts == {("a", "2020", 0): 10, ("b", "2020", 1): 300, (None, "2021", 1): 12}


def test_nothing_is_released_when_too_many_stand_out(spark):
    release = anonymise(spark.createDataFrame(rows_of(("a1", "2020", 0, 9), ("b1", "2020", 1, 100)), SCHEMA), LADDERS, ["sex"])
    assert release.levels is None and release.left_out == 109 and release.rows.count() == 0
    empty = anonymise(spark.createDataFrame([], SCHEMA), LADDERS, ["sex"])
    assert empty.rows.count() == 0 and empty.total == 0
