"""Bronze from landed lines against a plain-Python reading of the same files."""

import datetime as dt
import re

import duckdb
import pytest

from brute import RECORD, bronze_of, clean, decimal, split_line
from compare import assert_same_rows
from table_folders import data_dir
from strata.plans import bronze, bronze_sql
from strata.sources import landed_lines as L

RUN = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc)


def _lines(scale):
    con = duckdb.connect()
    path = f"{data_dir(scale)}/cardio_lines.parquet"
    return con.execute(f"SELECT file_name, line_number, line FROM '{path}'").fetchall()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_bronze_rows_match_plain_python(spark, scale):
    lines = bronze.lines_table(spark, data_dir(scale))
    rows, refused = bronze.bronze_rows(lines, RUN)
    want_rows, want_refused = bronze_of(_lines(scale))
    assert {r[L.FILE]: r["refused"] for r in refused.collect()} == want_refused
    cols = RECORD + ["note", "visit_date", "_source_file", "_source_row_number"]
    got = sorted((tuple(r[c] for c in cols) for r in rows.select(*cols).collect()), key=repr)
    want = sorted((tuple(r[c] for c in cols) for r in want_rows), key=repr)
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_line_queries_match_sql(spark, scale):
    d = data_dir(scale)
    for query, sql in [
        (bronze.csv_detect_delimiter, bronze_sql.DELIMITERS_SQL),
        (bronze.lineage_source_file, bronze_sql.SOURCE_FILE_LINEAGE_SQL),
        (bronze.lineage_row_number, bronze_sql.ROW_NUMBER_LINEAGE_SQL),
    ]:
        assert_same_rows(query(spark, d), sql, d, ["cardio_lines"])


def test_row_numbers_do_not_depend_on_buckets_or_splits(spark, sf_small):
    data = L.data_lines(bronze.lines_table(spark, sf_small)).select(L.FILE, L.LINE_NO)
    wide = L.source_row_numbers(data).collect()
    narrow = L.source_row_numbers(data.repartition(13), bucket_size=7).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, narrow))


def test_refusals_and_header_rules(spark):
    # Made-up landed files: a ';' file with BOM and CRLF, a header-only file, a file lacking
    # columns, a file with one line too wide, and one whose header cleans to a clash.
    header = ",".join(RECORD)
    rows = [
        ("l/a.csv", 1, "\ufeff" + ";".join(n.upper() for n in RECORD) + ";Note\r"),
        ("l/a.csv", 2, "55;1;1;125;210;0;1;150;0;1,0;1;0;2;1;\"x; \"\"y\"\"\"\r"),
        ("l/a.csv", 3, "\r"),
        ("l/a.csv", 4, "56;1;1;125;210;0;1;150;0;1,0;1;0;2;1\r"),
        ("l/b.csv", 1, header),
        ("l/c.csv", 1, "age,sex"), ("l/c.csv", 2, "1,2"),
        ("l/d.csv", 1, header), ("l/d.csv", 2, ",".join(["1"] * 15)),
    ]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    out, refused = bronze.bronze_rows(lines, RUN)
    assert {r[L.FILE]: r["refused"] for r in refused.collect()} == {
        "l/b.csv": "no_data", "l/c.csv": "missing_columns", "l/d.csv": "too_many_fields"}
    got = out.orderBy("_source_row_number").collect()
    assert [r["_source_row_number"] for r in got] == [1, 2]
    assert got[0]["oldpeak"] == "1,0" and got[0]["note"] == 'x; "y"'
    assert got[1]["note"] is None and got[1]["age"] == "56"
    assert got[0]["_source_file"] == "a.csv"
    clash = spark.createDataFrame([("l/e.csv", 1, "Age, age ,sex")], lines.schema)
    with pytest.raises(bronze.HeaderCollisionError):
        bronze.header_names(clash)


def _files(lines):
    """Per file: clean header names and the fields of every data line, in plain Python."""
    texts = {}
    for name, number, line in sorted(lines):
        texts.setdefault(name, []).append(line.removesuffix("\r"))
    for name, (header, *rest) in texts.items():
        header = header.removeprefix("\ufeff")
        mark = ";" if header.count(";") > header.count(",") else ","
        yield name, [clean(x) for x in split_line(header, mark)], [split_line(t, mark) for t in rest if t]


def _types(lines):
    for name, header, rows in _files(lines):
        for i, column in enumerate(header):
            cells = [r[i] for r in rows if i < len(r) and r[i] not in bronze.MISSING_TEXTS]
            texts = sum(decimal(c) is None for c in cells)
            whole = all(re.fullmatch("[+-]?[0-9]+", c.strip(" \t")) and -2**63 <= int(c) < 2**63 for c in cells)
            kind = None if not cells else "string" if texts else "bigint" if whole else "double"
            yield name, i + 1, column, len(cells), texts, kind


def _visit_dates(lines):
    for name, header, rows in _files(lines):
        for i, column in enumerate(header):
            if re.sub("_+", "_", column) == "visit_date":
                filled = sum(i < len(r) and r[i].strip(" \t") != "" for r in rows)
                yield name, i + 1, column, len(rows), filled, filled / len(rows) if rows else None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,plain", [
    (bronze.csv_file_column_types, _types), (bronze.bronze_visit_date_audit, _visit_dates)])
def test_column_reports_match_plain_python(spark, scale, query, plain):
    got = sorted(map(tuple, query(spark, data_dir(scale)).collect()))
    assert got == sorted(plain(_lines(scale)))


def test_each_file_has_its_own_column_types(spark):
    # Made-up files: the second one holds junk in 'a', a padded and a too large whole number in
    # 'b', a repeated name, no value in the last column, and a line with a field too many.
    rows = [("x.csv", 1, "a,b"), ("x.csv", 2, "1,2.5"), ("x.csv", 3, "NaN,-inf"),
            ("y.csv", 1, "a;b;a;visit  date"), ("y.csv", 2, "junk; 7 ;+1;NA;9"),
            ("y.csv", 3, "2;9223372036854775808;2"), ("z.csv", 1, "a")]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line string")
    types = {(r[0], r[1]): r["inferred_type"] for r in bronze.column_types(lines).collect()}
    assert types == {("x.csv", 1): "bigint", ("x.csv", 2): "double", ("y.csv", 1): "string",
                     ("y.csv", 2): "double", ("y.csv", 3): "bigint", ("y.csv", 4): None, ("z.csv", 1): None}
    cells = {(r[0], r[1]): [tuple(c) for c in r["cells"]] for r in bronze.typed_cells(lines).collect()}
    assert cells["x.csv", 3] == [("a", None, None, None), ("b", None, float("-inf"), None)]
    assert cells["y.csv", 2] == [("a", None, None, "junk"), ("b", None, 7.0, None), ("a", 1, None, None),
                                 ("visit__date", None, None, None)]
    assert len(cells) == 4
    assert bronze.filled_share(lines, "visit_date").first()["filled_share"] == 0.5
