"""Reference SQL (DuckDB dialect) for the landed-line queries of :mod:`strata.plans.bronze`."""

_TEXT = """
texts AS (
  SELECT file_name, line_number, line,
         CASE WHEN line_number = 1 THEN regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{FEFF}', '')
              ELSE regexp_replace(line, '\\r$', '') END AS t
  FROM cardio_lines)
"""

DELIMITERS_SQL = f"""
WITH {_TEXT.strip()}
SELECT file_name,
       CASE WHEN length(t) - length(replace(t, ';', '')) > length(t) - length(replace(t, ',', ''))
            THEN ';' ELSE ',' END AS delimiter
FROM texts WHERE line_number = 1
"""

SOURCE_FILE_LINEAGE_SQL = f"""
WITH {_TEXT.strip()}
SELECT file_name, line_number, regexp_extract(file_name, '[^/]*$') AS _source_file
FROM texts WHERE line_number > 1 AND t <> ''
"""

ROW_NUMBER_LINEAGE_SQL = f"""
WITH {_TEXT.strip()}
SELECT file_name, line_number,
       row_number() OVER (PARTITION BY file_name ORDER BY line_number) AS _source_row_number
FROM texts WHERE line_number > 1 AND t <> ''
"""

# Quote-aware fields: a quoted section runs to the next lone quote or the end.
_FIELD_COMMA = """,((?:"(?:[^"]|"")*(?:"|$)|[^,"])*)"""
_FIELD_SEMI = """;((?:"(?:[^"]|"")*(?:"|$)|[^;"])*)"""
_UNQUOTE = """replace(regexp_replace(x, '"((?:[^"]|"")*)(?:"|$)', '\\1', 'g'), '""', '"')"""

_SPLIT = f"""
split AS (
  SELECT file_name, line_number, t,
         CASE WHEN d = ';' THEN regexp_extract_all(';' || t, '{_FIELD_SEMI}', 1)
              ELSE regexp_extract_all(',' || t, '{_FIELD_COMMA}', 1) END AS raw_fields
  FROM (SELECT tx.*, dl.d FROM texts tx JOIN (
          SELECT file_name, CASE WHEN length(t) - length(replace(t, ';', ''))
                                      > length(t) - length(replace(t, ',', '')) THEN ';' ELSE ',' END AS d
          FROM texts WHERE line_number = 1) dl USING (file_name)))
"""

_RECORD = ["age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalach", "exang",
           "oldpeak", "slope", "ca", "thal", "target"]

HEADER_NAMES_SQL = f"""
WITH {_TEXT.strip()}, {_SPLIT.strip()},
names AS (
  SELECT file_name, list_transform(raw_fields, lambda x: {_UNQUOTE}) AS raw_names
  FROM split WHERE line_number = 1)
SELECT file_name, CAST(pos AS INTEGER) AS position, raw_names[pos] AS raw_name,
       replace(lower(trim(raw_names[pos], ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))),
               ' ', '_') AS clean_name
FROM names, range(1, len(raw_names) + 1) AS r(pos)
"""

MISSING_COLUMNS_SQL = f"""
WITH names AS ({HEADER_NAMES_SQL}),
per_file AS (SELECT file_name, list(clean_name) AS cleaned FROM names GROUP BY file_name)
SELECT file_name,
       list_filter([{", ".join(f"'{c}'" for c in _RECORD)}], lambda c: NOT list_contains(cleaned, c))
         AS missing_columns
FROM per_file
WHERE len(list_filter([{", ".join(f"'{c}'" for c in _RECORD)}],
                      lambda c: NOT list_contains(cleaned, c))) > 0
"""

MALFORMED_LINES_SQL = f"""
WITH {_TEXT.strip()}, {_SPLIT.strip()},
header AS (SELECT file_name, len(raw_fields) AS expected FROM split WHERE line_number = 1)
SELECT s.file_name, s.line_number, CAST(h.expected AS INTEGER) AS expected_fields,
       CAST(len(s.raw_fields) AS INTEGER) AS found_fields
FROM split s JOIN header h USING (file_name)
WHERE s.line_number > 1 AND s.t <> '' AND len(s.raw_fields) <> h.expected
"""

DIALECT_REPORT_SQL = f"""
WITH {_TEXT.strip()}, {_SPLIT.strip()},
header AS (
  SELECT s.file_name, len(s.raw_fields) AS header_fields, c.line
  FROM split s JOIN cardio_lines c ON c.file_name = s.file_name AND c.line_number = 1
  WHERE s.line_number = 1),
stats AS (
  SELECT file_name, count(*) AS data_lines, max(len(raw_fields)) AS max_fields
  FROM split WHERE line_number > 1 AND t <> '' GROUP BY file_name),
lacking AS (SELECT file_name FROM ({MISSING_COLUMNS_SQL}))
SELECT h.file_name,
       CASE WHEN length(x.t) - length(replace(x.t, ';', ''))
                 > length(x.t) - length(replace(x.t, ',', '')) THEN ';' ELSE ',' END AS delimiter,
       starts_with(h.line, chr(65279)) AS has_bom,
       ends_with(h.line, chr(13)) AS crlf,
       CAST(h.header_fields AS INTEGER) AS header_fields,
       CAST(coalesce(st.data_lines, 0) AS BIGINT) AS data_lines,
       CASE WHEN coalesce(st.data_lines, 0) = 0 THEN 'no_data'
            WHEN h.file_name IN (SELECT file_name FROM lacking) THEN 'missing_columns'
            WHEN st.max_fields > h.header_fields THEN 'too_many_fields' END AS refused
FROM header h JOIN texts x ON x.file_name = h.file_name AND x.line_number = 1
LEFT JOIN stats st ON st.file_name = h.file_name
"""

TYPED_POSITIONAL_SQL = f"""
WITH {_TEXT.strip()},
fields AS (
  SELECT file_name, line_number,
         list_transform(regexp_extract_all(',' || t, '{_FIELD_COMMA}', 1), lambda x: {_UNQUOTE}) AS f
  FROM texts WHERE line_number > 1 AND t <> '')
SELECT file_name, line_number,
  {", ".join(
      (f"CASE WHEN regexp_full_match(f[{i + 1}], '-?[0-9]+([.][0-9]+)?') "
       f"THEN TRY_CAST(f[{i + 1}] AS DOUBLE) END AS {c}") if c == "oldpeak" else
      (f"CASE WHEN regexp_full_match(f[{i + 1}], '-?[0-9]+') "
       f"THEN TRY_CAST(f[{i + 1}] AS INTEGER) END AS {c}")
      for i, c in enumerate(_RECORD))}
FROM fields
"""
