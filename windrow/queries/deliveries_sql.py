"""DuckDB reference SQL for the queries in `deliveries`."""

from __future__ import annotations

from windrow.queries.inputs_sql import parse_time_strict


def _parse_number(expr: str) -> str:
    is_numeric = rf"regexp_full_match({expr}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')"
    return f"CASE WHEN {is_numeric} AND isfinite(try_cast({expr} AS DOUBLE)) THEN try_cast({expr} AS DOUBLE) END"


_LINES = r"""lines AS (
    SELECT *, string_split(file_path, '/') AS segments, segments[2] AS wf,
           regexp_replace(regexp_replace(line_text, '^\x{FEFF}', ''), '\r$', '') AS content
    FROM csv_lines)"""

_DATA_LINES = f"""{_LINES}, data_lines AS (
    SELECT line_id, wf, content, segments[1] AS delivery, segments[3][1] AS kind, segments[3][3:-5] AS split,
           string_split(content, ',') AS fields,
           CASE WHEN regexp_full_match(fields[1], '[0-9]{{1,18}}') THEN try_cast(fields[1] AS BIGINT) END AS id,
           row_number() OVER (PARTITION BY file_path ORDER BY line_id) AS row_no,
           count(*) OVER (PARTITION BY file_path) AS n_lines
    FROM lines
    WHERE len(segments) = 3 AND segments[3] IN ('X_train.csv', 'X_test.csv', 'y_train.csv', 'y_test.csv')
      AND content NOT IN ('', 'ID,Time,U,V,T,CLCT'))"""

SCAN_FOLDER_DEPTH = f"""
WITH {_LINES}
SELECT file_path, wf, segments[-1] AS file_name, (len(segments) - 3)::INT AS depth,
       count(*) FILTER (content != '') AS n_lines, arg_min(content, line_id) FILTER (content != '') AS first_line,
       len(string_split(first_line, ','))::INT AS n_fields
FROM lines WHERE len(segments) IN (3, 4) AND ends_with(file_path, '.csv') GROUP BY file_path, wf, segments
"""

LOAD_PRIMARY_CSV = f"""
WITH {_DATA_LINES}, judged AS (
    SELECT *, {parse_time_strict('fields[2]')} AS valid_time, [{_parse_number('field')} FOR field IN fields[3:6]] AS numbers,
           CASE WHEN len(fields) != 6 THEN 'bad_fields' WHEN id IS NULL THEN 'bad_id'
                WHEN valid_time IS NULL THEN 'bad_time'
                WHEN list_count(numbers) < len([field FOR field IN fields[3:6] IF field NOT IN ('', 'NaN')])
                THEN 'bad_number' ELSE 'ok' END AS status,
           IF(status = 'ok', struct_pack(
               id := id, valid_time := valid_time,
               u := numbers[1], v := numbers[2], t := numbers[3], clct := numbers[4]), NULL) AS typed
    FROM data_lines WHERE kind = 'X')
SELECT line_id, wf, split, status, typed.* FROM judged
"""

PAIR_HEADERLESS_TARGETS = f"""
WITH {_DATA_LINES}
SELECT x.line_id, wf, split, row_no, x.id, coalesce(x.n_lines = y.n_lines, false) AS aligned,
       IF(aligned, {_parse_number('y.content')}, NULL) AS production
FROM (SELECT * FROM data_lines WHERE kind = 'X') x
LEFT JOIN (SELECT * FROM data_lines WHERE kind = 'y') y USING (delivery, wf, split, row_no)
"""
