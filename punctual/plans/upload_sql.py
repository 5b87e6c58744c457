"""Reference SQL (DuckDB dialect) for the upload jobs, over ``upload_files`` and ``upload_lines``.

Written independently of the Spark code: trimming, splitting and each check
are restated with DuckDB's own string and date functions.
"""

_DATA_LINES = r"""
(SELECT upload_id, line_no, t, string_split(t, ',') AS f, len(string_split(t, ',')) AS n
 FROM (SELECT DISTINCT upload_id, line_no,
              regexp_replace(line, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t
       FROM upload_lines WHERE line_no > 0)
 WHERE t <> '')
"""

_TS_OK = r"""(coalesce(regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{{1,6}})?')
              AND try_strptime(substr({f}, 1, 10), '%Y-%m-%d') IS NOT NULL, false){empty})"""


def _ts_ok(i: int, empty_ok: bool) -> str:
    f = f"f[{i + 1}]"
    return _TS_OK.format(f=f, empty=f" OR {f} = ''" if empty_ok else "")


def _verdict(empty_ok: bool) -> str:
    ts = " AND ".join(_ts_ok(i, empty_ok) for i in (5, 6, 7, 8))
    long = " OR ".join(
        f"length(rtrim(f[{i + 1}], ' ')) > {n}" for i, n in ((1, 10), (2, 10), (3, 5), (4, 5), (9, 20))
    )
    return f"""CASE WHEN n < 10 THEN 'short'
            WHEN NOT coalesce(regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                              AND try_strptime(f[1], '%Y-%m-%d') IS NOT NULL, false) THEN 'bad_date'
            WHEN NOT ({ts}) THEN 'bad_timestamp'
            WHEN {long} THEN 'too_long'
            ELSE 'ok' END"""


CSV_LINE_CHECK_SQL = f"""
SELECT upload_id, line_no, CAST(n AS INTEGER) AS fields, {_verdict(False)} AS verdict FROM {_DATA_LINES}
"""

UPLOAD_EMPTY_CHECK_SQL = """
WITH l AS (
  SELECT upload_id, count(*) AS lines,
         max(line_no) FILTER (WHERE regexp_replace(line, '\\r$', '') <> '') AS last_filled
  FROM (SELECT DISTINCT * FROM upload_lines) GROUP BY upload_id)
SELECT f.upload_id, f.file_name, CAST(coalesce(l.lines, 0) AS INTEGER) AS lines,
       CASE WHEN l.lines IS NULL THEN 'empty'
            WHEN coalesce(l.last_filled + 1, 0) < 2 THEN 'header_only'
            ELSE 'passes' END AS verdict
FROM upload_files f LEFT JOIN l USING (upload_id)
"""

FLIGHT_CSV_INGEST_SQL = f"""
WITH e AS ({UPLOAD_EMPTY_CHECK_SQL}),
c AS (SELECT upload_id, count(*) AS data_lines, count(*) FILTER (WHERE verdict <> 'ok') AS bad
      FROM ({CSV_LINE_CHECK_SQL}) GROUP BY upload_id)
SELECT e.upload_id, e.file_name,
       CASE WHEN e.verdict = 'passes' AND coalesce(c.bad, 0) = 0 THEN 'OK' ELSE 'REJECTED' END AS status,
       CASE WHEN e.verdict = 'passes' AND coalesce(c.bad, 0) = 0 THEN CAST(coalesce(c.data_lines, 0) AS INTEGER) END
         AS rows_loaded
FROM e LEFT JOIN c USING (upload_id)
"""


def _ts_value(i: int) -> str:
    f = f"f[{i + 1}]"
    return f"CASE WHEN {f} = '' THEN NULL ELSE CAST(replace({f}, 'T', ' ') AS TIMESTAMP) END"


CSV_TYPED_PARSE_SQL = f"""
SELECT upload_id, line_no, CAST(f[1] AS DATE) AS flight_date, f[2] AS airline, f[3] AS flight_num,
       f[4] AS origin, f[5] AS destination,
       {_ts_value(5)} AS sched_dep_ts, {_ts_value(6)} AS actual_dep_ts,
       {_ts_value(7)} AS sched_arr_ts, {_ts_value(8)} AS actual_arr_ts, f[10] AS tail_num
FROM {_DATA_LINES} WHERE {_verdict(True)} = 'ok'
"""

INBOX_REPEATED_LEG_KEYS_SQL = f"""
WITH p AS (
  SELECT upload_id, line_no, CAST(f[1] AS DATE) AS flight_date, f[2] AS airline, f[3] AS flight_num,
         f[4] AS origin, f[5] AS destination, t
  FROM {_DATA_LINES} WHERE {_verdict(True)} = 'ok')
SELECT upload_id, flight_date, airline, flight_num, origin, destination,
       CAST(count(*) AS INTEGER) AS copies, count(DISTINCT t) = 1 AS identical
FROM p GROUP BY upload_id, flight_date, airline, flight_num, origin, destination HAVING count(*) > 1
"""
