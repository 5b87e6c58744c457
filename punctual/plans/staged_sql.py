"""Reference SQL (DuckDB dialect) for the jobs over staged rows.

Each statement states what the job of the same name returns, written
independently of the Spark code, over the table ``staged_legs``. Delay
minutes use exact integer arithmetic: sign(d) * ((|d| + 30 s) div 60 s) on
microseconds, which rounds halves away from zero.
"""

_ROWS = "(SELECT DISTINCT * FROM staged_legs)"


def _minutes(sched: str, actual: str) -> str:
    d = f"(epoch_us({actual}) - epoch_us({sched}))"
    return f"CAST(sign({d}) * ((abs({d}) + 30000000) // 60000000) AS INTEGER)"


LEG_DELAY_DERIVATION_SQL = f"""
SELECT row_id,
       {_minutes('sched_dep_ts', 'actual_dep_ts')} AS dep_delay_min,
       {_minutes('sched_arr_ts', 'actual_arr_ts')} AS arr_delay_min,
       CASE WHEN coalesce({_minutes('sched_dep_ts', 'actual_dep_ts')}, 0) <= 15 THEN 1 ELSE 0 END AS on_time
FROM {_ROWS}
"""

STAGED_ROW_DEDUP_SQL = """
SELECT row_id, any_value(load_id) AS load_id, any_value(flight_date) AS flight_date,
       any_value(airline) AS airline, any_value(flight_num) AS flight_num, any_value(origin) AS origin,
       any_value(destination) AS destination, any_value(sched_dep_ts) AS sched_dep_ts,
       any_value(actual_dep_ts) AS actual_dep_ts, any_value(sched_arr_ts) AS sched_arr_ts,
       any_value(actual_arr_ts) AS actual_arr_ts, any_value(tail_num) AS tail_num,
       any_value(created_at) AS created_at, CAST(count(*) AS INTEGER) AS copies
FROM staged_legs GROUP BY row_id
"""

LATEST_LEG_VERSIONS_SQL = f"""
SELECT flight_date, airline, flight_num, origin, destination, row_id, load_id,
       sched_dep_ts, actual_dep_ts, sched_arr_ts, actual_arr_ts, tail_num
FROM (
  SELECT *, row_number() OVER (PARTITION BY flight_date, airline, flight_num, origin, destination
                               ORDER BY created_at DESC, row_id DESC) AS rn
  FROM {_ROWS})
WHERE rn = 1
"""

STAGED_REPEATED_LEG_KEYS_SQL = f"""
SELECT load_id, flight_date, airline, flight_num, origin, destination,
       CAST(count(*) AS INTEGER) AS copies,
       count(DISTINCT (sched_dep_ts, actual_dep_ts, sched_arr_ts, actual_arr_ts, tail_num)) = 1 AS identical
FROM {_ROWS}
GROUP BY load_id, flight_date, airline, flight_num, origin, destination
HAVING count(*) > 1
"""

COLUMN_LIMIT_VIOLATIONS_SQL = " UNION ALL ".join(
    f"""SELECT row_id, load_id, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length
        FROM {_ROWS} WHERE length(rtrim({c}, ' ')) > {n}"""
    for c, n in (("airline", 10), ("flight_num", 10), ("origin", 5), ("destination", 5), ("tail_num", 20))
)

ROUTE_LABEL_COLLISIONS_SQL = f"""
SELECT flight_date, origin || '-' || destination AS route,
       CAST(count(DISTINCT (origin, destination)) AS INTEGER) AS pairs, count(*) AS rows
FROM {_ROWS}
GROUP BY flight_date, origin || '-' || destination
HAVING count(DISTINCT (origin, destination)) > 1
"""

LEG_VERSION_HISTORY_SQL = f"""
WITH r AS (SELECT *, {_minutes('sched_dep_ts', 'actual_dep_ts')} AS dep FROM {_ROWS}),
o AS (
  SELECT *,
         first_value(dep) OVER (PARTITION BY flight_date, airline, flight_num, origin, destination
                                ORDER BY created_at, row_id) AS first_dep,
         first_value(dep) OVER (PARTITION BY flight_date, airline, flight_num, origin, destination
                                ORDER BY created_at DESC, row_id DESC) AS last_dep
  FROM r)
SELECT flight_date, airline, flight_num, origin, destination,
       CAST(count(*) AS INTEGER) AS versions, CAST(count(DISTINCT load_id) AS INTEGER) AS loads,
       min(created_at) AS first_seen, max(created_at) AS last_seen,
       any_value(first_dep) AS first_dep_delay_min, any_value(last_dep) AS last_dep_delay_min
FROM o GROUP BY flight_date, airline, flight_num, origin, destination
"""

LATE_LEG_VERSIONS_SQL = f"""
SELECT airline, strftime(created_at, '%Y-%m') AS month, count(*) AS rows,
       count(*) FILTER (WHERE CAST(created_at AS DATE) - flight_date >= 7) AS late_rows,
       CAST(max(CAST(created_at AS DATE) - flight_date) AS INTEGER) AS max_lag_days
FROM {_ROWS} GROUP BY airline, strftime(created_at, '%Y-%m')
"""

MISSING_TIMES_BY_AIRLINE_DAY_SQL = f"""
SELECT airline, flight_date, count(*) AS rows,
       count(*) FILTER (WHERE sched_dep_ts IS NULL) AS sched_dep_missing,
       count(*) FILTER (WHERE actual_dep_ts IS NULL) AS actual_dep_missing,
       count(*) FILTER (WHERE sched_arr_ts IS NULL) AS sched_arr_missing,
       count(*) FILTER (WHERE actual_arr_ts IS NULL) AS actual_arr_missing,
       count(*) FILTER (WHERE tail_num IS NULL OR trim(tail_num) = '') AS missing_tail
FROM {_ROWS} GROUP BY airline, flight_date
"""

_LATEST = f"({LATEST_LEG_VERSIONS_SQL})"

TAIL_DAILY_UTILIZATION_SQL = f"""
SELECT tail_num, flight_date, CAST(count(*) AS INTEGER) AS legs,
       CAST(count(*) FILTER (WHERE actual_dep_ts IS NOT NULL AND actual_arr_ts IS NOT NULL) AS INTEGER) AS timed_legs,
       CAST(coalesce(sign(sum(epoch_us(actual_arr_ts) - epoch_us(actual_dep_ts)))
            * ((abs(sum(epoch_us(actual_arr_ts) - epoch_us(actual_dep_ts))) + 30000000) // 60000000), 0) AS BIGINT)
         AS block_min
FROM {_LATEST} WHERE tail_num IS NOT NULL AND tail_num <> ''
GROUP BY tail_num, flight_date
"""

TAIL_ROTATION_KNOCK_ON_SQL = f"""
WITH l AS (
  SELECT *,
    lag(flight_num) OVER w AS prev_flight_num,
    lag(sched_arr_ts) OVER w AS prev_sched_arr,
    lag(actual_arr_ts) OVER w AS prev_actual_arr,
    row_number() OVER w AS pos
  FROM {_LATEST}
  WHERE tail_num IS NOT NULL AND tail_num <> '' AND sched_dep_ts IS NOT NULL
  WINDOW w AS (PARTITION BY tail_num, flight_date
               ORDER BY sched_dep_ts, flight_num, airline, origin, destination))
SELECT tail_num, flight_date, airline, flight_num, origin, destination, prev_flight_num,
       {_minutes('prev_sched_arr', 'prev_actual_arr')} AS prev_arr_delay_min,
       {_minutes('prev_actual_arr', 'sched_dep_ts')} AS turn_min,
       {_minutes('sched_dep_ts', 'actual_dep_ts')} AS dep_delay_min
FROM l WHERE pos > 1
"""
