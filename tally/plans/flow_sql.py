"""DuckDB SQL stating what the traffic-log queries return, over ``flow_log`` as a view."""

from __future__ import annotations

# One row per (log_file, offset).
_PLACES = """places AS (
  SELECT log_file, "offset", any_value(arrived) AS arrived, any_value(line) AS line
  FROM flow_log GROUP BY log_file, "offset")"""

_INT = "'[+-]?[0-9]+'"


def _is_int(x: str) -> str:
    return f"(coalesce(regexp_full_match({x}, {_INT}), false) AND TRY_CAST({x} AS BIGINT) IS NOT NULL)"


# Fields with empty ones dropped (shifted) or kept (positional); DuckDB lists are 1-based.
_SHIFTED = "list_filter(string_split(line, chr(9)), lambda x: x <> '')"
_POSITIONAL = "string_split(line, chr(9))"


def _fields(split: str) -> str:
    return f"""fields AS (SELECT log_file, "offset", arrived, line, {split} AS f FROM places)"""


def _valid(min_fields: int = 9) -> str:
    return f"""valid AS (
  SELECT log_file, "offset", arrived, f[2] AS phone, f[5] AS host, f[10] AS status,
         CAST(f[8] AS BIGINT) AS up, CAST(f[9] AS BIGINT) AS down,
         CASE WHEN {_is_int('f[1]')} THEN CAST(f[1] AS BIGINT) END AS ms
  FROM fields WHERE len(f) >= {min_fields} AND {_is_int('f[8]')} AND {_is_int('f[9]')})"""


def _totals(split: str, key: str = "phone") -> str:
    return f"""WITH {_PLACES},
{_fields(split)},
{_valid()}
SELECT {key}, sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       (sum(up) + sum(down))::BIGINT AS total_flow
FROM valid GROUP BY {key}"""


FLOW_SUM_SQL = _totals(_SHIFTED)
FLOW_SUM_POSITIONAL_SQL = _totals(_POSITIONAL)

FLOW_SUM_DEDUPLICATED_SQL = f"""WITH places AS (SELECT DISTINCT line, NULL AS log_file,
                          NULL AS "offset", NULL AS arrived FROM flow_log),
{_fields(_SHIFTED)},
{_valid()}
SELECT phone, sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       (sum(up) + sum(down))::BIGINT AS total_flow
FROM valid GROUP BY phone"""

FLOW_TOP_TALKERS_SQL = f"""WITH t AS ({FLOW_SUM_SQL}),
r AS (SELECT row_number() OVER (ORDER BY total_flow DESC, phone) AS rank, * FROM t)
SELECT rank, phone, up_flow, down_flow, total_flow FROM r WHERE rank <= 10"""

FLOW_LOG_REJECTS_SQL = f"""WITH {_PLACES},
{_fields(_SHIFTED)},
r AS (SELECT log_file, "offset", line,
             CASE WHEN len(f) = 0 THEN 'blank' WHEN len(f) < 9 THEN 'short'
                  WHEN NOT ({_is_int('f[8]')} AND {_is_int('f[9]')}) THEN 'bad_number' END AS reason
      FROM fields)
SELECT log_file, "offset", line, reason FROM r WHERE reason IS NOT NULL"""

FLOW_BY_HOST_SQL = f"""WITH {_PLACES},
{_fields(_POSITIONAL)},
{_valid()}
SELECT host, count(*) AS lines, sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       (sum(up) + sum(down))::BIGINT AS total_flow
FROM valid GROUP BY host"""

FLOW_CATEGORY_TOTALS_SQL = f"""WITH {_PLACES},
{_fields(_POSITIONAL)},
v AS (SELECT f[6] AS category, CAST(f[8] AS BIGINT) AS up, CAST(f[9] AS BIGINT) AS down FROM fields
      WHERE len(f) >= 9 AND {_is_int('f[8]')} AND {_is_int('f[9]')})
SELECT category, count(*) AS lines, sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       (sum(up) + sum(down))::BIGINT AS total_flow
FROM v GROUP BY category"""

FLOW_STATUS_SUMMARY_SQL = f"""WITH {_PLACES},
{_fields(_POSITIONAL)},
{_valid(10)}
SELECT status, count(*) AS lines, sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       count(DISTINCT phone) AS phones
FROM valid GROUP BY status"""

_USED = f"""WITH {_PLACES},
{_fields(_SHIFTED)},
{_valid()},
used AS (SELECT * FROM valid WHERE ms IS NOT NULL)"""

FLOW_DAILY_TOTALS_SQL = f"""{_USED}
SELECT phone, CAST(make_timestamp(ms * 1000) AS DATE) AS day, count(*) AS lines,
       sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       (sum(up) + sum(down))::BIGINT AS total_flow
FROM used GROUP BY 1, 2"""

def _floor_div(x: str, d: int) -> str:
    """Integer division rounding down; DuckDB's ``//`` rounds toward zero."""
    return f"((({x}) - ((({x}) % {d}) + {d}) % {d}) // {d})"


FLOW_HOURLY_TOTALS_SQL = f"""{_USED}
SELECT make_timestamp({_floor_div('ms', 3600000)} * 3600000000) AS window_start, count(*) AS lines,
       count(DISTINCT phone) AS phones, sum(up)::BIGINT AS up_flow, sum(down)::BIGINT AS down_flow,
       (sum(up) + sum(down))::BIGINT AS total_flow
FROM used GROUP BY 1"""

# Hour of the UTC day: the non-negative remainder of ms in a day, in whole hours.
FLOW_PHONE_HOURLY_PROFILE_SQL = f"""{_USED},
h AS (SELECT phone, CAST(((ms % 86400000 + 86400000) % 86400000) // 3600000 AS INTEGER) AS hour,
             count(*) AS lines, sum(up) AS up_flow, sum(down) AS down_flow
      FROM used GROUP BY 1, 2)
SELECT phone, hour, lines, up_flow::BIGINT AS up_flow, down_flow::BIGINT AS down_flow,
       (up_flow + down_flow)::BIGINT AS total_flow,
       CASE WHEN sum(up_flow + down_flow) OVER (PARTITION BY phone) <> 0
            THEN (up_flow + down_flow) / sum(up_flow + down_flow) OVER (PARTITION BY phone) END
         AS share
FROM h"""

LATE_FLOW_LINES_SQL = f"""{_USED},
lag AS (SELECT *, (epoch_us(arrived) // 1000 - ms) // 1000 AS lag_seconds FROM used)
SELECT log_file, "offset", phone, make_timestamp(ms * 1000) AS event_time, arrived, lag_seconds
FROM lag WHERE lag_seconds > 7200"""

RESENT_FLOW_LINES_SQL = f"""WITH {_PLACES}
SELECT line, count(*) AS copies, list(DISTINCT log_file ORDER BY log_file) AS files
FROM places GROUP BY line HAVING count(*) >= 2"""

FLOW_FILE_AUDIT_SQL = f"""WITH {_PLACES},
{_fields(_SHIFTED)},
p AS (SELECT log_file, arrived,
             len(f) >= 9 AND {_is_int('f[8]')} AND {_is_int('f[9]')} AS valid,
             CASE WHEN {_is_int('f[1]')} THEN CAST(f[1] AS BIGINT) END AS ms FROM fields)
SELECT log_file, max(arrived) AS arrived, count(*) AS lines,
       sum(CASE WHEN valid THEN 0 ELSE 1 END)::BIGINT AS invalid,
       make_timestamp(min(CASE WHEN valid THEN ms END) * 1000) AS min_event,
       make_timestamp(max(CASE WHEN valid THEN ms END) * 1000) AS max_event
FROM p GROUP BY log_file"""

FLOW_PHONE_TOP_HOSTS_SQL = f"""WITH {_PLACES},
{_fields(_POSITIONAL)},
{_valid()},
t AS (SELECT phone, host, (sum(up) + sum(down))::BIGINT AS total_flow FROM valid
      WHERE host <> '' GROUP BY phone, host),
r AS (SELECT phone, row_number() OVER (PARTITION BY phone ORDER BY total_flow DESC, host) AS rank,
             host, total_flow FROM t)
SELECT phone, rank, host, total_flow FROM r WHERE rank <= 3"""

FLOW_SESSIONS_SQL = f"""{_USED},
o AS (SELECT phone, ms, up + down AS v,
             CASE WHEN ms - lag(ms) OVER (PARTITION BY phone ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END
               AS new FROM used),
s AS (SELECT *, sum(new) OVER (PARTITION BY phone ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid FROM o)
SELECT phone, make_timestamp(min(ms) * 1000) AS session_start,
       make_timestamp(max(ms) * 1000) AS session_end, count(*) AS lines,
       sum(v)::BIGINT AS total_flow
FROM s GROUP BY phone, sid"""

FLOW_LOG_PARSED_SQL = f"""WITH {_PLACES},
{_fields(_POSITIONAL)},
p AS (SELECT *, len(f) >= 10 AND {_is_int('f[1]')} AND {_is_int('f[7]')} AND {_is_int('f[8]')}
                AND {_is_int('f[9]')} AS ok FROM fields)
SELECT log_file, "offset", arrived, ok,
       CASE WHEN ok THEN make_timestamp(CAST(f[1] AS BIGINT) * 1000) END AS event_time,
       CASE WHEN ok THEN f[2] END AS phone, CASE WHEN ok THEN f[3] END AS mac,
       CASE WHEN ok THEN f[4] END AS ip, CASE WHEN ok THEN nullif(f[5], '') END AS host,
       CASE WHEN ok THEN nullif(f[6], '') END AS category,
       CASE WHEN ok THEN CAST(f[7] AS BIGINT) END AS requests,
       CASE WHEN ok THEN CAST(f[8] AS BIGINT) END AS up_bytes,
       CASE WHEN ok THEN CAST(f[9] AS BIGINT) END AS down_bytes,
       CASE WHEN ok THEN f[10] END AS status,
       CASE WHEN ok THEN CAST(len(f) - 10 AS INTEGER) END AS extra
FROM p"""

FLOW_LOG_LOAD_SQL = f"""WITH {_PLACES},
{_fields(_SHIFTED)},
{_valid()},
kinds AS (
  SELECT p.arrived, v.up, v.down, v."offset" IS NULL AS rejected,
         v."offset" IS NOT NULL AND row_number() OVER (PARTITION BY p.line ORDER BY p.arrived, p.log_file, p."offset") = 1 AS loaded
  FROM places p LEFT JOIN valid v USING (log_file, "offset"))
SELECT CAST(arrived AS DATE) AS day, count(*) AS lines, count_if(rejected)::BIGINT AS rejected,
       count_if(NOT rejected AND NOT loaded)::BIGINT AS resent, count_if(loaded)::BIGINT AS loaded,
       coalesce(sum(up) FILTER (loaded), 0)::BIGINT AS up_flow, coalesce(sum(down) FILTER (loaded), 0)::BIGINT AS down_flow,
       coalesce(sum(up + down) FILTER (loaded), 0)::BIGINT AS total_flow
FROM kinds GROUP BY 1"""

FLOW_PEAK_SESSIONS_SQL = f"""{_USED},
o AS (SELECT phone, ms, CASE WHEN ms - lag(ms) OVER (PARTITION BY phone ORDER BY ms) <= 1800000 THEN 0 ELSE 1 END AS new FROM used),
s AS (SELECT *, sum(new) OVER (PARTITION BY phone ORDER BY ms ROWS UNBOUNDED PRECEDING) AS sid FROM o),
sess AS (SELECT min(ms) AS a, max(ms) AS b FROM s GROUP BY phone, sid),
days AS (SELECT a, b, unnest(range(floor(a / 86400000.0)::BIGINT, floor(b / 86400000.0)::BIGINT + 1)) AS d FROM sess),
cut AS (SELECT d, greatest(a, d * 86400000) AS a, least(b, d * 86400000 + 86399999) AS b FROM days),
e AS (SELECT d, a AS moment, 1 AS x FROM cut UNION ALL SELECT d, b + 1, -1 FROM cut),
g AS (SELECT d, moment, sum(x) AS x FROM e GROUP BY d, moment),
r AS (SELECT d, moment, sum(x) OVER (PARTITION BY d ORDER BY moment) AS n FROM g),
top AS (SELECT d, max(n) AS peak FROM r GROUP BY d),
first_top AS (SELECT r.d, peak, min(moment) AS moment FROM r JOIN top ON r.d = top.d AND n = peak GROUP BY r.d, peak)
SELECT DATE '1970-01-01' + d::INTEGER AS day, (SELECT count(*) FROM cut WHERE cut.d = f.d) AS sessions,
       peak::BIGINT AS peak_sessions, make_timestamp(moment * 1000) AS peak_at FROM first_top f"""

FLOW_DAY_AGAINST_USUAL_SQL = f"""WITH {_PLACES},
{_fields(_POSITIONAL)},
{_valid()},
days AS (SELECT phone, CAST(make_timestamp(ms * 1000) AS DATE) AS day, sum(up + down)::BIGINT AS total_flow
         FROM valid WHERE ms BETWEEN -62135596800000 AND 253402300799999 GROUP BY ALL),
u AS (SELECT a.phone, a.day, any_value(a.total_flow) AS total_flow, count(b.day) AS earlier_days, median(b.total_flow) AS usual_flow
      FROM days a LEFT JOIN days b ON a.phone = b.phone AND b.day < a.day GROUP BY a.phone, a.day)
SELECT *, CASE WHEN usual_flow > 0 THEN total_flow / usual_flow END AS times_usual FROM u"""


SQL = {
    "flow_log_load": FLOW_LOG_LOAD_SQL,
    "flow_peak_sessions": FLOW_PEAK_SESSIONS_SQL,
    "flow_day_against_usual": FLOW_DAY_AGAINST_USUAL_SQL,
    "flow_sum": FLOW_SUM_SQL,
    "flow_sum_positional": FLOW_SUM_POSITIONAL_SQL,
    "flow_sum_deduplicated": FLOW_SUM_DEDUPLICATED_SQL,
    "flow_top_talkers": FLOW_TOP_TALKERS_SQL,
    "flow_log_rejects": FLOW_LOG_REJECTS_SQL,
    "flow_by_host": FLOW_BY_HOST_SQL,
    "flow_status_summary": FLOW_STATUS_SUMMARY_SQL,
    "flow_category_totals": FLOW_CATEGORY_TOTALS_SQL,
    "flow_daily_totals": FLOW_DAILY_TOTALS_SQL,
    "flow_phone_hourly_profile": FLOW_PHONE_HOURLY_PROFILE_SQL,
    "flow_hourly_totals": FLOW_HOURLY_TOTALS_SQL,
    "late_flow_lines": LATE_FLOW_LINES_SQL,
    "resent_flow_lines": RESENT_FLOW_LINES_SQL,
    "flow_file_audit": FLOW_FILE_AUDIT_SQL,
    "flow_phone_top_hosts": FLOW_PHONE_TOP_HOSTS_SQL,
    "flow_sessions": FLOW_SESSIONS_SQL,
    "flow_log_parsed": FLOW_LOG_PARSED_SQL,
}
