"""DuckDB SQL stating the expected result of several reports.

Each constant is an independent statement of a report's rules over the raw
input tables (registered as views under their names), used by the tests to
check the Spark plans.  Arrays are 1-based in DuckDB, so field ``i`` of a
line is ``f[i + 1]``.
"""

# Tagged lines split into fields, one trailing CR removed.
_TAGGED_FIELDS = r"""
WITH l AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, '\r$', ''), ',') AS f
  FROM tagged_log_lines
)"""


def _num(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '-?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def _ts(expr: str) -> str:
    return f"(CASE WHEN abs({expr}) <= 253402300799 THEN make_timestamp({expr} * 1000000) END)"


_BANDWIDTH = _TAGGED_FIELDS + f""", b AS (
  SELECT file_name, line_no, f[3] AS applianceName, f[4] AS tenantName, f[13] AS siteName,
         f[14] AS accCktName,
         {_num('f[8]')} AS sent, {_num('f[9]')} AS recvd, {_num('f[10]')} AS sess, {_num('f[5]')} AS t_s
  FROM l WHERE f[1] = 'bwMonLog' AND len(f) >= 16
)"""

SITE_BANDWIDTH_TOTALS_SQL = _BANDWIDTH + f"""
SELECT siteName, count(*) AS records, CAST(sum(sent) AS BIGINT) AS sent_octets,
       CAST(sum(recvd) AS BIGINT) AS recvd_octets, CAST(sum(sess) AS BIGINT) AS sessions,
       min({_ts('t_s')}) AS first_time, max({_ts('t_s')}) AS last_time
FROM b GROUP BY siteName
"""

HOURLY_SITE_BANDWIDTH_SQL = _BANDWIDTH + f"""
SELECT siteName, {_ts('(t_s - (t_s % 3600 + 3600) % 3600)')} AS window_start, count(*) AS records,
       CAST(sum(sent) AS BIGINT) AS sent_octets, CAST(sum(recvd) AS BIGINT) AS recvd_octets,
       CAST(sum(coalesce(sent, 0) + coalesce(recvd, 0)) AS BIGINT) AS octets
FROM b WHERE {_ts('t_s')} IS NOT NULL GROUP BY 1, 2
"""

TENANT_DAILY_USAGE_SQL = _BANDWIDTH + f"""
SELECT tenantName, CAST({_ts('t_s')} AS DATE) AS day, count(*) AS records,
       CAST(sum(coalesce(sent, 0) + coalesce(recvd, 0)) AS BIGINT) AS octets,
       count(DISTINCT siteName) AS sites
FROM b WHERE {_ts('t_s')} IS NOT NULL GROUP BY 1, 2
"""

RULE_TRAFFIC_SHARE_SQL = _TAGGED_FIELDS + f""", r AS (
  SELECT f[13] AS siteName, f[15] AS ruleName,
         coalesce({_num('f[8]')}, 0) + coalesce({_num('f[9]')}, 0) AS octets
  FROM l WHERE f[1] = 'rule' AND len(f) >= 15
), g AS (
  SELECT siteName, ruleName, count(*) AS records, CAST(sum(octets) AS BIGINT) AS octets FROM r GROUP BY 1, 2
)
SELECT siteName, ruleName, records, octets,
       CASE WHEN sum(octets) OVER (PARTITION BY siteName) <> 0
            THEN octets / sum(octets) OVER (PARTITION BY siteName) END AS share
FROM g
"""

SITE_TO_SITE_TRAFFIC_SQL = _TAGGED_FIELDS + f"""
SELECT f[13] AS localSiteName, f[15] AS remoteSiteName, count(*) AS records,
       CAST(sum(coalesce({_num('f[8]')}, 0)) AS BIGINT) AS sent_octets,
       CAST(sum(coalesce({_num('f[9]')}, 0)) AS BIGINT) AS recvd_octets,
       count(DISTINCT f[17]) AS rules
FROM l WHERE f[1] = 'local' AND len(f) >= 17 GROUP BY 1, 2
"""

_TAGGED_OUTCOME = _TAGGED_FIELDS + f""", o AS (
  SELECT file_name, line_no, value,
    CASE
      WHEN f[1] = 'bwMonLog' THEN CASE WHEN len(f) >= 16 THEN 'bwmonlog' ELSE 'rejected' END
      WHEN f[1] = 'rule' THEN CASE WHEN len(f) >= 15 THEN 'bwmonlog_rule' ELSE 'rejected' END
      WHEN f[1] = 'local' THEN CASE WHEN len(f) >= 17 THEN 'bwmonlog_local' ELSE 'rejected' END
      WHEN f[1] = 'audit' THEN CASE WHEN len(f) >= 6 AND {_num('f[2]')} IS NOT NULL
                                      AND {_num('f[5]')} IS NOT NULL
                                    THEN 'audit_network' ELSE 'rejected' END
      ELSE 'dropped' END AS outcome,
    CASE
      WHEN f[1] = 'bwMonLog' AND len(f) < 16 THEN 'too_few_fields'
      WHEN f[1] = 'rule' AND len(f) < 15 THEN 'too_few_fields'
      WHEN f[1] = 'local' AND len(f) < 17 THEN 'too_few_fields'
      WHEN f[1] = 'audit' AND len(f) < 6 THEN 'too_few_fields'
      WHEN f[1] = 'audit' THEN 'bad_integer' END AS reason
  FROM l
)"""

QUARANTINE_TAGGED_LINES_SQL = _TAGGED_OUTCOME + """
SELECT file_name, line_no, value, reason FROM o WHERE outcome = 'rejected'
"""

TAGGED_LINE_OUTCOMES_SQL = _TAGGED_OUTCOME + """
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE outcome = 'bwmonlog') AS bwmonlog,
       count(*) FILTER (WHERE outcome = 'bwmonlog_rule') AS rule,
       count(*) FILTER (WHERE outcome = 'bwmonlog_local') AS local,
       count(*) FILTER (WHERE outcome = 'audit_network') AS audit,
       count(*) FILTER (WHERE outcome = 'dropped') AS dropped,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected
FROM o GROUP BY file_name
"""

_ATTEMPTS = """
WITH a AS (
  SELECT DISTINCT attempt_id, site_name, attempted_at, n_records, http_status, error, endpoint,
    CASE WHEN http_status = 201 THEN 'delivered' WHEN http_status IS NOT NULL THEN 'rejected'
         ELSE 'unreachable' END AS outcome
  FROM delivery_log
)"""

CLASSIFY_DELIVERIES_SQL = _ATTEMPTS + """
SELECT attempt_id, site_name, attempted_at, http_status, outcome, outcome <> 'delivered' AS alert FROM a
"""

DELIVERY_ALERTS_SQL = _ATTEMPTS + """
SELECT attempt_id, site_name, attempted_at, endpoint,
       CASE WHEN outcome = 'rejected' THEN 'NAS Fail for bwMonLog'
            ELSE 'API-Link-is-failing-for-bwMonLog' END AS alert,
       CASE WHEN outcome = 'rejected' THEN CAST(http_status AS VARCHAR) ELSE error END AS detail
FROM a WHERE outcome <> 'delivered'
"""

DELIVERY_OUTCOME_SUMMARY_SQL = _ATTEMPTS + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY attempted_at DESC, attempt_id DESC) AS rn FROM a
)
SELECT site_name, count(*) AS attempts,
       count(*) FILTER (WHERE outcome = 'delivered') AS delivered,
       count(*) FILTER (WHERE outcome = 'rejected') AS rejected,
       count(*) FILTER (WHERE outcome = 'unreachable') AS unreachable,
       CAST(coalesce(sum(n_records) FILTER (WHERE outcome = 'delivered'), 0) AS BIGINT) AS records_delivered,
       max(attempted_at) FILTER (WHERE rn = 1) AS last_attempt_at,
       max(outcome) FILTER (WHERE rn = 1) AS last_outcome
FROM ranked GROUP BY site_name
"""

QUERY_TABLE_SQL = "SELECT * FROM site_circuits"

QUARANTINE_RAW_LINES_SQL = r"""
WITH l AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM raw_log_lines
), h AS (SELECT *, string_split(f[1], ' ') AS tok FROM l)
SELECT file_name, line_no, value,
       CASE WHEN len(tok) < 5 THEN 'short_header' ELSE 'too_few_fields' END AS reason
FROM h WHERE len(tok) < 5 OR (tok[5] = 'bwMonLog' AND len(f) < 14)
"""

# Rows written to the bandwidth, rule and local tables: site is field 12 in all three.
_DATA_ROWS = _TAGGED_FIELDS + f""", d AS (
  SELECT file_name, line_no, f[3] AS applianceName, f[13] AS site, {_num('f[5]')} AS t_s,
         CASE f[1] WHEN 'bwMonLog' THEN 'bwmonlog' WHEN 'rule' THEN 'bwmonlog_rule' ELSE 'bwmonlog_local' END
           AS target
  FROM l
  WHERE (f[1] = 'bwMonLog' AND len(f) >= 16) OR (f[1] = 'rule' AND len(f) >= 15)
     OR (f[1] = 'local' AND len(f) >= 17)
)"""

APPLIANCE_ACTIVITY_SQL = _DATA_ROWS + f"""
SELECT applianceName, count(*) AS records,
       count(*) FILTER (WHERE target = 'bwmonlog') AS bwmonlog,
       count(*) FILTER (WHERE target = 'bwmonlog_rule') AS rule,
       count(*) FILTER (WHERE target = 'bwmonlog_local') AS local,
       count(DISTINCT site) AS sites, min({_ts('t_s')}) AS first_time, max({_ts('t_s')}) AS last_time
FROM d GROUP BY applianceName
"""

SILENT_SITES_SQL = _DATA_ROWS + """
SELECT site_id, site_name, count(*) AS circuits, count(*) FILTER (WHERE retired_on IS NULL) AS active_circuits
FROM site_circuits c WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.site = c.site_name)
GROUP BY site_id, site_name
"""

UNKNOWN_SITES_SQL = _BANDWIDTH + f"""
SELECT siteName, count(*) AS records, count(DISTINCT applianceName) AS appliances,
       min({_ts('t_s')}) AS first_time
FROM b WHERE NOT EXISTS (SELECT 1 FROM site_circuits c WHERE c.site_name = b.siteName)
GROUP BY siteName
"""

TOP_SITES_BY_TRAFFIC_SQL = _BANDWIDTH + """, s AS (
  SELECT tenantName, siteName, sum(coalesce(sent, 0) + coalesce(recvd, 0)) AS octets FROM b GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tenantName ORDER BY octets DESC, siteName ASC) AS rank FROM s
)
SELECT tenantName, CAST(rank AS INTEGER) AS rank, siteName, CAST(octets AS BIGINT) AS octets FROM r WHERE rank <= 5
"""

TENANT_SITE_ROLLUP_SQL = _BANDWIDTH + """
SELECT CASE GROUPING(tenantName, siteName) WHEN 0 THEN 'site' WHEN 1 THEN 'tenant' ELSE 'all' END AS level,
       tenantName, siteName, count(*) AS records,
       CAST(sum(coalesce(sent, 0) + coalesce(recvd, 0)) AS BIGINT) AS octets
FROM b GROUP BY ROLLUP (tenantName, siteName)
"""

CIRCUIT_UTILIZATION_SQL = _BANDWIDTH + f""", j AS (
  SELECT c.circuit_id, c.site_name, c.acc_ckt_name, CAST({_ts('t_s')} AS DATE) AS day,
         coalesce(sent, 0) + coalesce(recvd, 0) AS o,
         CAST(c.bandwidth_mbps AS DOUBLE) * 1000000 / 8 * 86400 AS cap
  FROM b JOIN site_circuits c ON b.siteName = c.site_name AND trim(b.accCktName) = c.acc_ckt_name
  WHERE {_ts('t_s')} IS NOT NULL
)
SELECT circuit_id, site_name, acc_ckt_name, day, count(*) AS records, CAST(sum(o) AS BIGINT) AS octets,
       any_value(cap) AS capacity_octets,
       CASE WHEN any_value(cap) <> 0 THEN CAST(sum(o) AS BIGINT) / any_value(cap) END AS utilization
FROM j GROUP BY circuit_id, site_name, acc_ckt_name, day
"""

REPORTING_GAPS_SQL = _BANDWIDTH + f""", tms AS (
  SELECT DISTINCT applianceName, t_s FROM b WHERE {_ts('t_s')} IS NOT NULL
), n AS (
  SELECT applianceName, t_s, lead(t_s) OVER (PARTITION BY applianceName ORDER BY t_s) AS nx FROM tms
)
SELECT applianceName, {_ts('t_s')} AS gap_start, {_ts('nx')} AS gap_end, nx - t_s AS gap_seconds
FROM n WHERE nx - t_s > 900
"""

SESSIONIZE_SITE_ACTIVITY_SQL = _BANDWIDTH + f""", x AS (
  SELECT siteName, t_s, coalesce(sent, 0) + coalesce(recvd, 0) AS o FROM b WHERE {_ts('t_s')} IS NOT NULL
), p AS (
  SELECT *, CASE WHEN t_s - lag(t_s) OVER (PARTITION BY siteName ORDER BY t_s) <= 1800 THEN 0 ELSE 1 END AS nw
  FROM x
), s AS (
  SELECT *, sum(nw) OVER (PARTITION BY siteName ORDER BY t_s, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM p
)
SELECT siteName, {_ts('min(t_s)')} AS session_start, {_ts('max(t_s)')} AS session_end, count(*) AS records,
       CAST(sum(o) AS BIGINT) AS octets
FROM s GROUP BY siteName, sid
"""

LATE_RECORD_REPORT_SQL = _DATA_ROWS + f""", m AS (
  SELECT *, max(t_s) OVER (PARTITION BY file_name ORDER BY line_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS pm
  FROM d WHERE {_ts('t_s')} IS NOT NULL
)
SELECT file_name, line_no, target, {_ts('t_s')} AS generate_time, pm - t_s AS lag_seconds
FROM m WHERE pm - t_s > 3600
"""

_AUDIT_AND_FILES = _DATA_ROWS + f""", a AS (
  SELECT file_name, line_no, {_num('f[2]')} AS Run_ID, f[3] AS Log_Type, f[4] AS Data_Load_TS,
         {_num('f[5]')} AS claimed, f[6] AS Archive_File_Name
  FROM l WHERE f[1] = 'audit' AND len(f) >= 6 AND {_num('f[2]')} IS NOT NULL AND {_num('f[5]')} IS NOT NULL
), files AS (
  SELECT DISTINCT file_name FROM tagged_log_lines
), loads AS (
  SELECT fl.file_name, regexp_extract(fl.file_name, '[^/]*$') || '.gz' AS archive, count(d.file_name) AS loaded
  FROM files fl LEFT JOIN d ON d.file_name = fl.file_name GROUP BY fl.file_name
)"""

RECONCILE_AUDIT_COUNTS_SQL = _AUDIT_AND_FILES + """
SELECT a.file_name, a.line_no, a.Run_ID, a.Archive_File_Name, loads.file_name AS archived_file, a.claimed,
       loads.loaded,
       CASE WHEN loads.file_name IS NULL THEN 'unknown_file' WHEN loads.loaded = a.claimed THEN 'match'
            ELSE 'mismatch' END AS status
FROM a LEFT JOIN loads ON a.Archive_File_Name = loads.archive
"""

FILES_WITHOUT_AUDIT_SQL = _AUDIT_AND_FILES + """
SELECT file_name, loaded FROM loads
WHERE loaded > 0 AND NOT EXISTS (SELECT 1 FROM a WHERE a.Archive_File_Name = loads.archive)
"""

AUDIT_RUN_HISTORY_SQL = _AUDIT_AND_FILES + """
SELECT Log_Type,
       CASE WHEN regexp_full_match(substr(Data_Load_TS, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(Data_Load_TS, 1, 10) AS DATE) END AS day,
       count(*) AS audit_rows, count(DISTINCT Run_ID) AS runs, CAST(sum(claimed) AS BIGINT) AS records_claimed,
       count(DISTINCT Archive_File_Name) AS files
FROM a GROUP BY 1, 2
"""

HEAVY_HITTER_SITES_SQL = _BANDWIDTH + """, c AS (SELECT siteName, count(*) AS n FROM b GROUP BY 1)
SELECT siteName, CAST(n AS DOUBLE) AS est_records, n / (SELECT sum(n) FROM c) AS share
FROM c WHERE n >= (SELECT sum(n) FROM c) * 0.01
"""

SITES_TO_RESEND_SQL = _ATTEMPTS + """, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY attempted_at DESC, attempt_id DESC) AS rn FROM a
), ok AS (
  SELECT site_name, attempted_at AS ok_at, attempt_id AS ok_id FROM (
    SELECT *, row_number() OVER (PARTITION BY site_name ORDER BY attempted_at DESC, attempt_id DESC) AS rn
    FROM a WHERE outcome = 'delivered') WHERE rn = 1
), after AS (
  SELECT a.* FROM a LEFT JOIN ok USING (site_name)
  WHERE ok.ok_at IS NULL OR a.attempted_at > ok.ok_at OR (a.attempted_at = ok.ok_at AND a.attempt_id > ok.ok_id)
)
SELECT r.site_name, r.attempted_at AS last_attempt_at, r.outcome AS last_outcome, r.n_records AS pending_records,
       min(f.attempted_at) AS failing_since, count(*) AS failed_attempts
FROM ranked r JOIN after f ON f.site_name = r.site_name
WHERE r.rn = 1 AND r.outcome <> 'delivered'
GROUP BY r.site_name, r.attempted_at, r.outcome, r.n_records
"""

_RAW_FIELDS = r"""
WITH l AS (
  SELECT file_name, line_no, value, string_split(regexp_replace(value, '\r$', ''), ',') AS f FROM raw_log_lines
)"""

LOAD_RAW_LOGS_SQL = _RAW_FIELDS + """, h AS (SELECT *, string_split(f[1], ' ') AS tok FROM l)
SELECT file_name, line_no, """ + ", ".join(f"f[{i}] AS C{i}" for i in range(1, 15)) + """,
       CAST(NULL AS VARCHAR) AS C15
FROM h WHERE len(tok) >= 5 AND tok[5] = 'bwMonLog' AND len(f) >= 14 AND NOT starts_with(f[14], ' ruleName=')
"""

# Leading white space as Python strips it (RE2 has no Unicode white-space class).
_LSTRIP = r"regexp_replace({x}, '^[\t\n\x0b\f\r \x1c-\x1f\x{{85}}\x{{a0}}\x{{1680}}\x{{2000}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{202f}}\x{{205f}}\x{{3000}}]+', '')"

RAW_KEY_VALUES_SQL = _RAW_FIELDS + """, u AS (
  SELECT file_name, line_no, unnest(f) AS x, generate_subscripts(f, 1) AS i FROM l
)
SELECT file_name, line_no, CAST(i - 1 AS INTEGER) AS position, """ + _LSTRIP.format(x="split_part(x, '=', 1)") + """ AS key,
       split_part(x, '=', 2) AS value
FROM u WHERE i >= 2 AND contains(x, '=')
"""


def _routed_sql() -> str:
    from loglift.layouts import TAGGED_LAYOUTS, wide_tagged_columns

    cols = []
    for name in wide_tagged_columns():
        cases = []
        for lay in TAGGED_LAYOUTS:
            if name in lay.columns:
                pos = lay.columns.index(name) + 2
                v = _num(f"f[{pos}]") if name in lay.integer_columns else f"f[{pos}]"
                cases.append(f"WHEN outcome = '{lay.table}' THEN {v}")
        cols.append(f"CASE {' '.join(cases)} END AS {name}")
    return (_TAGGED_OUTCOME + ", w AS (SELECT o.*, l.f FROM o JOIN l USING (file_name, line_no))\n"
            + "SELECT outcome AS target, file_name, line_no, " + ", ".join(cols)
            + "\nFROM w WHERE outcome NOT IN ('dropped', 'rejected')\n")


LOAD_TAGGED_LOGS_SQL = _routed_sql()

BROKER_REDELIVERY_RATE_SQL = """
WITH m AS (
  SELECT make_timestamp((epoch_us(publish_time) // 3600000000) * 3600000000) AS hour, message_id
  FROM event_messages
), g AS (
  SELECT hour, count(*) AS deliveries, count(DISTINCT message_id) AS messages FROM m GROUP BY hour
)
SELECT hour, deliveries, messages, deliveries - messages AS redeliveries,
       (deliveries - messages) / deliveries AS redelivery_rate
FROM g
"""

DAILY_PARTITIONED_BANDWIDTH_LOAD_SQL = _TAGGED_FIELDS + f"""
SELECT file_name, line_no, """ + ", ".join(
    f"f[{i + 2}] AS {c}" for i, c in enumerate(
        ["C1", "applianceName", "tenantName", "generateTime", "tenantId", "vsnId", "sentOctets", "recvdOctets",
         "sessCnt", "mstatsType", "duration", "siteName", "accCktName", "siteId", "accCktId"])) + f""",
       CAST({_ts(_num('f[5]'))} AS DATE) AS part_date
FROM l WHERE f[1] = 'bwMonLog' AND len(f) >= 16
"""

CLONE_EMPTY_PARTITIONED_SQL = """
SELECT *, CAST(publish_time AT TIME ZONE 'UTC' AS DATE) AS part_date FROM event_messages WHERE false
"""

JDBC_ROUND_TRIP_SQL = "SELECT * FROM site_circuits"


def _last(key: str) -> str:
    return f"list_filter(kv, lambda e: e.k = '{key}')[-1].v"


RAW_BANDWIDTH_RECORDS_SQL = _RAW_FIELDS + """, h AS (
  SELECT *, string_split(f[1], ' ') AS tok FROM l
), k AS (
  SELECT file_name, line_no,
         list_transform(list_filter(f[2:], lambda x: contains(x, '=')),
                        lambda x: {'k': """ + _LSTRIP.format(x="split_part(x, '=', 1)") + """,
                                   'v': split_part(x, '=', 2)}) AS kv
  FROM h WHERE len(tok) >= 5 AND tok[5] = 'bwMonLog'
)
SELECT file_name, line_no, """ + f"""{_last('applianceName')} AS appliance_name,
       coalesce({_last('siteName')}, {_last('localSiteName')}) AS site_name,
       coalesce({_last('accCktName')}, {_last('localAccCktName')}) AS acc_ckt_name,
       {_last('ruleName')} AS rule_name,
       {_ts(_num(_last('generateTime')))} AS generate_time,
       {_num(_last('sentOctets'))} AS sent_octets,
       {_num(_last('recvdOctets'))} AS recvd_octets
FROM k WHERE {_last('siteName')} IS NOT NULL OR {_last('localSiteName')} IS NOT NULL
"""
