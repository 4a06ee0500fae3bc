"""Each query stated in plain SQL (DuckDB dialect), used by the tests as an independent oracle.

Every statement reads the five input tables by name and resolves the default report
date the way the jobs do: the latest camp day on record, but for camps dated after their arrival. The window of a month-to-date
query runs from the first of that month at 00:00 to that day at 00:00.
"""

# Report date and window.
_P = r"""p AS (
  SELECT CAST(date_trunc('month', max(camp_ts)) AS TIMESTAMP) AS w0,
         CAST(CAST(max(camp_ts) AS DATE) AS TIMESTAMP) AS w1,
         CAST(CAST(max(camp_ts) AS DATE) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND AS w1_day
  FROM user_tests WHERE camp_ts <= created_ts)"""

_VT = r"""vt AS (
  SELECT t.* FROM user_tests t, p
  WHERE t.status_code = 200 AND t.is_deleted = 0 AND t.camp_ts BETWEEN p.w0 AND p.w1
    AND t.tenant_id IN (SELECT account_id FROM accounts))"""

_VRX = r"""vrx AS (
  SELECT r.* FROM rx_entries r, p
  WHERE r.is_deleted = 0 AND r.camp_ts BETWEEN p.w0 AND p.w1
    AND r.tenant_id IN (SELECT account_id FROM accounts))"""

_CFG = r"""cfg AS (
  SELECT tenant_id, tenant_name,
         trim(trim(regexp_replace(roster_path, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), ''''), '"') AS roster_path,
         nullif(regexp_replace(rx_key, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), '') AS rx_key
  FROM tenant_config)"""


def _int(text: str) -> str:
    t = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, '^[+-]?[0-9]+$') THEN try_cast({t} AS INTEGER) END"


def _left(v: str) -> str:
    return f"CASE WHEN strpos({v}, '|') > 0 THEN {_int(f'split_part({v}, {chr(39)}|{chr(39)}, 1)')} END"


def _right(v: str) -> str:
    return f"CASE WHEN strpos({v}, '|') > 0 THEN {_int(f'substr({v}, strpos({v}, {chr(39)}|{chr(39)}) + 1)')} END"


_IS_OBJ = "(CASE WHEN json_valid(prescriptions) THEN json_type(prescriptions) = 'OBJECT' ELSE false END)"

_RXP = rf"""rxp0 AS (
  SELECT v.*, c.rx_key,
         CASE WHEN {_IS_OBJ} THEN json_extract_string(prescriptions, '$."' || c.rx_key || '"') END AS rx_value
  FROM vrx v JOIN cfg c USING (tenant_id) WHERE c.rx_key IS NOT NULL),
rxp AS (SELECT *, {_left('rx_value')} AS rx_count, {_right('rx_value')} AS strip_count FROM rxp0)"""

_TS = r"""ts AS (
  SELECT tenant_id, emp_id, doctor_id, doctor_name, org_id,
         count(DISTINCT test_id) AS tests, count(DISTINCT CAST(camp_ts AS DATE)) AS camps
  FROM vt GROUP BY ALL)"""

_DM = r"""orgrx AS (
  SELECT tenant_id, org_id, sum(rx_count) AS r, sum(strip_count) AS s
  FROM rxp WHERE org_id IS NOT NULL GROUP BY ALL),
g AS (SELECT ts.*, cfg.rx_key FROM ts JOIN cfg USING (tenant_id)),
dm AS (
  SELECT tenant_id, emp_id, doctor_name, doctor_id, camps AS doc_total_camps, tests AS total_tests,
         CAST(coalesce(sum(r), 0) AS BIGINT) AS total_rx, CAST(coalesce(sum(s), 0) AS BIGINT) AS total_strips
  FROM g LEFT JOIN orgrx USING (tenant_id, org_id) WHERE g.rx_key IS NOT NULL
  GROUP BY tenant_id, emp_id, doctor_name, doctor_id, camps, tests
  UNION ALL
  SELECT tenant_id, emp_id, doctor_name, doctor_id, camps, tests, CAST(0 AS BIGINT), CAST(0 AS BIGINT)
  FROM g WHERE rx_key IS NULL)"""

_ROSTER = r"""docs AS (
  SELECT c.tenant_id, b.body FROM cfg c JOIN bucket_objects b ON b.path = c.roster_path
  WHERE b.body IS NOT NULL AND json_valid(b.body) AND json_type(b.body) = 'OBJECT'),
ent0 AS (SELECT d.tenant_id, e.key AS emp_id, e.value, e.id, e.type FROM docs d, json_each(d.body) e),
gooddocs AS (SELECT tenant_id FROM docs EXCEPT SELECT tenant_id FROM ent0 WHERE type <> 'OBJECT'),
ent AS (SELECT * FROM ent0 WHERE tenant_id IN (SELECT tenant_id FROM gooddocs)),
lastent AS (SELECT * FROM ent QUALIFY row_number() OVER (PARTITION BY tenant_id, emp_id ORDER BY id DESC) = 1),
allrows AS (
  SELECT tenant_id, emp_id,
         json_extract_string(value, '$.mr_name') AS name,
         json_extract_string(value, '$.mr_designation') AS designation,
         json_extract_string(value, '$.abm_name') AS abm_name,
         json_extract_string(value, '$.rbm_name') AS rbm_name,
         json_extract_string(value, '$.sm_name') AS sm_name,
         json_extract_string(value, '$.state') AS state,
         json_extract_string(value, '$.city') AS city,
         json_extract_string(value, '$.mr_region') AS hq,
         CASE WHEN json_type(value, '$.region_list') = 'ARRAY'
              THEN array_to_string(from_json(json_extract(value, '$.region_list'), '["VARCHAR"]'), ', ')
              ELSE json_extract_string(value, '$.region_list') END AS region_list
  FROM lastent),
roster AS (SELECT * FROM allrows WHERE name IS DISTINCT FROM 'Training')"""

_CAMPS = r"""camps AS (
  SELECT tenant_id, emp_id, sum(doc_total_camps) AS total_camps
  FROM dm WHERE emp_id IS NOT NULL GROUP BY ALL)"""

_SUMMARY = r"""summ AS (
  SELECT r.tenant_id, r.emp_id, r.name,
         CASE WHEN lower(r.designation) IN ('abm', 'rbm', 'sm') THEN lower(r.designation) ELSE 'mr' END AS designation,
         r.abm_name, r.rbm_name, r.sm_name, r.state, r.city, r.hq, c.total_camps AS own_camps
  FROM roster r LEFT JOIN camps c USING (tenant_id, emp_id)),
summary AS (
  SELECT tenant_id, emp_id, name, designation,
         CAST(CASE designation WHEN 'sm' THEN 4 WHEN 'rbm' THEN 3 WHEN 'abm' THEN 2 ELSE 1 END AS INTEGER) AS rank,
         abm_name, rbm_name, sm_name, state, city, hq,
         CAST(CASE WHEN designation = 'mr' THEN coalesce(own_camps, 0) ELSE 0 END AS BIGINT) AS total_camps,
         CAST(CASE WHEN designation = 'mr' THEN 4 ELSE 0 END AS BIGINT) AS expected_camps
  FROM summ)"""


def _pct(t: str = "total_camps", e: str = "expected_camps") -> str:
    return f"CAST(CASE WHEN {e} <> 0 THEN round_even(CAST({t} AS DOUBLE) / CAST({e} AS DOUBLE) * 100, 0) ELSE 0 END AS INTEGER)"


_RELABEL = rf"""a1 AS (
  SELECT tenant_id, abm_name,
         arg_min(rbm_name, (-rank, emp_id)) AS anchor_rbm
  FROM summary WHERE abm_name IS NOT NULL AND name = abm_name GROUP BY ALL),
s1 AS (
  SELECT s.tenant_id, s.emp_id, s.designation, s.sm_name, s.total_camps, s.expected_camps, s.rbm_name,
         CASE WHEN mv THEN 'Vacant (' || s.rbm_name || ')' ELSE s.abm_name END AS abm_name,
         CASE WHEN mv AND s.designation = 'abm' THEN 'Vacant (' || s.rbm_name || ')' ELSE s.name END AS name
  FROM (SELECT s.*, (a.abm_name IS NOT NULL AND s.rbm_name IS NOT NULL
                     AND (a.anchor_rbm IS NULL OR s.rbm_name <> a.anchor_rbm)) AS mv
        FROM summary s LEFT JOIN a1 a ON a.tenant_id = s.tenant_id AND a.abm_name = s.abm_name) s),
a2 AS (
  SELECT tenant_id, rbm_name, arg_min(sm_name, emp_id) AS anchor_sm, true AS has
  FROM s1 WHERE rbm_name IS NOT NULL AND designation = 'rbm' AND name = rbm_name GROUP BY ALL),
relabelled AS (
  SELECT s.tenant_id, s.emp_id, s.name, s.designation, s.abm_name,
         CASE WHEN a.has AND s.sm_name IS NOT NULL AND (a.anchor_sm IS NULL OR s.sm_name <> a.anchor_sm)
              THEN 'Vacant (' || s.sm_name || ')' ELSE s.rbm_name END AS rbm_name,
         s.sm_name, s.total_camps, s.expected_camps
  FROM s1 s LEFT JOIN a2 a ON a.tenant_id = s.tenant_id AND a.rbm_name = s.rbm_name)"""

_NAME_ROLLUP = rf"""nr0 AS (
  SELECT tenant_id, 'abm' AS level, abm_name AS manager_name, total_camps, expected_camps FROM relabelled WHERE designation = 'mr'
  UNION ALL SELECT tenant_id, 'rbm', rbm_name, total_camps, expected_camps FROM relabelled WHERE designation = 'mr'
  UNION ALL SELECT tenant_id, 'sm', sm_name, total_camps, expected_camps FROM relabelled WHERE designation = 'mr'),
nr AS (
  SELECT tenant_id, level, manager_name, CAST(sum(total_camps) AS BIGINT) AS total_camps,
         CAST(sum(expected_camps) AS BIGINT) AS expected_camps
  FROM nr0 WHERE manager_name IS NOT NULL GROUP BY ALL)"""

_SWT = r"""swt AS (
  SELECT r.tenant_id, r.emp_id, r.name, r.designation, r.abm_name, r.rbm_name, r.sm_name,
         CAST(CASE WHEN r.designation = 'mr' THEN r.total_camps ELSE coalesce(n.total_camps, 0) END AS BIGINT) AS total_camps,
         CAST(CASE WHEN r.designation = 'mr' THEN r.expected_camps ELSE coalesce(n.expected_camps, 0) END AS BIGINT) AS expected_camps
  FROM relabelled r LEFT JOIN nr n
    ON n.tenant_id = r.tenant_id AND n.level = r.designation AND n.manager_name = r.name)"""

_DMANAGERS = r"""refs AS (
  SELECT tenant_id, 'abm' AS level, abm_name AS manager_name FROM roster WHERE abm_name IS NOT NULL
  UNION ALL SELECT tenant_id, 'rbm', rbm_name FROM roster WHERE rbm_name IS NOT NULL
  UNION ALL SELECT tenant_id, 'sm', sm_name FROM roster WHERE sm_name IS NOT NULL),
holders AS (
  SELECT tenant_id, lower(designation) AS level, name AS manager_name, emp_id FROM roster
  WHERE lower(designation) IN ('abm', 'rbm', 'sm') AND name IS NOT NULL),
missing AS (
  SELECT tenant_id, level, manager_name, count(*) AS referencing_rows FROM refs r
  WHERE NOT EXISTS (SELECT 1 FROM holders h WHERE h.tenant_id = r.tenant_id AND h.level = r.level
                    AND h.manager_name = r.manager_name)
  GROUP BY ALL)"""


def _with(*parts: str) -> str:
    return "WITH " + ",\n".join(parts) + "\n"


VALID_TESTS_SQL = _with(_P, _VT) + "SELECT * FROM vt"
VALID_RX_SQL = _with(_P, _VRX) + "SELECT * FROM vrx"
TENANT_CONFIG_LOAD_SQL = _with(_CFG) + "SELECT * FROM cfg"
SOURCE_CATALOG_SQL = "SELECT path, byte_size FROM bucket_objects WHERE path LIKE '%.json'"
RX_VALUE_PARSE_SQL = _with(_P, _VRX, _CFG, _RXP) + \
    "SELECT rx_id, tenant_id, org_id, camp_ts, rx_value, rx_count, strip_count FROM rxp"
TEST_SUMMARY_SQL = _with(_P, _VT, _TS) + "SELECT * FROM ts"
RX_SUMMARY_SQL = _with(_P, _VRX, _CFG, _RXP) + """SELECT tenant_id, org_id, camp_ts,
  CAST(sum(rx_count) AS BIGINT) AS total_rx, CAST(sum(strip_count) AS BIGINT) AS total_strips
FROM rxp GROUP BY ALL"""
DOCTOR_METRICS_SQL = _with(_P, _VT, _VRX, _CFG, _RXP, _TS, _DM) + "SELECT * FROM dm"
EMPLOYEE_TOTALS_SQL = _with(_P, _VT, _VRX, _CFG, _RXP, _TS, _DM) + """SELECT tenant_id, emp_id,
  CAST(sum(doc_total_camps) AS BIGINT) AS total_camps, CAST(sum(total_tests) AS BIGINT) AS total_tests,
  CAST(sum(total_rx) AS BIGINT) AS total_rx, CAST(sum(total_strips) AS BIGINT) AS total_strips
FROM dm WHERE emp_id IS NOT NULL GROUP BY ALL"""

DOCTOR_METRICS_BY_ORG_SQL = _with(
    _P,
    _VT.replace("p.w1\n", "p.w1_day\n"),
    _VRX.replace("p.w1\n", "p.w1_day\n"),
    _CFG, _RXP, _TS) + """, orgrx AS (
  SELECT tenant_id, org_id, sum(rx_count) AS r, sum(strip_count) AS s FROM rxp WHERE org_id IS NOT NULL GROUP BY ALL)
SELECT ts.tenant_id, ts.emp_id, ts.doctor_id, ts.doctor_name, ts.org_id, ts.tests, ts.camps,
  CAST(CASE WHEN c.rx_key IS NOT NULL THEN coalesce(o.r, 0) ELSE 0 END AS BIGINT) AS total_rx,
  CAST(CASE WHEN c.rx_key IS NOT NULL THEN coalesce(o.s, 0) ELSE 0 END AS BIGINT) AS total_strips
FROM ts JOIN cfg c USING (tenant_id) LEFT JOIN orgrx o ON o.tenant_id = ts.tenant_id AND o.org_id = ts.org_id"""

ROSTER_LOAD_SQL = _with(_CFG, _ROSTER) + "SELECT * FROM roster"

DOCTOR_COVERAGE_SQL = _with(_P, _VT) + """SELECT tenant_id, doctor_id, count(DISTINCT emp_id) AS reps,
  count(DISTINCT CAST(camp_ts AS DATE)) AS camp_days, count(DISTINCT test_id) AS tests,
  count(DISTINCT org_id) AS organisations, count(DISTINCT doctor_name) AS name_variants
FROM vt WHERE doctor_id IS NOT NULL GROUP BY ALL"""

DAILY_CAMP_SERIES_SQL = _with(_P, _VT) + """SELECT tenant_id, CAST(camp_ts AS DATE) AS camp_date,
  count(DISTINCT test_id) AS tests, count(DISTINCT (emp_id, doctor_id, doctor_name, org_id)) AS camps,
  count(DISTINCT emp_id) AS active_reps
FROM vt GROUP BY ALL"""

BRAND_RX_TOTALS_SQL = _with(_P, _VRX, _CFG) + f""", objs AS (
  SELECT tenant_id, prescriptions FROM vrx
  WHERE tenant_id IN (SELECT tenant_id FROM cfg) AND {_IS_OBJ}),
m AS (SELECT o.tenant_id, e.key AS brand_key, e.value AS value, e.type AS type
      FROM objs o, json_each(o.prescriptions) e),
mv AS (SELECT tenant_id, brand_key, CASE WHEN type = 'VARCHAR' THEN value ->> '$' ELSE CAST(value AS VARCHAR) END AS v
       FROM m WHERE type <> 'NULL')
SELECT tenant_id, brand_key, count(*) AS rows, CAST(sum({_left('v')}) AS BIGINT) AS total_rx,
  CAST(sum({_right('v')}) AS BIGINT) AS total_strips
FROM mv GROUP BY ALL"""

MONTH_FACT_EXTRACT_SQL = _with(_P) + """, qt AS (
  SELECT t.tenant_id, CAST(t.camp_ts AS DATE) AS camp_date FROM user_tests t, p
  WHERE t.camp_ts BETWEEN p.w0 AND p.w1 AND t.tenant_id IN (SELECT account_id FROM accounts)),
qr AS (
  SELECT r.tenant_id, CAST(r.camp_ts AS DATE) AS camp_date FROM rx_entries r, p
  WHERE r.camp_ts BETWEEN p.w0 AND p.w1 AND r.tenant_id IN (SELECT account_id FROM accounts)),
u AS (SELECT tenant_id, camp_date, 1 AS t, 0 AS r FROM qt UNION ALL SELECT tenant_id, camp_date, 0, 1 FROM qr)
SELECT tenant_id, camp_date, CAST(sum(t) AS BIGINT) AS test_rows, CAST(sum(r) AS BIGINT) AS rx_rows
FROM u GROUP BY ALL"""

DUPLICATE_TEST_RECORDS_SQL = """SELECT test_id, count(*) AS rows,
  count(DISTINCT (test_id, tenant_id, emp_id, doctor_id, doctor_name, org_id, camp_ts, status_code, is_deleted, created_ts)) AS distinct_rows,
  list_sort(list_distinct(list(status_code))) AS status_codes, count(DISTINCT tenant_id) AS tenants
FROM user_tests GROUP BY test_id HAVING count(*) >= 2"""

DOCTOR_NAME_VARIANTS_SQL = r"""WITH n AS (
  SELECT DISTINCT tenant_id, doctor_id, doctor_name FROM user_tests
  WHERE tenant_id IS NOT NULL AND doctor_id IS NOT NULL AND doctor_name IS NOT NULL)
SELECT tenant_id, doctor_id, list_sort(list(doctor_name)) AS names, count(*) AS variants,
  count(DISTINCT regexp_replace(regexp_replace(lower(doctor_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS normalized_variants
FROM n GROUP BY ALL HAVING count(*) >= 2"""

ORPHAN_RX_SQL = _with(_P, _VT, _VRX, _CFG, _RXP) + """SELECT tenant_id, org_id, count(*) AS rows,
  CAST(sum(rx_count) AS BIGINT) AS total_rx, CAST(sum(strip_count) AS BIGINT) AS total_strips
FROM rxp r
WHERE (rx_count IS NOT NULL OR strip_count IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM vt WHERE vt.tenant_id = r.tenant_id AND vt.org_id = r.org_id)
GROUP BY ALL"""

RX_PARSE_FAILURES_SQL = _with(_P, _VRX, _CFG, _RXP) + f"""SELECT rx_id, tenant_id,
  CASE WHEN NOT {_IS_OBJ} THEN 'bad_json' ELSE 'bad_value' END AS reason, prescriptions
FROM rxp
WHERE NOT {_IS_OBJ} OR (rx_value IS NOT NULL AND (rx_count IS NULL OR strip_count IS NULL))"""

RX_KEY_VARIANTS_SQL = _with(_P, _VRX, _CFG) + rf""", k AS (
  SELECT v.*, c.rx_key FROM vrx v JOIN cfg c USING (tenant_id)
  WHERE c.rx_key IS NOT NULL AND {_IS_OBJ}
    AND NOT list_contains(json_keys(prescriptions), c.rx_key))
SELECT k.tenant_id, e.key AS member_name, count(*) AS rows
FROM k, json_each(k.prescriptions) e
WHERE lower(regexp_replace(e.key, '^\s+|\s+$', '', 'g')) = lower(k.rx_key)
GROUP BY ALL"""

SHARED_ORG_FANOUT_SQL = _with(_P, _VT, _VRX, _CFG, _RXP, _TS) + """, og AS (
  SELECT tenant_id, org_id, count(*) AS groups FROM ts
  WHERE org_id IS NOT NULL AND tenant_id IN (SELECT tenant_id FROM cfg WHERE rx_key IS NOT NULL) GROUP BY ALL),
orx AS (SELECT tenant_id, org_id, sum(rx_count) AS r, sum(strip_count) AS s FROM rxp WHERE org_id IS NOT NULL GROUP BY ALL),
j AS (SELECT og.tenant_id, og.org_id, og.groups, CAST(coalesce(o.r, 0) AS BIGINT) AS org_rx,
             CAST(coalesce(o.s, 0) AS BIGINT) AS org_strips
      FROM og LEFT JOIN orx o USING (tenant_id, org_id))
SELECT *, CAST(groups * org_rx AS BIGINT) AS credited_rx FROM j
WHERE groups >= 2 AND (org_rx > 0 OR org_strips > 0)"""

_COUNTED = """ct AS (
  SELECT * FROM user_tests WHERE status_code = 200 AND is_deleted = 0 AND camp_ts IS NOT NULL
    AND tenant_id IN (SELECT account_id FROM accounts))"""

LATE_ARRIVAL_AUDIT_SQL = _with(_COUNTED) + """SELECT tenant_id, CAST(date_trunc('month', camp_ts) AS DATE) AS month,
  count(*) AS rows,
  CAST(sum(CASE WHEN created_ts >= CAST(date_trunc('month', camp_ts) AS TIMESTAMP) + INTERVAL 1 MONTH THEN 1 ELSE 0 END) AS BIGINT) AS after_close_rows,
  max(epoch_us(created_ts) - epoch_us(camp_ts)) / 3.6e9 AS max_delay_hours
FROM ct GROUP BY ALL"""

REPORT_REFRESH_SCOPE_SQL = _with(_P) + """, nt AS (
  SELECT tenant_id, CAST(date_trunc('month', camp_ts) AS DATE) AS month, 1 AS t, 0 AS r FROM user_tests, p
  WHERE created_ts > p.w1 + INTERVAL 1 DAY AND tenant_id IS NOT NULL AND camp_ts IS NOT NULL
  UNION ALL
  SELECT tenant_id, CAST(date_trunc('month', camp_ts) AS DATE), 0, 1 FROM rx_entries, p
  WHERE created_ts > p.w1 + INTERVAL 1 DAY AND tenant_id IS NOT NULL AND camp_ts IS NOT NULL)
SELECT tenant_id, month, CAST(sum(t) AS BIGINT) AS new_test_rows, CAST(sum(r) AS BIGINT) AS new_rx_rows
FROM nt GROUP BY ALL"""

HEAVY_ORGS_SQL = _with(_P, _VT) + """, o AS (SELECT tenant_id, org_id, count(*) AS n FROM vt GROUP BY ALL),
t AS (SELECT tenant_id, sum(n) AS total FROM o GROUP BY ALL)
SELECT o.tenant_id, o.org_id, o.n / t.total AS share_estimate FROM o JOIN t USING (tenant_id)
WHERE o.org_id IS NOT NULL AND o.n / t.total >= 0.01"""

_HIER = (_P, _VT, _VRX, _CFG, _RXP, _TS, _DM, _ROSTER, _CAMPS, _SUMMARY)

EMPLOYEE_SUMMARY_SQL = _with(*_HIER) + "SELECT * FROM summary"
STRAY_MANAGER_RELABEL_SQL = _with(*_HIER, _RELABEL) + "SELECT * FROM relabelled"
NAME_ROLLUP_SQL = _with(*_HIER, _RELABEL, _NAME_ROLLUP) + f"SELECT *, {_pct()} AS execution_percent FROM nr"
SUMMARY_WITH_TOTALS_SQL = _with(*_HIER, _RELABEL, _NAME_ROLLUP, _SWT) + \
    f"SELECT *, {_pct()} AS execution_percent FROM swt"

VACANT_AREA_ROWS_SQL = _with(*_HIER, _RELABEL) + rf""", realg AS (
  SELECT DISTINCT tenant_id, sm_name, rbm_name, abm_name FROM relabelled
  WHERE designation = 'abm' AND (abm_name IS NULL OR NOT starts_with(abm_name, 'Vacant ('))),
orph AS (
  SELECT r.* FROM relabelled r WHERE r.designation = 'mr' AND NOT EXISTS (
    SELECT 1 FROM realg g WHERE g.tenant_id = r.tenant_id AND g.sm_name IS NOT DISTINCT FROM r.sm_name
      AND g.rbm_name IS NOT DISTINCT FROM r.rbm_name AND g.abm_name IS NOT DISTINCT FROM r.abm_name)),
v AS (SELECT tenant_id, sm_name, rbm_name, 'Vacant (' || coalesce(rbm_name, '') || ')' AS name,
             CAST(sum(total_camps) AS BIGINT) AS total_camps, CAST(sum(expected_camps) AS BIGINT) AS expected_camps
      FROM orph GROUP BY tenant_id, sm_name, rbm_name)
SELECT *, {_pct()} AS execution_percent FROM v"""

VACANT_REGION_ROWS_SQL = _with(*_HIER, _RELABEL, _NAME_ROLLUP, _SWT) + rf""", v AS (
  SELECT tenant_id, sm_name, rbm_name, rbm_name AS name,
         CAST(coalesce(sum(CASE WHEN designation = 'abm' THEN total_camps END), 0) AS BIGINT) AS total_camps,
         CAST(coalesce(sum(CASE WHEN designation = 'abm' THEN expected_camps END), 0) AS BIGINT) AS expected_camps
  FROM swt WHERE starts_with(rbm_name, 'Vacant (') GROUP BY tenant_id, sm_name, rbm_name)
SELECT *, {_pct()} AS execution_percent FROM v"""

PATH_ROLLUP_SQL = _with(*_HIER) + rf""", m AS (SELECT * FROM summary WHERE designation = 'mr'),
u AS (
  SELECT tenant_id, 'abm' AS level, sm_name, rbm_name, abm_name, sum(total_camps) AS t, sum(expected_camps) AS e
  FROM m GROUP BY tenant_id, sm_name, rbm_name, abm_name
  UNION ALL SELECT tenant_id, 'rbm', sm_name, rbm_name, NULL, sum(total_camps), sum(expected_camps)
  FROM m GROUP BY tenant_id, sm_name, rbm_name
  UNION ALL SELECT tenant_id, 'sm', sm_name, NULL, NULL, sum(total_camps), sum(expected_camps)
  FROM m GROUP BY tenant_id, sm_name
  UNION ALL SELECT tenant_id, 'tenant', NULL, NULL, NULL, sum(total_camps), sum(expected_camps)
  FROM m GROUP BY tenant_id)
SELECT tenant_id, level, sm_name, rbm_name, abm_name, CAST(t AS BIGINT) AS total_camps,
  CAST(e AS BIGINT) AS expected_camps, {_pct('t', 'e')} AS execution_percent FROM u"""

AREA_LEAF_ROLLUP_SQL = _with(*_HIER) + rf""", leaves AS (
  SELECT r.tenant_id, r.rbm_name, r.sm_name, coalesce(c.total_camps, 0) AS total_camps, 4 AS expected_camps
  FROM roster r LEFT JOIN camps c USING (tenant_id, emp_id) WHERE lower(r.designation) = 'abm'),
u AS (
  SELECT tenant_id, 'rbm' AS level, rbm_name AS manager_name, sum(total_camps) AS t, sum(expected_camps) AS e
  FROM leaves GROUP BY tenant_id, rbm_name
  UNION ALL SELECT tenant_id, 'sm', sm_name, sum(total_camps), sum(expected_camps) FROM leaves GROUP BY tenant_id, sm_name)
SELECT tenant_id, level, manager_name, CAST(t AS BIGINT) AS total_camps, CAST(e AS BIGINT) AS expected_camps,
  {_pct('t', 'e')} AS execution_percent FROM u"""

DISTINCT_MANAGERS_SQL = _with(_CFG, _ROSTER, _DMANAGERS) + "SELECT DISTINCT * FROM refs"
MISSING_MANAGERS_SQL = _with(_CFG, _ROSTER, _DMANAGERS) + "SELECT * FROM missing"
NAMESAKE_MANAGERS_SQL = _with(_CFG, _ROSTER, _DMANAGERS) + """SELECT tenant_id, level, manager_name,
  count(*) AS holders, list_sort(list(emp_id)) AS emp_ids FROM holders GROUP BY ALL HAVING count(*) >= 2"""
STRAY_ASSIGNMENTS_SQL = _with(_CFG, _ROSTER) + """SELECT tenant_id, abm_name,
  list_sort(list(DISTINCT rbm_name) FILTER (WHERE rbm_name IS NOT NULL)) AS rbm_names, count(*) AS rows
FROM roster WHERE abm_name IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT rbm_name) >= 2"""
PLACEHOLDER_MANAGERS_SQL = _with(_CFG, _ROSTER, _DMANAGERS) + """, best AS (
  SELECT * FROM missing QUALIFY row_number() OVER (
    PARTITION BY tenant_id ORDER BY CASE level WHEN 'sm' THEN 0 WHEN 'rbm' THEN 1 ELSE 2 END, manager_name) = 1)
SELECT tenant_id, '' AS emp_id, manager_name AS name, level AS designation, manager_name AS abm_name,
  manager_name AS rbm_name, manager_name AS sm_name, CAST(0 AS BIGINT) AS total_camps, CAST(0 AS BIGINT) AS expected_camps
FROM best"""

IDLE_EMPLOYEES_SQL = _with(_P, _VT, _CFG, _ROSTER) + """SELECT tenant_id, emp_id, name, designation, abm_name, rbm_name, sm_name
FROM roster r
WHERE (lower(designation) NOT IN ('abm', 'rbm', 'sm') OR designation IS NULL)
  AND NOT EXISTS (SELECT 1 FROM vt WHERE vt.tenant_id = r.tenant_id AND vt.emp_id = r.emp_id)"""

REGION_ATTAINMENT_SQL = _with(_P, _VT, _TS, _CFG, _ROSTER) + rf""", c AS (
  SELECT tenant_id, emp_id, sum(camps) AS camps FROM ts GROUP BY ALL),
m AS (
  SELECT r.tenant_id, r.rbm_name, coalesce(c.camps, 0) AS camps FROM roster r LEFT JOIN c USING (tenant_id, emp_id)
  WHERE (lower(r.designation) NOT IN ('abm', 'rbm', 'sm') OR r.designation IS NULL) AND r.rbm_name IS NOT NULL),
a AS (SELECT tenant_id, rbm_name, CAST(sum(camps) AS BIGINT) AS total_camps, CAST(4 * count(*) AS BIGINT) AS expected_camps
      FROM m GROUP BY ALL)
SELECT *, {_pct()} AS execution_percent FROM a"""


def _off_role(leaf: str) -> str:
    return _with(_P, _VT, _VRX, _CFG, _RXP, _TS, _DM, _ROSTER) + f""", act AS (
  SELECT tenant_id, emp_id, sum(total_tests) AS t, sum(doc_total_camps) AS c FROM dm GROUP BY ALL),
o AS (
  SELECT r.tenant_id, r.emp_id, r.name, r.designation, r.hq,
         CAST(coalesce(a.t, 0) AS BIGINT) AS overall_total_tests, CAST(coalesce(a.c, 0) AS BIGINT) AS overall_total_camps
  FROM roster r LEFT JOIN act a USING (tenant_id, emp_id)
  WHERE lower(r.designation) IS DISTINCT FROM '{leaf}')
SELECT * FROM o WHERE overall_total_tests > 0 OR overall_total_camps > 0"""


OFF_ROLE_ACTIVITY_SQL = _off_role("mr")
OFF_ROLE_ACTIVITY_AREA_LEAF_SQL = _off_role("abm")

UNKNOWN_EMPLOYEE_TESTS_SQL = _with(_P, _VT, _CFG, _ROSTER) + """, u AS (
  SELECT v.* FROM vt v WHERE v.tenant_id IN (SELECT tenant_id FROM cfg)
    AND NOT EXISTS (SELECT 1 FROM roster r WHERE r.tenant_id = v.tenant_id AND r.emp_id = v.emp_id)),
tr AS (SELECT tenant_id, emp_id FROM allrows WHERE name = 'Training')
SELECT u.tenant_id, u.emp_id,
  CASE WHEN u.emp_id IS NULL THEN 'null_emp'
       WHEN EXISTS (SELECT 1 FROM tr WHERE tr.tenant_id = u.tenant_id AND tr.emp_id = u.emp_id) THEN 'training'
       ELSE 'unknown' END AS reason,
  count(*) AS test_rows, count(DISTINCT test_id) AS tests
FROM u GROUP BY ALL"""

CONFIG_VALIDATION_SQL = _with(_CFG) + """, b AS (SELECT path, body FROM bucket_objects),
good AS (
  SELECT c.tenant_id FROM cfg c JOIN b ON b.path = c.roster_path
  WHERE b.body IS NOT NULL AND json_valid(b.body) AND json_type(b.body) = 'OBJECT'
    AND NOT EXISTS (SELECT 1 FROM json_each(b.body) e WHERE e.type <> 'OBJECT'))
SELECT DISTINCT * FROM (
  SELECT tenant_id, 'no_account' AS issue FROM cfg WHERE tenant_id NOT IN (SELECT account_id FROM accounts)
  UNION ALL SELECT tenant_id, 'no_roster' FROM cfg c WHERE NOT EXISTS (SELECT 1 FROM b WHERE b.path = c.roster_path)
  UNION ALL SELECT c.tenant_id, 'bad_roster' FROM cfg c JOIN b ON b.path = c.roster_path
            WHERE c.tenant_id NOT IN (SELECT tenant_id FROM good)
  UNION ALL SELECT tenant_id, 'no_rx_key' FROM cfg WHERE rx_key IS NULL
  UNION ALL SELECT account_id, 'not_configured' FROM accounts
            WHERE account_id IN (SELECT tenant_id FROM user_tests) AND account_id NOT IN (SELECT tenant_id FROM cfg))"""

ROW_STYLE_SQL = _with(_CFG, _ROSTER) + r""", d AS (SELECT tenant_id, emp_id, lower(regexp_replace(designation, '^\s+|\s+$', '', 'g')) AS d FROM roster)
SELECT tenant_id, emp_id,
  CASE d WHEN 'abm' THEN 'FFF7CE' WHEN 'rbm' THEN 'F8CBAD' WHEN 'sm' THEN 'E4DFEC' ELSE 'FFFFFF' END AS fill,
  coalesce(d IN ('abm', 'rbm', 'sm'), false) AS bold
FROM d"""

ROSTER_QUALITY_SQL = _with(_CFG, _ROSTER) + """, dup AS (
  SELECT tenant_id, count(*) AS n FROM (SELECT tenant_id, emp_id FROM ent GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
trn AS (SELECT tenant_id, count(*) AS n FROM allrows WHERE name = 'Training' GROUP BY ALL),
q AS (
  SELECT tenant_id,
    sum(CASE WHEN designation IS NULL THEN 1 ELSE 0 END) AS no_designation,
    sum(CASE WHEN designation IS NOT NULL AND lower(designation) NOT IN ('mr', 'abm', 'rbm', 'sm') THEN 1 ELSE 0 END) AS unknown_designation,
    sum(CASE WHEN name IS NULL OR name = '' THEN 1 ELSE 0 END) AS blank_name,
    sum(CASE WHEN abm_name IS NULL OR abm_name = '' OR rbm_name IS NULL OR rbm_name = ''
              OR sm_name IS NULL OR sm_name = '' THEN 1 ELSE 0 END) AS missing_manager
  FROM roster GROUP BY ALL),
t AS (SELECT DISTINCT tenant_id FROM ent UNION SELECT tenant_id FROM gooddocs),
w AS (
  SELECT t.tenant_id, coalesce(dup.n, 0) AS duplicate_keys, coalesce(trn.n, 0) AS training_rows,
         coalesce(q.no_designation, 0) AS no_designation, coalesce(q.unknown_designation, 0) AS unknown_designation,
         coalesce(q.blank_name, 0) AS blank_name, coalesce(q.missing_manager, 0) AS missing_manager
  FROM t LEFT JOIN dup USING (tenant_id) LEFT JOIN trn USING (tenant_id) LEFT JOIN q USING (tenant_id))
SELECT tenant_id, check_name, CAST(issue_count AS BIGINT) AS issue_count FROM w
UNPIVOT (issue_count FOR check_name IN (duplicate_keys, training_rows, no_designation, unknown_designation,
                                        blank_name, missing_manager))"""

MONTHLY_ATTAINMENT_HISTORY_SQL = _with(_P, _CFG, _ROSTER) + rf""", t AS (
  SELECT u.* FROM user_tests u, p
  WHERE u.status_code = 200 AND u.is_deleted = 0 AND u.camp_ts BETWEEN TIMESTAMP '2026-09-01 00:00:00' AND p.w1
    AND u.tenant_id IN (SELECT account_id FROM accounts)),
c AS (
  SELECT tenant_id, emp_id, CAST(date_trunc('month', camp_ts) AS DATE) AS month,
         count(DISTINCT (doctor_id, doctor_name, org_id, CAST(camp_ts AS DATE))) AS camps
  FROM t GROUP BY ALL),
months AS (
  SELECT CAST(m AS DATE) AS month FROM p, range(TIMESTAMP '2026-09-01', CAST(p.w0 AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 MONTH) r(m)),
g AS (
  SELECT r.tenant_id, r.emp_id, m.month FROM roster r, months m
  WHERE lower(r.designation) NOT IN ('abm', 'rbm', 'sm') OR r.designation IS NULL)
SELECT g.tenant_id, g.emp_id, g.month, CAST(coalesce(c.camps, 0) AS BIGINT) AS camps,
  CAST(4 AS BIGINT) AS expected_camps, {_pct('coalesce(c.camps, 0)', '4')} AS execution_percent
FROM g LEFT JOIN c USING (tenant_id, emp_id, month)"""


def _known_at() -> str:
    vt = _VT.replace("FROM user_tests t, p", "FROM user_tests t, p WHERE t.created_ts <= p.w1 + INTERVAL 1 DAY AND").replace(
        "WHERE t.status_code", "t.status_code")
    vrx = _VRX.replace("FROM rx_entries r, p", "FROM rx_entries r, p WHERE r.created_ts <= p.w1 + INTERVAL 1 DAY AND").replace(
        "WHERE r.is_deleted", "r.is_deleted")
    return _with(_P, vt, vrx, _CFG, _RXP, _TS, _DM) + """SELECT tenant_id, emp_id,
  CAST(sum(doc_total_camps) AS BIGINT) AS total_camps, CAST(sum(total_tests) AS BIGINT) AS total_tests,
  CAST(sum(total_rx) AS BIGINT) AS total_rx, CAST(sum(total_strips) AS BIGINT) AS total_strips
FROM dm WHERE emp_id IS NOT NULL GROUP BY ALL"""


CAMPS_AS_KNOWN_AT_SQL = _known_at()

_STAGES = _with(_P, _VT, _VRX, _CFG, _RXP, _TS, _DM, _ROSTER)

STAGE_COUNTS_SQL = _STAGES + """, act AS (
  SELECT tenant_id, emp_id, sum(total_tests) AS t, sum(doc_total_camps) AS c FROM dm GROUP BY ALL),
offr AS (
  SELECT r.tenant_id FROM roster r LEFT JOIN act a USING (tenant_id, emp_id)
  WHERE lower(r.designation) IS DISTINCT FROM 'mr' AND (coalesce(a.t, 0) > 0 OR coalesce(a.c, 0) > 0)),
s AS (
  SELECT tenant_id, 'roster' AS stage FROM roster
  UNION ALL SELECT tenant_id, 'valid_tests' FROM vt
  UNION ALL SELECT tenant_id, 'valid_rx' FROM vrx
  UNION ALL SELECT tenant_id, 'test_groups' FROM ts
  UNION ALL SELECT tenant_id, 'doctor_metrics' FROM dm
  UNION ALL SELECT tenant_id, 'base_report' FROM roster
  UNION ALL SELECT tenant_id, 'off_role' FROM offr),
stages AS (SELECT unnest(['roster', 'valid_tests', 'valid_rx', 'test_groups', 'doctor_metrics', 'base_report', 'off_role']) AS stage),
grid AS (SELECT g.tenant_id, st.stage FROM gooddocs g, stages st)
SELECT grid.tenant_id, grid.stage, CAST(count(s.tenant_id) AS BIGINT) AS rows
FROM grid LEFT JOIN s ON s.tenant_id = grid.tenant_id AND s.stage = grid.stage GROUP BY ALL"""

TENANT_REPORT_RUN_SQL = _STAGES + """, known AS (
  SELECT d.* FROM dm d WHERE EXISTS (SELECT 1 FROM roster r WHERE r.tenant_id = d.tenant_id AND r.emp_id = d.emp_id)),
tot AS (SELECT tenant_id, sum(doc_total_camps) AS c, sum(total_tests) AS t FROM known GROUP BY ALL),
emp AS (SELECT tenant_id, emp_id, sum(doc_total_camps) AS c FROM known GROUP BY ALL),
ppl AS (SELECT r.tenant_id, count(*) AS employees, sum(CASE WHEN e.c > 0 THEN 1 ELSE 0 END) AS active
        FROM roster r LEFT JOIN emp e USING (tenant_id, emp_id) GROUP BY ALL)
SELECT c.tenant_id, c.tenant_name, CAST(coalesce(ppl.employees, 0) AS BIGINT) AS employees,
  CAST(coalesce(ppl.active, 0) AS BIGINT) AS active_employees, CAST(coalesce(tot.c, 0) AS BIGINT) AS total_camps,
  CAST(coalesce(tot.t, 0) AS BIGINT) AS total_tests, c.rx_key IS NOT NULL AS has_rx
FROM cfg c JOIN gooddocs g USING (tenant_id) LEFT JOIN ppl USING (tenant_id) LEFT JOIN tot USING (tenant_id)"""

LIVE_EMPLOYEE_CAMPS_SQL = _with(_COUNTED) + """SELECT tenant_id, emp_id, CAST(date_trunc('month', camp_ts) AS DATE) AS month,
  count(DISTINCT test_id) AS tests,
  count(DISTINCT (doctor_id, doctor_name, org_id, CAST(camp_ts AS DATE))) AS camps
FROM ct GROUP BY ALL"""

LIVE_ORG_RX_TOTALS_SQL = _with(_CFG) + f""", r AS (
  SELECT x.*, c.rx_key,
         CASE WHEN {_IS_OBJ.replace('prescriptions', 'x.prescriptions')}
              THEN json_extract_string(x.prescriptions, '$."' || c.rx_key || '"') END AS v
  FROM rx_entries x JOIN cfg c USING (tenant_id)
  WHERE c.rx_key IS NOT NULL AND x.is_deleted = 0 AND x.camp_ts IS NOT NULL
    AND x.tenant_id IN (SELECT account_id FROM accounts))
SELECT tenant_id, org_id, CAST(camp_ts AS DATE) AS camp_date, count(*) AS rows,
  CAST(sum({_left('v')}) AS BIGINT) AS total_rx, CAST(sum({_right('v')}) AS BIGINT) AS total_strips
FROM r GROUP BY ALL"""

DAILY_ON_TIME_COUNTS_SQL = _with(_COUNTED) + """, k AS (
  SELECT tenant_id, CAST(camp_ts AS DATE) AS camp_date, test_id,
         max(CASE WHEN created_ts <= CAST(CAST(camp_ts AS DATE) AS TIMESTAMP) + INTERVAL 3 DAY THEN 1 ELSE 0 END) AS on_time
  FROM ct GROUP BY ALL)
SELECT tenant_id, camp_date, CAST(sum(on_time) AS BIGINT) AS on_time_tests, CAST(sum(1 - on_time) AS BIGINT) AS late_tests
FROM k GROUP BY ALL"""

ROSTER_CHANGES_SQL = _with(_CFG, _ROSTER) + r""", snaps AS (
  SELECT c.tenant_id, b.body, regexp_extract(b.path, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 2) AS d
  FROM bucket_objects b JOIN cfg c
    ON regexp_matches(b.path, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$')
   AND regexp_extract(b.path, '^(.*)_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json$', 1) || '.json' = c.roster_path
  WHERE b.body IS NOT NULL AND json_valid(b.body) AND json_type(b.body) = 'OBJECT'),
sent0 AS (SELECT s.tenant_id, s.d, e.key AS emp_id, e.value, e.id, e.type FROM snaps s, json_each(s.body) e),
sgood AS (SELECT DISTINCT tenant_id, d FROM snaps EXCEPT SELECT tenant_id, d FROM sent0 WHERE type <> 'OBJECT'),
slatest AS (SELECT tenant_id, max(d) AS d FROM sgood GROUP BY ALL),
sent AS (SELECT e.* FROM sent0 e JOIN slatest l USING (tenant_id, d)),
slast AS (SELECT * FROM sent QUALIFY row_number() OVER (PARTITION BY tenant_id, emp_id ORDER BY id DESC) = 1),
snap AS (
  SELECT tenant_id, emp_id,
         json_extract_string(value, '$.mr_name') AS name, json_extract_string(value, '$.mr_designation') AS designation,
         json_extract_string(value, '$.abm_name') AS abm_name, json_extract_string(value, '$.rbm_name') AS rbm_name,
         json_extract_string(value, '$.sm_name') AS sm_name, json_extract_string(value, '$.state') AS state,
         json_extract_string(value, '$.city') AS city, json_extract_string(value, '$.mr_region') AS hq
  FROM slast WHERE json_extract_string(value, '$.mr_name') IS DISTINCT FROM 'Training'),
cur AS (SELECT * FROM roster WHERE tenant_id IN (SELECT tenant_id FROM slatest)),
j AS (
  SELECT coalesce(c.tenant_id, s.tenant_id) AS tenant_id, coalesce(c.emp_id, s.emp_id) AS emp_id,
    CASE WHEN s.emp_id IS NULL THEN 'added' WHEN c.emp_id IS NULL THEN 'removed'
         WHEN (c.name, c.designation, c.abm_name, c.rbm_name, c.sm_name, c.state, c.city, c.hq)
              IS DISTINCT FROM (s.name, s.designation, s.abm_name, s.rbm_name, s.sm_name, s.state, s.city, s.hq)
         THEN 'changed' END AS change
  FROM cur c FULL OUTER JOIN (SELECT * FROM snap WHERE tenant_id IN (SELECT tenant_id FROM gooddocs)) s
    ON c.tenant_id = s.tenant_id AND c.emp_id = s.emp_id)
SELECT * FROM j WHERE change IS NOT NULL"""

EMPLOYEE_DOCTOR_REPORT_SQL = _with(_P, _VT, _VRX, _CFG, _RXP, _TS, _DM, _ROSTER) + """, slots AS (
  SELECT tenant_id, emp_id, sum(doc_total_camps) AS total_camps,
         list({'doctor_name': doctor_name, 'doctor_id': doctor_id, 'doc_total_camps': doc_total_camps,
               'total_tests': total_tests, 'total_rx': total_rx, 'total_strips': total_strips}
              ORDER BY doctor_id NULLS FIRST, doctor_name NULLS FIRST, doc_total_camps NULLS FIRST,
                       total_tests NULLS FIRST, total_rx NULLS FIRST, total_strips NULLS FIRST) AS doctors
  FROM dm WHERE emp_id IS NOT NULL GROUP BY ALL)
SELECT r.tenant_id, r.emp_id, r.name, r.designation, r.abm_name, r.rbm_name, r.sm_name, r.state, r.city, r.hq,
  CAST(s.total_camps AS BIGINT) AS total_camps, coalesce(s.doctors, []) AS doctors
FROM roster r LEFT JOIN slots s USING (tenant_id, emp_id)"""

DOCTOR_RETENTION_SQL = _with(_COUNTED) + """, m AS (
  SELECT DISTINCT tenant_id, doctor_id, CAST(date_trunc('month', camp_ts) AS DATE) AS month FROM ct WHERE doctor_id IS NOT NULL),
c AS (SELECT tenant_id, doctor_id, min(month) AS cohort_month FROM m GROUP BY ALL),
size AS (SELECT tenant_id, cohort_month, count(*) AS doctors FROM c GROUP BY ALL),
months AS (SELECT DISTINCT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m)
SELECT s.tenant_id, s.cohort_month, CAST(date_diff('month', s.cohort_month, k.month) AS INTEGER) AS months_since, s.doctors,
  (SELECT count(*) FROM m JOIN c USING (tenant_id, doctor_id)
   WHERE m.tenant_id = s.tenant_id AND c.cohort_month = s.cohort_month AND m.month = k.month) AS retained
FROM size s JOIN months k ON k.month >= s.cohort_month"""

RX_CREDIT_SPLIT_SQL = _with(_P, _VT, _VRX.replace("SELECT r.*", "SELECT DISTINCT r.*"), _CFG, _RXP) + """, g AS (
  SELECT row_number() OVER () AS row, tenant_id, org_id, CAST(camp_ts AS DATE) AS day, coalesce(rx_count, 0) AS rx, coalesce(strip_count, 0) AS strips
  FROM rxp WHERE rx_count IS NOT NULL OR strip_count IS NOT NULL),
w AS (SELECT tenant_id, org_id, CAST(camp_ts AS DATE) AS day, emp_id, doctor_id, count(DISTINCT test_id) AS n FROM vt GROUP BY ALL),
s AS (SELECT g.*, w.emp_id, w.doctor_id, w.n IS NOT NULL AS credited, coalesce(w.n / sum(w.n) OVER (PARTITION BY g.row), 1) AS part
      FROM g LEFT JOIN w ON w.tenant_id = g.tenant_id AND w.org_id = g.org_id AND w.day = g.day)
SELECT tenant_id, credited, emp_id, doctor_id, sum(rx * part) AS total_rx, sum(strips * part) AS total_strips FROM s GROUP BY ALL"""

MISFILED_ACTIVITY_SQL = _with(_P, _VT, _CFG, _ROSTER) + """, mis AS (
  SELECT v.*, r.emp_id AS owner FROM vt v JOIN roster r ON r.tenant_id = v.tenant_id AND ltrim(r.emp_id, '0') = ltrim(v.emp_id, '0')
  WHERE NOT EXISTS (SELECT 1 FROM allrows a WHERE a.tenant_id = v.tenant_id AND a.emp_id = v.emp_id)
    AND (SELECT count(*) FROM roster q WHERE q.tenant_id = v.tenant_id AND ltrim(q.emp_id, '0') = ltrim(v.emp_id, '0')) = 1),
both_ AS (
  SELECT tenant_id, owner, false AS own, test_id, (doctor_id, doctor_name, org_id, CAST(camp_ts AS DATE)) AS camp FROM mis
  UNION ALL SELECT v.tenant_id, v.emp_id, true, v.test_id, (v.doctor_id, v.doctor_name, v.org_id, CAST(v.camp_ts AS DATE))
  FROM vt v WHERE EXISTS (SELECT 1 FROM mis m WHERE m.tenant_id = v.tenant_id AND m.owner = v.emp_id))
SELECT tenant_id, owner AS emp_id, count(DISTINCT test_id) FILTER (own) AS tests, count(DISTINCT camp) FILTER (own) AS camps,
  count(DISTINCT test_id) AS corrected_tests, count(DISTINCT camp) AS corrected_camps
FROM both_ GROUP BY ALL"""

PLACEHOLDER_ROLLUP_SQL = _with(*_HIER, _DMANAGERS) + f""", up AS (
  SELECT tenant_id, 'abm' AS level, abm_name AS manager_name, rbm_name AS parent, sm_name AS top FROM roster
  UNION ALL SELECT tenant_id, 'rbm', rbm_name, sm_name, NULL FROM roster),
best AS (
  SELECT tenant_id, level, manager_name, parent, top FROM up WHERE parent <> '' AND manager_name IS NOT NULL
  GROUP BY tenant_id, level, manager_name, parent, top
  QUALIFY row_number() OVER (PARTITION BY tenant_id, level, manager_name ORDER BY count(*) DESC, parent, top NULLS LAST) = 1),
team AS (
  SELECT m.tenant_id, m.level, m.manager_name, coalesce(sum(s.total_camps), 0) AS total_camps, 2 * count(s.emp_id) AS expected_camps
  FROM missing m LEFT JOIN summary s ON s.tenant_id = m.tenant_id AND s.designation = 'mr'
    AND m.manager_name = CASE m.level WHEN 'abm' THEN s.abm_name WHEN 'rbm' THEN s.rbm_name ELSE s.sm_name END
  GROUP BY ALL)
SELECT t.tenant_id, t.level AS designation, t.manager_name AS name, '' AS emp_id, t.manager_name AS abm_name,
  CASE t.level WHEN 'abm' THEN b.parent ELSE t.manager_name END AS rbm_name,
  CASE t.level WHEN 'abm' THEN b.top WHEN 'rbm' THEN b.parent ELSE t.manager_name END AS sm_name,
  CAST(total_camps AS BIGINT) AS total_camps, CAST(expected_camps AS BIGINT) AS expected_camps, {_pct()} AS execution_percent
FROM team t LEFT JOIN best b USING (tenant_id, level, manager_name)"""
