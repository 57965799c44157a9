"""Plain SQL statements of what some jobs return, written for DuckDB over
the raw tables registered as views under their names. They are an
independent statement of the job's result, used by the tests to check the
Spark jobs.
"""

from __future__ import annotations

# Register date rule: trimmed text in one of four layouts, else NULL.
REGISTER_TIMESTAMP_SQL = """
coalesce(
  try_strptime(trim({c}, ' '), '%Y-%m-%d %H:%M:%S'),
  try_strptime(trim({c}, ' '), '%Y-%m-%dT%H:%M:%S'),
  CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
       THEN try_strptime(trim({c}, ' '), '%Y-%m-%d') END,
  CASE WHEN regexp_full_match(trim({c}, ' '), '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
       THEN try_strptime(trim({c}, ' '), '%d/%m/%Y') END)
"""

DECIMAL_COMMA_SQL = """
CASE WHEN regexp_full_match(replace({c}, ',', '.'), '[+-]?[0-9]+(\\.[0-9]+)?')
     THEN CAST(replace({c}, ',', '.') AS DOUBLE) END
"""


def _ts(c: str) -> str:
    return REGISTER_TIMESTAMP_SQL.format(c=c)


def _num(c: str) -> str:
    return DECIMAL_COMMA_SQL.format(c=c)


HISTORICAL_REGISTER_INGEST_SQL = f"""
SELECT line_id, source_file, loaded_at, plant, item, risk_before, risk_after,
       {_ts('update_date')} AS update_date, plan_id, saf_code, {_num('risk_score')} AS risk_score,
       segment, area, description, 'CSV' AS data_source
FROM risk_records
"""

LATE_ROWS_BY_MONTH_SQL = f"""
WITH r AS (
  SELECT CAST(date_trunc('month', {_ts('update_date')}) AS DATE) AS month_ref, loaded_at
  FROM risk_records)
SELECT month_ref, count(*) AS rows,
       count(*) FILTER (WHERE (year(loaded_at) * 12 + month(loaded_at)) - (year(month_ref) * 12 + month(month_ref)) > 1)
         AS late_rows,
       min(loaded_at) AS first_load, max(loaded_at) AS last_load,
       CAST(max((year(loaded_at) * 12 + month(loaded_at)) - (year(month_ref) * 12 + month(month_ref))) AS INTEGER)
         AS max_delay_months
FROM r WHERE month_ref IS NOT NULL GROUP BY month_ref
"""

APPROX_TOP_AREAS_SQL = """
SELECT area, count(*) AS est_rows FROM risk_records WHERE area IS NOT NULL
GROUP BY area ORDER BY est_rows DESC, area LIMIT 10
"""

REGISTER_QUARANTINE_SQL = f"""
WITH t AS (
  SELECT line_id, source_file, plant, item, risk_before, risk_after,
         update_date AS raw_update_date, risk_score AS raw_risk_score,
         {_ts('update_date')} AS ud, {_num('risk_score')} AS sc
  FROM risk_records),
lv AS (
  SELECT *,
    CASE WHEN contains(risk_before, 'Very High') THEN 1 WHEN contains(risk_before, 'High') THEN 2
         WHEN contains(risk_before, 'Medium') THEN 3 WHEN contains(risk_before, 'Low') THEN 4 END AS lb,
    CASE WHEN contains(risk_after, 'Very High') THEN 1 WHEN contains(risk_after, 'High') THEN 2
         WHEN contains(risk_after, 'Medium') THEN 3 WHEN contains(risk_after, 'Low') THEN 4 END AS la
  FROM t),
rs AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN risk_before IS NULL THEN 'risk_before_missing' END,
      CASE WHEN item IS NULL THEN 'item_missing' END,
      CASE WHEN raw_update_date IS NOT NULL AND ud IS NULL THEN 'bad_update_date' END,
      CASE WHEN raw_update_date IS NULL THEN 'update_date_missing' END,
      CASE WHEN lb IS NULL AND la IS NULL THEN 'unrated' END,
      CASE WHEN raw_risk_score IS NOT NULL AND sc IS NULL THEN 'bad_score' END], lambda x: x IS NOT NULL)) AS reasons
  FROM lv)
SELECT line_id, source_file, reasons, plant, item, raw_update_date, raw_risk_score, risk_before
FROM rs WHERE len(reasons) > 0
"""

SLUG_SQL = "trim(regexp_replace(lower(strip_accents(trim({c}, ' '))), '[^a-z0-9]+', '_', 'g'), '_')"


def _slug(c: str) -> str:
    return SLUG_SQL.format(c=c)


STANDARDIZE_LABELS_SQL = f"""
WITH a AS (
  SELECT kind, {_slug('alias')} AS slug, canonical,
         row_number() OVER (PARTITION BY kind, {_slug('alias')} ORDER BY alias_id) AS rn
  FROM label_aliases),
best AS (SELECT kind, slug, canonical FROM a WHERE rn = 1)
SELECT r.line_id,
       coalesce(p.canonical, r.plant) AS plant,
       coalesce(b.canonical, r.risk_before) AS risk_before,
       coalesce(f.canonical, r.risk_after) AS risk_after,
       coalesce(x.canonical, r.area) AS area
FROM risk_records r
LEFT JOIN best p ON p.kind = 'plant' AND p.slug = {_slug('r.plant')}
LEFT JOIN best b ON b.kind = 'risk' AND b.slug = {_slug('r.risk_before')}
LEFT JOIN best f ON f.kind = 'risk' AND f.slug = {_slug('r.risk_after')}
LEFT JOIN best x ON x.kind = 'area' AND x.slug = {_slug('r.area')}
"""

# Register rows as history candidates: rated-or-not inherent risk present,
# plant code by whole word, record id = code || '_' || item.
_CSV_CANDIDATES = f"""
SELECT line_id, loaded_at, plant, item, risk_before, risk_after, plan_id, area,
       {_ts('update_date')} AS update_date,
       CASE WHEN regexp_matches(upper(trim(plant, ' ')), '\\bA\\b') THEN 'PLA'
            WHEN regexp_matches(upper(trim(plant, ' ')), '\\bB\\b') THEN 'PLB'
            ELSE 'UNK' END || '_' || item AS record_id,
       coalesce(risk_after, risk_before) AS risk
FROM risk_records WHERE risk_before IS NOT NULL
"""

CONFLICTING_VERSIONS_SQL = f"""
WITH c AS ({_CSV_CANDIDATES})
SELECT record_id, update_date, count(*) AS copies,
       count(DISTINCT (risk_before, risk_after, plan_id)) AS variants,
       arg_max(line_id, (loaded_at, line_id)) AS kept_line_id,
       list_sort(list(line_id)) AS line_ids
FROM c WHERE record_id IS NOT NULL AND update_date IS NOT NULL
GROUP BY record_id, update_date
HAVING count(DISTINCT (risk_before, risk_after, plan_id)) > 1
"""

REGISTER_AS_OF_SQL = f"""
WITH c AS ({_CSV_CANDIDATES}),
known AS (
  SELECT * FROM c
  WHERE record_id IS NOT NULL AND update_date <= TIMESTAMP '2025-01-01 00:00:00' AND loaded_at <= TIMESTAMPTZ '2025-01-01 00:00:00+00'),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY update_date DESC, loaded_at DESC, line_id DESC) AS r2,
         count(DISTINCT update_date) OVER (PARTITION BY record_id) AS versions_known
  FROM known)
SELECT record_id, update_date, loaded_at, line_id, risk, plan_id, area, versions_known
FROM ranked WHERE r2 = 1
"""

# Job name -> SQL; only jobs whose result is fully stated by plain SQL over
# the raw tables are listed.
ORACLE_SQL = {
    "historical_register_ingest": HISTORICAL_REGISTER_INGEST_SQL,
    "late_rows_by_month": LATE_ROWS_BY_MONTH_SQL,
    "approx_top_areas": APPROX_TOP_AREAS_SQL,
    "register_quarantine": REGISTER_QUARANTINE_SQL,
    "standardize_labels": STANDARDIZE_LABELS_SQL,
    "conflicting_versions": CONFLICTING_VERSIONS_SQL,
    "register_as_of": REGISTER_AS_OF_SQL,
}


# Action plans: REST objects and CSV export lines on one schema.
_FIELD_RE = ';("(?:[^"]|"")*"|"(?:[^"]|"")*$|[^;]*)'


def _unquote(f: str) -> str:
    return (f"nullif(trim(CASE WHEN regexp_full_match({f}, '\"(?:[^\"]|\"\")*\"') "
            f"THEN replace({f}[2:-2], '\"\"', '\"') "
            f"WHEN starts_with({f}, '\"') THEN replace({f}[2:], '\"\"', '\"') ELSE {f} END, ' '), '')")


_HEADER_TARGET = """CASE
  WHEN k = 'PLANT' THEN 'plant' WHEN k IN ('PLAN', 'PLAN_ID') THEN 'plan_id'
  WHEN k IN ('OBJECTIVE', 'GOAL') THEN 'objective' WHEN k = 'ACTION' THEN 'action'
  WHEN k IN ('OWNER', 'PERSONINCHARGE') THEN 'owner' WHEN k = 'STATUS' THEN 'status'
  WHEN k IN ('DUE_DATE', 'DEADLINE') THEN 'due_date' WHEN k IN ('COMPLETION_DATE', 'CONCLUSION') THEN 'completion_date'
  WHEN k IN ('UPDATED_AT', 'UPDATE') THEN 'updated_at' END"""

_PLAN_TARGETS = ("plant", "plan_id", "objective", "action", "owner", "status", "due_date", "completion_date",
                 "updated_at")

_CSV_HEADERS = f"""
hdr AS (
  SELECT file_name, pos, raw,
         upper(trim(regexp_replace(strip_accents(coalesce({_unquote('raw')}, '')), '[^\\x00-\\x7F]', '', 'g'))) AS k
  FROM (SELECT file_name, unnest(regexp_extract_all(';' || line, '{_FIELD_RE}', 1)) AS raw,
               unnest(range(1, len(regexp_extract_all(';' || line, '{_FIELD_RE}', 1)) + 1)) AS pos
        FROM plan_csv_lines WHERE line_no = 1)),
tgt AS (SELECT file_name, pos, raw, {_HEADER_TARGET} AS target FROM hdr),
pos AS (SELECT file_name, target, max(pos) AS pos FROM tgt WHERE target IS NOT NULL GROUP BY file_name, target),
hpos AS (
  SELECT f.file_name, {", ".join(f"max(CASE WHEN target = '{t}' THEN pos END) AS pos_{t}" for t in _PLAN_TARGETS)}
  FROM (SELECT DISTINCT file_name FROM plan_csv_lines WHERE line_no = 1) f LEFT JOIN pos USING (file_name)
  GROUP BY f.file_name)"""

PLANS_CTE = f"""
api AS (
  SELECT p.source_unit AS plant, json_extract_string(e, '$.plan_id') AS plan_id,
         json_extract_string(e, '$.description') AS objective, json_extract_string(e, '$.action') AS action,
         json_extract_string(e, '$.owner') AS owner, json_extract_string(e, '$.status') AS status,
         json_extract_string(e, '$.due_date') AS due_date, json_extract_string(e, '$.completion_date') AS completion_date,
         json_extract_string(e, '$.created_at') AS updated_at, 'API' AS data_source
  FROM (SELECT source_unit, unnest(CAST(json(body) AS JSON[])) AS e
        FROM plan_pages WHERE http_status = 200 AND body IS NOT NULL AND json_type(json(body)) = 'ARRAY') p
  WHERE json_type(e) = 'OBJECT'),
{_CSV_HEADERS},
fields AS (
  SELECT file_name, list_transform(regexp_extract_all(';' || line, '{_FIELD_RE}', 1),
                                   lambda x: {_unquote('x')}) AS f
  FROM plan_csv_lines WHERE line_no > 1 AND trim(line, ' ') <> ''),
csv AS (
  SELECT {", ".join(f"CASE WHEN pos_{t} IS NOT NULL THEN f[pos_{t}] END AS {t}" for t in _PLAN_TARGETS)},
         'CSV' AS data_source
  FROM fields JOIN hpos USING (file_name)),
raw_plans AS (SELECT * FROM api UNION ALL SELECT * FROM csv),
plans AS (
  SELECT plant, coalesce(plan_id, 'unknown') AS plan_id, objective, action,
         trim(regexp_replace(owner, '\\s+', ' ', 'g'), ' ') AS owner,
         trim(regexp_replace(status, '\\s+', ' ', 'g'), ' ') AS status,
         {_ts('due_date')} AS due_date, {_ts('completion_date')} AS completion_date,
         {_ts('updated_at')} AS updated_at, data_source
  FROM raw_plans)"""

ACTION_PLAN_INGEST_SQL = f"WITH {PLANS_CTE} SELECT * FROM plans"

WORKFLOW_STATE_TREND_SQL = f"""
WITH {PLANS_CTE}
SELECT CAST(date_trunc('month', updated_at) AS DATE) AS month_ref,
       CASE WHEN starts_with(status, 'Completed') THEN 'Completed' WHEN status = 'Cancelled' THEN 'Cancelled'
            WHEN status = 'In progress' THEN 'In Progress' WHEN status IN ('Open', 'Not completed') THEN 'Open'
            ELSE 'Other' END AS state,
       count(*) AS actions
FROM plans WHERE updated_at IS NOT NULL GROUP BY ALL
"""


def _progress(by: str) -> str:
    return f"""
WITH {PLANS_CTE}
SELECT {by}, count(*) AS total, count(*) FILTER (WHERE starts_with(status, 'Completed')) AS completed,
       count(*) FILTER (WHERE starts_with(status, 'Completed')) / count(*) AS completion_rate
FROM plans GROUP BY {by}
"""


ACTION_PROGRESS_BY_PLANT_SQL = _progress("plant")
ACTION_PROGRESS_BY_OWNER_SQL = _progress("owner")

_OVERDUE = """
overdue AS (
  SELECT plant, plan_id, action, owner, status, due_date, completion_date, data_source,
         CAST(DATE '2025-01-01' - CAST(due_date AS DATE) AS INTEGER) AS days_overdue
  FROM plans
  WHERE status IS DISTINCT FROM 'Cancelled' AND due_date IS NOT NULL AND CAST(due_date AS DATE) < DATE '2025-01-01'
    AND (completion_date IS NULL OR CAST(completion_date AS DATE) >= DATE '2025-01-01'))"""

OVERDUE_ACTIONS_SQL = f"WITH {PLANS_CTE}, {_OVERDUE} SELECT * FROM overdue"

OWNER_OVERDUE_RANKING_SQL = f"""
WITH {PLANS_CTE}, {_OVERDUE},
per AS (SELECT owner, count(*) AS overdue, max(days_overdue) AS max_days_overdue
        FROM overdue WHERE owner IS NOT NULL GROUP BY owner)
SELECT CAST(row_number() OVER (ORDER BY overdue DESC, max_days_overdue DESC, owner) AS INTEGER) AS rank,
       owner, overdue, max_days_overdue
FROM per QUALIFY rank <= 20
"""

COMPLETION_TIMELINESS_SQL = f"""
WITH {PLANS_CTE},
t AS (
  SELECT plant, status, CAST(completion_date AS DATE) - CAST(due_date AS DATE) AS d
  FROM plans WHERE due_date IS NOT NULL AND completion_date IS NOT NULL),
c AS (SELECT *, CASE WHEN d < 0 THEN 'early' WHEN d = 0 THEN 'on_time' ELSE 'late' END AS timeliness FROM t)
SELECT plant, timeliness, count(*) AS actions, avg(d) AS avg_days,
       count(*) FILTER (WHERE (timeliness = 'early' AND status = 'Completed early')
                           OR (timeliness = 'on_time' AND status = 'Completed on time')
                           OR (timeliness = 'late' AND status = 'Completed late')) AS status_agrees
FROM c GROUP BY plant, timeliness
"""

CSV_HEADER_MAPPING_SQL = f"""
WITH {_CSV_HEADERS},
lines AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1 AND trim(line, ' ') <> '') AS data_lines
          FROM plan_csv_lines GROUP BY file_name)
SELECT t.file_name, CAST(t.pos AS INTEGER) AS position, t.raw AS header,
       trim(regexp_replace(lower(strip_accents(t.raw)), '[^a-z0-9]+', '_', 'g'), '_') AS snake_name,
       CASE WHEN p.pos = t.pos THEN t.target END AS canonical, l.data_lines
FROM tgt t LEFT JOIN pos p ON p.file_name = t.file_name AND p.target = t.target
JOIN lines l ON l.file_name = t.file_name
"""

PLAN_CSV_VALIDATION_SQL = f"""
WITH h AS (SELECT file_name, len(regexp_extract_all(';' || line, '{_FIELD_RE}', 1)) AS expected
           FROM plan_csv_lines WHERE line_no = 1),
d AS (SELECT file_name, line_no, line, regexp_extract_all(';' || line, '{_FIELD_RE}', 1) AS raw
      FROM plan_csv_lines WHERE line_no > 1 AND trim(line, ' ') <> ''),
c AS (SELECT d.*, h.expected, len(raw) AS fields,
             len(list_filter(raw, lambda x: starts_with(x, '"') AND NOT regexp_full_match(x, '"(?:[^"]|"")*"'))) > 0
               AS open_quote
      FROM d JOIN h USING (file_name))
SELECT file_name, line_no,
       CASE WHEN open_quote THEN 'open_quote' ELSE 'field_count' END AS reason,
       CAST(fields AS INTEGER) AS fields, CAST(expected AS INTEGER) AS expected, line
FROM c WHERE open_quote OR fields <> expected
"""

ORACLE_SQL.update({
    "action_plan_ingest": ACTION_PLAN_INGEST_SQL,
    "workflow_state_trend": WORKFLOW_STATE_TREND_SQL,
    "action_progress_by_plant": ACTION_PROGRESS_BY_PLANT_SQL,
    "action_progress_by_owner": ACTION_PROGRESS_BY_OWNER_SQL,
    "overdue_actions": OVERDUE_ACTIONS_SQL,
    "owner_overdue_ranking": OWNER_OVERDUE_RANKING_SQL,
    "completion_timeliness": COMPLETION_TIMELINESS_SQL,
    "csv_header_mapping": CSV_HEADER_MAPPING_SQL,
    "plan_csv_validation": PLAN_CSV_VALIDATION_SQL,
})


# Current state of each action: the action rows with their lineage (fetch
# run and element position, or file and line), newest version per action.
_LINEAGE_CTE = f"""
api_l AS (
  SELECT p.source_unit AS plant, json_extract_string(e, '$.plan_id') AS plan_id,
         json_extract_string(e, '$.description') AS objective, json_extract_string(e, '$.action') AS action,
         json_extract_string(e, '$.owner') AS owner, json_extract_string(e, '$.status') AS status,
         json_extract_string(e, '$.due_date') AS due_date, json_extract_string(e, '$.completion_date') AS completion_date,
         json_extract_string(e, '$.created_at') AS updated_at, 'API' AS data_source,
         p.batch_id, p.fetched_at, p.element_pos, CAST(NULL AS VARCHAR) AS file_name, CAST(NULL AS INTEGER) AS line_no
  FROM (SELECT source_unit, batch_id, fetched_at, unnest(CAST(json(body) AS JSON[])) AS e,
               unnest(range(CAST(json_array_length(json(body)) AS BIGINT))) AS element_pos
        FROM plan_pages WHERE http_status = 200 AND body IS NOT NULL AND json_type(json(body)) = 'ARRAY') p
  WHERE json_type(e) = 'OBJECT'),
{_CSV_HEADERS},
fields_l AS (
  SELECT file_name, line_no, list_transform(regexp_extract_all(';' || line, '{_FIELD_RE}', 1),
                                            lambda x: {_unquote('x')}) AS f
  FROM plan_csv_lines WHERE line_no > 1 AND trim(line, ' ') <> ''),
csv_l AS (
  SELECT {", ".join(f"CASE WHEN pos_{t} IS NOT NULL THEN f[pos_{t}] END AS {t}" for t in _PLAN_TARGETS)},
         'CSV' AS data_source, CAST(NULL AS BIGINT) AS batch_id, CAST(NULL AS TIMESTAMPTZ) AS fetched_at,
         CAST(NULL AS BIGINT) AS element_pos, file_name, line_no
  FROM fields_l JOIN hpos USING (file_name)),
lineage AS (
  SELECT upper(trim(plant, ' ')) AS plant, coalesce(plan_id, 'unknown') AS plan_id, objective, action,
         trim(regexp_replace(owner, '\\s+', ' ', 'g'), ' ') AS owner,
         trim(regexp_replace(status, '\\s+', ' ', 'g'), ' ') AS status,
         {_ts('due_date')} AS due_date, {_ts('completion_date')} AS completion_date,
         {_ts('updated_at')} AS updated_at, data_source, batch_id, fetched_at, element_pos, file_name, line_no
  FROM (SELECT * FROM api_l UNION ALL SELECT * FROM csv_l)
  WHERE action IS NOT NULL)"""

ACTION_PLAN_UPSERT_SQL = f"""
WITH {_LINEAGE_CTE},
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY plant, plan_id, action) AS versions,
         row_number() OVER (PARTITION BY plant, plan_id, action ORDER BY
           updated_at DESC NULLS LAST, CASE WHEN data_source = 'API' THEN 0 ELSE 1 END,
           fetched_at DESC NULLS LAST, file_name DESC NULLS LAST, line_no DESC NULLS LAST,
           status ASC NULLS FIRST, owner ASC NULLS FIRST,
           objective ASC NULLS FIRST, due_date ASC NULLS FIRST, completion_date ASC NULLS FIRST,
           batch_id ASC NULLS FIRST, element_pos ASC NULLS FIRST) AS rn
  FROM lineage)
SELECT plant, plan_id, action, objective, owner, status, due_date, completion_date, updated_at, data_source, versions
FROM ranked WHERE rn = 1
"""

ORACLE_SQL["action_plan_upsert"] = ACTION_PLAN_UPSERT_SQL

OWNER_OPEN_ACTIONS_SQL = f"""
WITH current AS ({ACTION_PLAN_UPSERT_SQL})
SELECT owner, count(*) AS open_actions,
       count(*) FILTER (WHERE CAST(due_date AS DATE) < DATE '2025-01-01') AS overdue_actions,
       min(due_date) AS oldest_due, count(DISTINCT plant) AS plants
FROM current
WHERE NOT starts_with(coalesce(status, ''), 'Completed') AND status IS DISTINCT FROM 'Cancelled'
GROUP BY owner
"""

ORACLE_SQL["owner_open_actions"] = OWNER_OPEN_ACTIONS_SQL

ACTION_STATUS_CHANGES_SQL = f"""
WITH {_LINEAGE_CTE},
ordered AS (
  SELECT *, lag(status) OVER w AS from_status, row_number() OVER w AS n
  FROM lineage
  WINDOW w AS (PARTITION BY plant, plan_id, action ORDER BY
    updated_at ASC NULLS FIRST, CASE WHEN data_source = 'API' THEN 0 ELSE 1 END DESC,
    fetched_at ASC NULLS FIRST, file_name ASC NULLS FIRST, line_no ASC NULLS FIRST,
    status DESC NULLS LAST, owner DESC NULLS LAST, batch_id ASC NULLS FIRST, element_pos ASC NULLS FIRST)),
marked AS (
  SELECT *, (n > 1 AND status IS DISTINCT FROM from_status) AS change FROM ordered),
stepped AS (
  SELECT *, sum(CAST(change AS INTEGER)) OVER (PARTITION BY plant, plan_id, action ORDER BY n
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS step
  FROM marked)
SELECT plant, plan_id, action, CAST(step AS INTEGER) AS step, from_status, status AS to_status,
       updated_at AS changed_at
FROM stepped WHERE change
"""

ORACLE_SQL["action_status_changes"] = ACTION_STATUS_CHANGES_SQL
