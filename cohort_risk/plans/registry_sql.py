"""Reference SQL (DuckDB dialect) for the registry reports, over views named
after the tables. Used by the tests to check the Spark plans."""

# Latest submission per participant key (trimmed, upper-cased code): copies of a
# row share its record_id; the latest registered_at wins, ties to the larger id.
_LATEST = """
WITH subs AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY record_id) AS rn FROM case_records) WHERE rn = 1),
keyed AS (SELECT *, upper(trim(codigo_participante)) AS participant_key FROM subs),
ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY participant_key
                            ORDER BY registered_at DESC, record_id DESC) AS pos,
         count(*) OVER (PARTITION BY participant_key) AS n_submissions
  FROM keyed),
latest AS (SELECT * FROM ranked WHERE pos = 1)
"""

INGEST_CASE_RECORDS_SQL = _LATEST + """
SELECT participant_key, record_id, centro, registered_at, n_submissions, recidiva FROM latest
"""

CENTRE_COHORT_PROFILE_SQL = _LATEST + """
SELECT centro,
       count(*) AS n_participants,
       count(*) FILTER (WHERE recidiva IN (0, 1)) AS n_valid,
       count(*) FILTER (WHERE recidiva IS NOT NULL AND recidiva NOT IN (0, 1)) AS n_invalid,
       count(*) FILTER (WHERE recidiva IS NULL) AS n_null_label,
       avg(CASE WHEN recidiva IN (0, 1) THEN (recidiva = 1)::DOUBLE END) AS recurrence_rate,
       avg(CASE WHEN edad IS NOT NULL AND NOT isnan(edad) AND edad >= 0 THEN edad END)
         AS mean_edad,
       avg((imc IS NULL OR isnan(imc))::DOUBLE) AS imc_missing_share
FROM latest
GROUP BY centro
"""

DUPLICATE_SUBMISSION_REPORT_SQL = """
WITH subs AS (
  SELECT DISTINCT record_id, upper(trim(codigo_participante)) AS participant_key, centro,
         registered_at
  FROM case_records),
all_rows AS (SELECT centro, count(*) AS n_rows FROM case_records GROUP BY centro),
distinct_rows AS (SELECT centro, count(*) AS n_distinct FROM subs GROUP BY centro),
per_instant AS (
  SELECT participant_key, registered_at, count(*) AS n_at FROM subs GROUP BY 1, 2),
per_key AS (
  SELECT participant_key, sum(n_at) AS n_records, max(n_at) AS max_at
  FROM per_instant GROUP BY 1),
key_centre AS (SELECT DISTINCT participant_key, centro FROM subs),
flags AS (
  SELECT k.centro,
         count(*) FILTER (WHERE p.n_records >= 2) AS n_resubmitted,
         count(*) FILTER (WHERE p.max_at >= 2) AS n_same_instant
  FROM key_centre k JOIN per_key p USING (participant_key)
  GROUP BY k.centro)
SELECT a.centro, a.n_rows, a.n_rows - coalesce(d.n_distinct, 0) AS n_extra_copies,
       coalesce(f.n_resubmitted, 0) AS n_resubmitted,
       coalesce(f.n_same_instant, 0) AS n_same_instant
FROM all_rows a LEFT JOIN distinct_rows d USING (centro) LEFT JOIN flags f USING (centro)
"""

LABEL_FILTER_SQL = """
SELECT record_id, recidiva FROM case_records WHERE recidiva IN (0, 1)
"""

VERSIONED_CASE_HISTORY_SQL = """
WITH valid AS (
  SELECT registry_id, as_of, max(delivered_at) AS delivered_at,
         row_number() OVER w AS pos, lead(as_of) OVER w AS next_as_of
  FROM registry_exports GROUP BY registry_id, as_of
  WINDOW w AS (PARTITION BY registry_id ORDER BY as_of)
), states AS (
  SELECT DISTINCT registry_id, record_id, pos, as_of, edad, tamano_tumoral, grado, recidiva
  FROM registry_exports JOIN valid USING (registry_id, as_of, delivered_at)
), marked AS (
  SELECT *, lag(pos) OVER w IS DISTINCT FROM pos - 1
         OR lag(edad) OVER w IS DISTINCT FROM edad
         OR lag(tamano_tumoral) OVER w IS DISTINCT FROM tamano_tumoral
         OR lag(grado) OVER w IS DISTINCT FROM grado
         OR lag(recidiva) OVER w IS DISTINCT FROM recidiva AS starts
  FROM states WINDOW w AS (PARTITION BY registry_id, record_id ORDER BY pos)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY registry_id, record_id ORDER BY pos) AS version
  FROM marked
), ended AS (
  SELECT registry_id, record_id, version, min(as_of) AS valid_from, max(pos) AS pos,
         any_value(edad) AS edad, any_value(tamano_tumoral) AS tamano_tumoral,
         any_value(grado) AS grado, any_value(recidiva) AS recidiva
  FROM numbered GROUP BY registry_id, record_id, version
)
SELECT registry_id, record_id, valid_from, next_as_of AS valid_to, edad, tamano_tumoral, grado,
       recidiva
FROM ended JOIN valid USING (registry_id, pos)
"""
