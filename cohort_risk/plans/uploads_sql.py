"""Reference SQL (DuckDB dialect) for the upload checks, over views named after
the tables. Used by the tests to check the Spark plans."""

# The seven measure cells of an upload line, in column order.
_MEASURES = ["edad", "imc", "valor_de_ca125", "tiempo_qx", "perdida_hem_cc",
             "tamano_tumoral", "n_total_ganCent"]


def _missing(c: str) -> str:
    return f"({c} IS NULL OR lower(trim({c})) IN ('', 'na', 'n/a', 'nan', 'null', '-'))"


def _decimal(c: str) -> str:
    return (f"coalesce(regexp_full_match(trim({c}), "
            r"'[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), false)")


def _number(c: str) -> str:
    return f"CASE WHEN NOT {_missing(c)} AND {_decimal(c)} THEN CAST(trim({c}) AS DOUBLE) END"


PARSE_SCORE_UPLOAD_SQL = (
    "SELECT batch_id, line_no, "
    + ", ".join(f"{_number(c)} AS {c}" for c in _MEASURES)
    + " FROM score_uploads")

NUMBERED_RECORDS_SQL = """
SELECT batch_id, line_no,
       row_number() OVER (PARTITION BY batch_id ORDER BY line_no) AS record_no,
       row_number() OVER (PARTITION BY batch_id ORDER BY line_no) = 1 AS is_first
FROM score_uploads
"""

MODIFIABLE_FACTORS_SQL = f"""
WITH flags AS (
  SELECT batch_id, line_no,
         coalesce(({_number('imc')}) >= 30, false) AS obesity,
         coalesce(lower(diabetis) IN ('si', 'sí', 'true', '1', '1.0'), false) AS diabetes,
         coalesce(lower(hipertensio) IN ('si', 'sí', 'true', '1', '1.0'), false) AS hypertension
  FROM score_uploads)
SELECT *, (obesity::INT + diabetes::INT + hypertension::INT) AS n_factors,
       (obesity::INT + diabetes::INT + hypertension::INT) = 0 AS none_found
FROM flags
"""

UPLOAD_QUARANTINE_SQL = f"""
WITH copies AS (
  SELECT *, row_number() OVER (PARTITION BY batch_id, line_no) AS copy_no FROM score_uploads),
reasons AS (
  SELECT batch_id, line_no,
         CASE WHEN copy_no > 1 THEN 'repeated_line'
              WHEN {' AND '.join(_missing(c) for c in _MEASURES)} THEN 'no_measures'
              WHEN {' OR '.join(f'(NOT {_missing(c)} AND NOT {_decimal(c)})' for c in _MEASURES)}
                THEN 'bad_number'
              WHEN {' OR '.join(f'coalesce(({_number(c)}) < 0, false)' for c in _MEASURES)}
                THEN 'negative_value'
         END AS reason
  FROM copies)
SELECT batch_id, line_no, reason FROM reasons WHERE reason IS NOT NULL
"""
