"""Reference SQL (DuckDB dialect) for the evaluation reports, over views named
after the tables. Tests run each statement next to the Spark job and compare."""

ROC_AUC_SQL = """
WITH p AS (
  SELECT run_id, split, prob_raw, sum(label) AS pos, sum(1 - label) AS neg
  FROM model_scores GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, split ORDER BY prob_raw
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM p
)
SELECT run_id, split, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM c GROUP BY ALL
"""

BRIER_SCORE_SQL = """
SELECT run_id, split, count(*) AS n, avg(power(prob_raw - label, 2)) AS brier
FROM model_scores GROUP BY ALL
"""

LOG_LOSS_SQL = """
SELECT run_id, split,
       avg(-(label * ln(least(greatest(prob_raw, 1e-15), 1 - 1e-15))
             + (1 - label) * ln(1 - least(greatest(prob_raw, 1e-15), 1 - 1e-15)))) AS logloss
FROM model_scores GROUP BY ALL
"""

HOLDOUT_METRICS_SQL = """
WITH h AS (SELECT * FROM model_scores WHERE split = 'holdout'),
pairs AS (
  SELECT p.run_id,
         sum(CASE WHEN p.prob_raw > n.prob_raw THEN 1.0 WHEN p.prob_raw = n.prob_raw THEN 0.5
                  ELSE 0 END) AS u
  FROM h p JOIN h n ON p.run_id = n.run_id AND p.label = 1 AND n.label = 0
  GROUP BY ALL
), cnt AS (
  SELECT run_id, sum(label) AS npos, sum(1 - label) AS nneg,
         avg(power(prob_raw - label, 2)) AS brier
  FROM h GROUP BY ALL
)
SELECT c.run_id, CASE WHEN npos > 0 AND nneg > 0 THEN u / (npos * nneg) END AS auc, brier
FROM cnt c LEFT JOIN pairs USING (run_id)
"""

CALIBRATION_CURVE_SQL = """
SELECT run_id,
       CAST((prob_cal > 0.1)::INT + (prob_cal > 0.2)::INT + (prob_cal > 0.3)::INT
            + (prob_cal > 0.4)::INT + (prob_cal > 0.5)::INT + (prob_cal > 0.6)::INT
            + (prob_cal > 0.7)::INT + (prob_cal > 0.8)::INT + (prob_cal > 0.9)::INT AS INT) AS bin,
       count(*) AS n, avg(prob_cal) AS prob_pred, avg(label) AS prob_true
FROM model_scores WHERE split = 'holdout' AND prob_cal IS NOT NULL
GROUP BY ALL
"""

SENSITIVITY_SWEEP_SQL = """
WITH g AS (SELECT CAST(i AS INT) AS i, i * (1.0::DOUBLE / 199) AS threshold FROM range(200) t(i)),
runs AS (SELECT DISTINCT run_id FROM model_scores WHERE split = 'holdout'),
pos AS (SELECT run_id, prob_cal FROM model_scores WHERE split = 'holdout' AND label = 1)
SELECT r.run_id, g.i, g.threshold,
       CAST(count(p.run_id) FILTER (WHERE p.prob_cal >= g.threshold) AS BIGINT) AS tp,
       CAST(count(p.run_id) FILTER (WHERE p.prob_cal IS NULL OR p.prob_cal < g.threshold)
            AS BIGINT) AS fn,
       count(p.run_id) FILTER (WHERE p.prob_cal >= g.threshold)
         / (count(p.run_id) + 1e-9) AS sensitivity
FROM runs r CROSS JOIN g LEFT JOIN pos p ON p.run_id = r.run_id
GROUP BY ALL
"""

SELECT_THRESHOLD_SQL = f"""
WITH s AS ({SENSITIVITY_SWEEP_SQL})
SELECT run_id,
       coalesce(min(threshold) FILTER (WHERE sensitivity < 0.9), 1.0) AS first_failing,
       coalesce(max(threshold) FILTER (WHERE sensitivity >= 0.9), 0.0) AS last_passing
FROM s GROUP BY ALL
"""

CLASSIFY_SQL = f"""
WITH t AS ({SELECT_THRESHOLD_SQL})
SELECT m.score_id, m.run_id,
       CASE WHEN m.prob_cal >= t.last_passing THEN 1 ELSE 0 END AS risk_class,
       CASE WHEN m.prob_cal >= t.last_passing THEN 'high risk' ELSE 'low risk' END AS risk_label
FROM model_scores m LEFT JOIN t USING (run_id)
WHERE m.split = 'holdout'
"""

RISK_BAND_SQL = """
SELECT score_id, CASE WHEN prob_cal >= 0.6 THEN 'high' WHEN prob_cal >= 0.4 THEN 'intermediate'
                      ELSE 'low' END AS risk_band
FROM model_scores WHERE split = 'holdout'
"""

CARE_PLAN_SQL = f"""
WITH b AS ({RISK_BAND_SQL})
SELECT score_id, risk_band,
       CASE risk_band WHEN 'high' THEN 3 WHEN 'intermediate' THEN 6 ELSE 12 END AS review_months,
       risk_band = 'high' AS urgent_referral, risk_band = 'high' AS tumour_board,
       risk_band = 'intermediate' AS specialist_follow_up, 5 AS n_tests
FROM b
"""

FORMAT_RISK_SQL = """
SELECT score_id, printf('%.1f', 100 * prob_raw) || '%' AS pct_text,
       CAST(floor(100 * prob_raw) AS INT) AS score_0_100
FROM model_scores
"""

MODEL_REPORT_SQL = f"""
WITH h AS (SELECT * FROM model_scores WHERE split = 'holdout'),
m AS ({HOLDOUT_METRICS_SQL}),
s AS ({SENSITIVITY_SWEEP_SQL}),
t AS (
  SELECT run_id, coalesce(max(threshold) FILTER (WHERE sensitivity >= 0.9), 0.0) AS threshold
  FROM s GROUP BY ALL
)
SELECT h.run_id, count(*) AS n_test, CAST(sum(h.label) AS BIGINT) AS n_pos,
       any_value(m.auc) AS test_auc, any_value(m.brier) AS test_brier,
       any_value(t.threshold) AS threshold,
       any_value((SELECT s.sensitivity FROM s WHERE s.run_id = h.run_id
                  AND s.threshold = t.threshold)) AS sensitivity
FROM h JOIN m USING (run_id) JOIN t USING (run_id)
GROUP BY h.run_id
"""

CV_REPORT_SQL = """
WITH p AS (
  SELECT run_id, repeat_no, fold, prob_raw, sum(label) AS pos, sum(1 - label) AS neg,
         sum(power(prob_raw - label, 2)) AS se, count(*) AS cnt
  FROM model_scores WHERE split = 'validation' GROUP BY ALL
), c AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, repeat_no, fold ORDER BY prob_raw
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM p
), fa AS (
  SELECT run_id, repeat_no, fold, sum(se) / sum(cnt) AS brier,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0
              THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
  FROM c GROUP BY ALL
), best AS (
  SELECT run_id, repeat_no, fold, arg_min(iteration, (val_logloss, iteration)) AS best_round
  FROM boost_rounds GROUP BY ALL
), trees AS (
  SELECT run_id, CAST(greatest(floor(avg(best_round)), 1) AS INT) AS n_trees FROM best GROUP BY ALL
)
SELECT run_id, count(*) AS n_folds, avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std,
       avg(brier) AS brier_mean, any_value(n_trees) AS n_trees
FROM fa JOIN trees USING (run_id) GROUP BY run_id
"""

AUC_BY_CENTRE_SQL = """
WITH c AS (SELECT DISTINCT record_id, centro FROM case_records),
h AS (SELECT m.run_id, c.centro, m.label, m.prob_raw
      FROM model_scores m JOIN c USING (record_id) WHERE m.split = 'holdout'),
p AS (SELECT run_id, centro, prob_raw, sum(label) AS pos, sum(1 - label) AS neg
      FROM h GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id, centro ORDER BY prob_raw
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM p)
SELECT run_id, centro, CAST(sum(pos) + sum(neg) AS BIGINT) AS n, CAST(sum(pos) AS BIGINT) AS n_pos,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM r GROUP BY ALL
"""

EARLY_STOPPING_SQL = """
WITH m AS (
  SELECT *, min(val_logloss) OVER (PARTITION BY run_id, repeat_no, fold ORDER BY iteration
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_min
  FROM boost_rounds
), i AS (
  SELECT *, prior_min IS NULL OR val_logloss < prior_min AS improves FROM m
), l AS (
  SELECT *, max(CASE WHEN improves THEN iteration END) OVER (
              PARTITION BY run_id, repeat_no, fold ORDER BY iteration
              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS last_imp
  FROM i
), s AS (
  SELECT run_id, repeat_no, fold, count(*) AS n_rounds,
         min(iteration) FILTER (WHERE iteration - last_imp >= 50) AS stop_iteration
  FROM l GROUP BY ALL
), b AS (
  SELECT l.run_id, l.repeat_no, l.fold, max(l.iteration) AS best_iteration
  FROM l JOIN s USING (run_id, repeat_no, fold)
  WHERE l.improves AND (s.stop_iteration IS NULL OR l.iteration <= s.stop_iteration)
  GROUP BY ALL
)
SELECT s.run_id, s.repeat_no, s.fold, s.n_rounds, CAST(b.best_iteration AS INT) AS best_iteration,
       r.val_logloss AS best_logloss, CAST(s.stop_iteration AS INT) AS stop_iteration
FROM s JOIN b USING (run_id, repeat_no, fold)
JOIN boost_rounds r ON r.run_id = s.run_id AND r.repeat_no = s.repeat_no AND r.fold = s.fold
     AND r.iteration = b.best_iteration
"""

FOLD_LOSS_CURVE_SQL = """
SELECT run_id, iteration, count(*) AS n_folds, avg(val_logloss) AS mean_logloss,
       min(val_logloss) AS min_logloss
FROM boost_rounds GROUP BY ALL
"""

ISOTONIC_FIT_SQL = """
WITH p AS (
  SELECT run_id, prob_raw AS score, count(*) AS n, sum(label) AS ysum
  FROM model_scores WHERE split = 'validation' AND repeat_no = 0 GROUP BY ALL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY score) AS pos FROM p
), c AS (
  SELECT *, sum(n) OVER w AS cn, sum(ysum) OVER w AS cy FROM r
  WINDOW w AS (PARTITION BY run_id ORDER BY pos)
), blocks AS (
  SELECT a.run_id, a.pos AS a, b.pos AS b,
         (b.cy - a.cy + a.ysum) / (b.cn - a.cn + a.n) AS mean
  FROM c a JOIN c b ON a.run_id = b.run_id AND a.pos <= b.pos
), mins AS (
  SELECT blocks.run_id, r.pos AS i, blocks.a, min(mean) AS m
  FROM blocks JOIN r ON r.run_id = blocks.run_id AND blocks.a <= r.pos AND blocks.b >= r.pos
  GROUP BY ALL
)
SELECT r.run_id, r.score, r.n, max(m) AS fitted
FROM mins JOIN r ON r.run_id = mins.run_id AND r.pos = mins.i
GROUP BY ALL
"""
