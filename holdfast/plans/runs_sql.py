"""DuckDB SQL equivalents of the training run reports."""

_BEST_RUN_PER_TRAINING = """
SELECT * FROM model_runs WHERE accuracy > 0 AND NOT isnan(accuracy)
QUALIFY row_number() OVER (PARTITION BY training_id ORDER BY accuracy DESC, started_at, run_id) = 1
"""

BEST_RUNS = f"""
SELECT training_id, candidates, run_id, run_name, accuracy,
       [p.setting FOR p IN params IF p.param = 'n_estimators'][1] AS n_estimators,
       [p.setting FOR p IN params IF p.param = 'max_depth'][1] AS max_depth
FROM (SELECT training_id, count(*) AS candidates FROM model_runs GROUP BY training_id)
LEFT JOIN ({_BEST_RUN_PER_TRAINING}) USING (training_id)
"""

RUN_SUMMARY = """
SELECT experiment, count(*) AS runs, count(DISTINCT training_id) AS trainings,
       count(*) FILTER (NOT isnan(accuracy)) AS scored_runs,
       max(accuracy) FILTER (NOT isnan(accuracy)) AS best_accuracy
FROM model_runs
GROUP BY experiment
"""

PROMOTED_REGISTRY = f"""
WITH winners AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS n FROM ({_BEST_RUN_PER_TRAINING}))
SELECT model_version,
       if(EXISTS (FROM winners), nullif(model_alias, 'Production'), model_alias) AS model_alias,
       NULL::BIGINT AS run_id, NULL::DOUBLE AS accuracy
FROM model_versions
UNION ALL
SELECT n + (SELECT coalesce(max(model_version), 0) FROM model_versions),
       CASE WHEN n = max(n) OVER () THEN 'Production' END, run_id, accuracy
FROM winners
"""
