"""DuckDB SQL that reproduces the results of `tuneloom.queries.training_logs`."""

from tuneloom.queries.common_sql import LOG_POINTS_CTES, box

#: Defines `status`: each run's early stopping step and the best evaluation before it.
RUN_STATUS_CTES = f"""{LOG_POINTS_CTES},
judged AS (
    SELECT *, isfinite(eval_loss) AND eval_loss < coalesce(min(eval_loss) FILTER (isfinite(eval_loss)) OVER (
        PARTITION BY run_id ORDER BY step ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 'inf') AS improves
    FROM evals),
streaks AS (
    SELECT *, count(*) FILTER (NOT improves) OVER (PARTITION BY run_id ORDER BY step ROWS 2 PRECEDING) = 3 AS stops
    FROM judged),
stopped AS (
    SELECT *, min(step) FILTER (stops) OVER (PARTITION BY run_id) AS stop_step,
        coalesce(step <= stop_step, true) AS used
    FROM streaks),
status AS (
    SELECT run_id, count(*) AS n_evals, stop_step, count(*) FILTER (used) AS n_evals_used,
        max(step) FILTER (used AND improves) AS best_step, min(eval_loss) FILTER (used AND improves) AS best_eval_loss
    FROM stopped GROUP BY run_id, stop_step)"""

TRAINING_METRICS_REPORT = """
SELECT log_id, run_id, CASE WHEN eval_loss IS NULL THEN 'train' ELSE 'eval' END AS series,
    row_number() OVER (PARTITION BY run_id, eval_loss IS NULL ORDER BY step, log_id) AS point_no,
    step, coalesce(eval_loss, loss) AS value
FROM train_log WHERE loss IS NOT NULL OR eval_loss IS NOT NULL
"""

TRAIN_LOSS_SERIES = "SELECT log_id, run_id, step, loss FROM train_log WHERE loss IS NOT NULL AND eval_loss IS NULL"

EVAL_LOSS_SERIES = (
    "SELECT log_id, run_id, step, eval_loss FROM train_log WHERE eval_loss IS NOT NULL"
)

LOSS_CURVES = f"""
WITH {LOG_POINTS_CTES} SELECT run_id, step, loss AS train_loss, eval_loss FROM points FULL JOIN evals USING (run_id, step)
"""

BEST_CHECKPOINT = f"""
WITH {LOG_POINTS_CTES}
SELECT run_id, count(*) AS n_evals, first(step ORDER BY eval_loss, step) FILTER (isfinite(eval_loss)) AS best_step,
    min(eval_loss) FILTER (isfinite(eval_loss)) AS best_eval_loss
FROM evals GROUP BY run_id
"""

EARLY_STOP_STEP = (
    f"WITH {RUN_STATUS_CTES} SELECT run_id, stop_step, n_evals_used FROM status"
)

#: Replays each run's checkpoint saves in order with a recursive CTE.
PRUNE_CHECKPOINTS = f"""
WITH RECURSIVE {LOG_POINTS_CTES},
saves AS (
    SELECT run_id, step, eval_loss, row_number() OVER so_far AS number,
        (min({{'loss': eval_loss, 'step': step}}) FILTER (isfinite(eval_loss)) OVER so_far).step AS best_step
    FROM (SELECT DISTINCT run_id, step FROM train_log WHERE step > 0 AND step % 50 = 0)
    LEFT JOIN evals USING (run_id, step) WINDOW so_far AS (PARTITION BY run_id ORDER BY step)),
replay AS (
    SELECT run_id, number, step, NULL::BIGINT AS also_held, NULL::BIGINT AS deleted FROM saves WHERE number = 1
    UNION ALL
    SELECT saves.run_id, saves.number, saves.step,
        CASE WHEN also_held = best_step THEN also_held ELSE replay.step END,
        CASE WHEN also_held = best_step THEN replay.step ELSE also_held END
    FROM replay JOIN saves ON saves.run_id = replay.run_id AND saves.number = replay.number + 1)
SELECT saves.run_id, saves.step, eval_loss, best_step, replay.step AS deleted_at_step
FROM saves LEFT JOIN replay ON replay.run_id = saves.run_id AND replay.deleted = saves.step
"""

RUN_SUMMARY = f"""
WITH {RUN_STATUS_CTES}
SELECT run_id, recipe, stop_step, best_step AS restored_step, best_eval_loss AS restored_eval_loss,
    last_step, last_train_loss, coalesce(last_step - stop_step, 0) AS steps_saved
FROM training_runs LEFT JOIN status USING (run_id)
LEFT JOIN (SELECT run_id, max(step) AS last_step FROM train_log GROUP BY run_id) USING (run_id)
LEFT JOIN (SELECT run_id, last(loss ORDER BY step) AS last_train_loss FROM points GROUP BY run_id) USING (run_id)
"""

TRAIN_EVAL_GAP = f"""
WITH {LOG_POINTS_CTES}
SELECT e.run_id, e.step, eval_loss, p.step AS train_step, loss AS train_loss,
    CASE WHEN isfinite(eval_loss) AND isfinite(loss) THEN eval_loss - loss END AS gap
FROM evals e ASOF LEFT JOIN points p ON e.run_id = p.run_id AND e.step >= p.step
"""

RUN_LEADERBOARD = f"""
SELECT run_id, recipe, base_model, learning_rate, best_step, best_eval_loss,
    row_number() OVER rivals AS place, best_eval_loss - first_value(best_eval_loss) OVER rivals AS behind
FROM training_runs JOIN ({BEST_CHECKPOINT}) USING (run_id) WHERE best_step IS NOT NULL
WINDOW rivals AS (PARTITION BY recipe, base_model ORDER BY best_eval_loss, best_step, run_id)
"""

LOSS_SPIKES = f"""
WITH {LOG_POINTS_CTES},
rises AS (
    SELECT *, loss - lag(loss) OVER (PARTITION BY run_id ORDER BY step) AS rise FROM points WHERE isfinite(loss)),
boxes AS (SELECT run_id, {box("rise")} FROM rises GROUP BY run_id)
SELECT rises.*, 'jump' AS kind FROM rises JOIN boxes USING (run_id) WHERE rise - upper_fence > 1e-9
UNION ALL SELECT *, NULL, 'not_finite' FROM points WHERE NOT isfinite(loss)
"""

#: The values whose quartiles `approx_loss_bands` estimates.
RECIPE_LOSSES = f"""
WITH {LOG_POINTS_CTES} SELECT recipe, step, loss AS value FROM points JOIN training_runs USING (run_id) WHERE isfinite(loss)
"""

READ_TRAINER_STATES = """
WITH documents AS (SELECT *, try_cast(state_json AS JSON) AS state FROM trainer_states),
histories AS (
    SELECT *, json_extract(state, '$.log_history[*]') AS history
    FROM documents WHERE json_type(state, '$.log_history') = 'ARRAY'),
newest AS (
    SELECT * FROM histories
    WHERE len(list_filter(history, lambda entry: json_type(entry, '$.step') IN ('BIGINT', 'UBIGINT')
        AND coalesce(json_type(entry, '$.loss'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
        AND coalesce(json_type(entry, '$.eval_loss'), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'))
    ) = len(history)
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY saved_at DESC, state_id DESC) = 1)
SELECT run_id, (place - 1)::INT AS entry_no, state_id, (entry ->> 'step')::BIGINT AS step,
    (entry ->> 'loss')::DOUBLE AS loss, (entry ->> 'eval_loss')::DOUBLE AS eval_loss
FROM (SELECT run_id, state_id, unnest(history) AS entry, generate_subscripts(history, 1) AS place FROM newest)
"""

MERGE_TRAIN_LOG = f"""
WITH stored AS ({LOSS_CURVES}),
recovered AS (
    SELECT run_id, step, last(loss ORDER BY entry_no) FILTER (eval_loss IS NULL) AS new_train_loss,
        last(eval_loss ORDER BY entry_no) FILTER (eval_loss IS NOT NULL) AS new_eval_loss
    FROM ({READ_TRAINER_STATES}) WHERE loss IS NOT NULL OR eval_loss IS NOT NULL GROUP BY run_id, step)
SELECT run_id, step, coalesce(new_train_loss, train_loss) AS train_loss,
    coalesce(new_eval_loss, eval_loss) AS eval_loss,
    CASE WHEN recovered.step IS NULL THEN 'log' WHEN stored.step IS NULL THEN 'state' ELSE 'both' END AS origin
FROM stored FULL JOIN recovered USING (run_id, step)
"""
