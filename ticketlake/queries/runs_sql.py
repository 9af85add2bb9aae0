"""DuckDB SQL equivalents of :mod:`ticketlake.queries.runs`."""

from ticketlake.queries import shared_sql as shared

STAGE_RUNS = """
    SELECT job_namespace, job_name, run_id,
           min(event_time) FILTER (event_type = 'START') AS started_at,
           max(event_time) FILTER (event_type != 'START') AS ended_at,
           CASE WHEN bool_or(event_type = 'FAIL') THEN 'FAIL'
                WHEN bool_or(event_type = 'COMPLETE') THEN 'COMPLETE' ELSE 'OPEN' END AS status,
           IF(ended_at >= started_at, epoch_us(ended_at) - epoch_us(started_at), NULL) AS duration_us
    FROM stage_events WHERE event_type IN ('START', 'COMPLETE', 'FAIL') GROUP BY job_namespace, job_name, run_id"""

DAILY_HEALTH = f"""
    SELECT * EXCLUDE (took), failed / nullif(completed + failed, 0) AS failure_rate,
           took[(len(took) + 1) // 2] AS median_us, took[(95 * len(took) + 99) // 100] AS p95_us
    FROM (SELECT job_name, {shared.utc_day("coalesce(started_at, ended_at)")} AS day, count(*) AS runs,
                 count(*) FILTER (status = 'COMPLETE') AS completed, count(*) FILTER (status = 'FAIL') AS failed,
                 count(*) FILTER (status = 'OPEN') AS still_open,
                 list_sort(list(duration_us) FILTER (status = 'COMPLETE' AND duration_us IS NOT NULL)) AS took
          FROM ({STAGE_RUNS}) GROUP BY 1, 2)"""

OUTAGES = f"""
    WITH ended AS (
        SELECT *, lead(ended_at) OVER stage AS next_ended_at, row_number() OVER stage AS place,
               row_number() OVER (PARTITION BY job_namespace, job_name, status ORDER BY ended_at, run_id) AS among_alike
        FROM ({STAGE_RUNS}) WHERE status != 'OPEN'
        WINDOW stage AS (PARTITION BY job_namespace, job_name ORDER BY ended_at, run_id))
    SELECT job_namespace, job_name, first(run_id ORDER BY place) AS first_run_id, count(*) AS failures,
           min(ended_at) AS first_failed_at, max(ended_at) AS last_failed_at,
           last(next_ended_at ORDER BY place) AS recovered_at,
           epoch_us(recovered_at) - epoch_us(first_failed_at) AS recovery_us
    FROM ended WHERE status = 'FAIL' GROUP BY job_namespace, job_name, place - among_alike"""

GATE_BYPASSES = f"""
    WITH runs AS ({STAGE_RUNS}),
    gates AS (SELECT * FROM runs WHERE job_name = 'silver_merge' AND ended_at IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY job_namespace, ended_at ORDER BY run_id DESC) = 1),
    guarded AS (SELECT * FROM runs WHERE job_name IN ('gold_merge', 'vector_index_build') AND started_at IS NOT NULL)
    SELECT guarded.job_namespace, guarded.job_name, guarded.run_id, guarded.started_at,
           IF(gates.run_id IS NULL, 'no_gate', 'gate_failed') AS finding,
           gates.run_id AS gate_run_id, gates.ended_at AS gate_ended_at
    FROM guarded ASOF LEFT JOIN gates
        ON guarded.job_namespace = gates.job_namespace AND guarded.started_at >= gates.ended_at
    WHERE gates.status IS DISTINCT FROM 'COMPLETE'"""

INDEX_FRESHNESS = f"""
    WITH builds AS (
        SELECT *, lag(ended_at) OVER (PARTITION BY job_namespace ORDER BY ended_at) AS previous,
               epoch_us(ended_at) - epoch_us(previous) AS wait
        FROM ({STAGE_RUNS}) WHERE job_name = 'vector_index_build' AND status = 'COMPLETE')
    SELECT job_namespace, count(*) AS builds, max(ended_at) AS last_built_at, max(wait) AS longest_wait_us,
           first(previous ORDER BY wait DESC NULLS LAST, previous DESC) AS longest_wait_from
    FROM builds GROUP BY job_namespace"""
