-- uses: tasks, listed_days, task_case_series, apply_point_exclusions
WITH counted AS (
    SELECT
        task_id,
        job_id,
        (SELECT count(*) FROM listed_days l WHERE l.task_id = t.task_id) AS n_listed,
        (SELECT count(*) FROM apply_point_exclusions a WHERE a.task_id = t.task_id AND excluded)
            AS n_applied,
        (SELECT count(*) - count(confirm) FROM apply_point_exclusions a WHERE a.task_id = t.task_id)
            AS n_null,
        (
            SELECT coalesce(sum(confirm), 0)::BIGINT
            FROM task_case_series s JOIN listed_days USING (task_id, reference_date)
            WHERE s.task_id = t.task_id
        ) AS visits_removed
    FROM tasks t
    WHERE exclusions.path IS NOT NULL
)
SELECT
    task_id, job_id, n_listed, n_applied, n_listed - n_applied AS n_unmatched, n_null,
    visits_removed
FROM counted
