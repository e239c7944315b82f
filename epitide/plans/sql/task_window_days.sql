-- Every day of every task's window.
-- uses: tasks
SELECT task_id, unnest(generate_series(min_reference_date, max_reference_date, INTERVAL 1 DAY))::DATE
    AS reference_date
FROM tasks
