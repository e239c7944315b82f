-- The rows of task_warnings without their free text.
-- uses: ready_tasks
WITH checks AS (
    SELECT
        task_id,
        unnest([
            'incomplete_return', 'gi_first_not_zero', 'right_trunc_too_long',
            'no_delay', 'no_right_truncation', 'no_exclusions'
        ]) AS finding,
        job_id,
        unnest([
            n_days <= max_reference_date - min_reference_date,
            interval_pmf[1] <> 0,
            len(truncation_pmf) > n_days,
            parameters.delay_interval.path IS NULL,
            parameters.right_truncation.path IS NULL,
            exclusions.path IS NULL
        ]) AS applies
    FROM ready_tasks
)
SELECT task_id, finding, job_id, if(starts_with(finding, 'no_'), 'info', 'warning') AS severity
FROM checks
WHERE applies
