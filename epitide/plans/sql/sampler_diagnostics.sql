WITH steps AS (
    SELECT s.*, treedepth >= sampler_opts.max_treedepth AS saturated
    FROM sampler_steps s JOIN task_configs USING (task_id)
    WHERE NOT warmup
),
chains AS (
    SELECT task_id, chain, avg(accept_stat) FILTER (NOT isnan(accept_stat)) AS accepted
    FROM steps
    GROUP BY task_id, chain
)
SELECT
    task_id,
    count(*) AS n_steps,
    count(DISTINCT chain) AS n_chains,
    (SELECT avg(accepted) FROM chains WHERE chains.task_id = steps.task_id) AS mean_accept_stat,
    count(*) FILTER (divergent) AS n_divergent,
    avg(divergent::INT) AS p_divergent,
    avg(saturated::INT) AS p_max_treedepth
FROM steps
GROUP BY task_id
