SELECT
    task_id,
    chain,
    count(*) FILTER (warmup) AS n_warmup,
    count(*) FILTER (NOT warmup) AS n_steps,
    avg(accept_stat) FILTER (NOT warmup AND NOT isnan(accept_stat)) AS mean_accept_stat,
    avg(divergent::INT) FILTER (NOT warmup) AS p_divergent,
    avg((treedepth >= sampler_opts.max_treedepth)::INT) FILTER (NOT warmup) AS p_max_treedepth,
    coalesce(mean_accept_stat < 0.1 OR p_divergent > 0.0075 OR p_max_treedepth > 0.05, false)
        AS alert
FROM sampler_steps LEFT JOIN task_configs USING (task_id)
GROUP BY task_id, chain
