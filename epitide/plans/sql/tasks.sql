-- The tasks that are modelled: the registered ones, unless a statement puts others in their place.
SELECT * FROM task_configs
