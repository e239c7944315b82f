-- The lines of outlier files: the registered ones, unless a statement puts others in their place.
SELECT * FROM point_exclusions
