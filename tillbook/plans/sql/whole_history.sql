-- with: fact
SELECT 'infinity'::DATE AS cutoff, * FROM fact
