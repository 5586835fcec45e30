SELECT site_code, step AS from_step, to_step, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY site_code, step) AS probability,
    avg(gap) AS mean_gap_seconds
FROM (
    SELECT *, lead(step, 1, 'end') OVER one_ad AS to_step,
        date_sub('second', step_at, lead(step_at) OVER one_ad) AS gap
    FROM steps
    WINDOW one_ad AS (PARTITION BY ad_id, site_code ORDER BY step_at, step)
)
GROUP BY site_code, step, to_step
