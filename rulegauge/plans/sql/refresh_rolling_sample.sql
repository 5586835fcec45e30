-- A sample stays unless a later run's year, month and day each reach its own.
WITH runs AS (SELECT DATE '2024-03-25' + n::INT AS run_date FROM range(14) t(n))
SELECT * EXCLUDE (hit_date, run_date)
FROM samples_by_run s JOIN runs USING (run_date)
WHERE NOT EXISTS (
    FROM runs later
    WHERE later.run_date > s.run_date AND year(later.run_date) >= year(hit_date)
        AND month(later.run_date) >= month(hit_date) AND day(later.run_date) >= day(hit_date)
)
