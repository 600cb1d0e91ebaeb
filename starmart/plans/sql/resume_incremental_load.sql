WITH runs AS (
    SELECT run_no, lag(watermark) OVER (ORDER BY run_no) AS watermark_before, watermark AS watermark_after
    FROM (${incremental_runs})
), lines AS (
    SELECT run_no AS seen_in, amount, watermark_before IS NULL OR purchase > watermark_before AS loads
    FROM (${lines_by_arrival})
)
SELECT
    runs.*,
    count(*) FILTER (loads AND seen_in = run_no) AS lines_added,
    coalesce(sum(amount) FILTER (loads AND seen_in = run_no), 0)::DECIMAL(28, 2) AS revenue_added,
    count(*) FILTER (loads) AS fact_lines,
    count(*) FILTER (NOT loads) AS lines_missed
FROM runs LEFT JOIN lines ON seen_in <= run_no
WHERE run_no > 0
GROUP BY ALL
