-- Runs 0 to 5 with the watermark after each, which is the latest purchase among the lines then visible.
SELECT run_no, cutoff, (SELECT max(purchase) FROM (${order_lines}) WHERE arrived_at < cutoff) AS watermark
FROM (VALUES
    (0, TIMESTAMP '-infinity'), (1, '2023-01-01'), (2, '2023-07-01'), (3, '2024-01-01'),
    (4, 'infinity'), (5, 'infinity')
) runs(run_no, cutoff)
