-- Each line with the first run that sees it and the watermark before that run.
SELECT l.*, earlier.run_no + 1 AS run_no, earlier.watermark AS watermark_before
FROM (${keyed_lines}) l JOIN (${incremental_runs}) earlier ON arrived_at >= cutoff
QUALIFY earlier.run_no = max(earlier.run_no) OVER (PARTITION BY order_id, order_item_id)
