WITH rejects AS MATERIALIZED (${quality.quarantine_rejects}), sizes AS (
    SELECT coalesce(sum(copies), 0) AS arrived, arrived - count(*) AS repeats
    FROM (${plans.dedupe_exact})
), stages (stage_no, stage, dropped) AS (
    SELECT 1, 'exact_duplicates', repeats FROM sizes
    UNION ALL
    SELECT 2, 'key_duplicates', count(*) - (SELECT repeats FROM sizes)
    FROM rejects WHERE reject_reason = 'duplicate'
    UNION ALL
    SELECT number, name, (SELECT count(*) FROM rejects WHERE reject_reason = name)
    FROM (VALUES (3, 'null_required'), (4, 'blank_required'), (5, 'bad_order_id'),
        (6, 'total_mismatch')) AS defects (number, name)
)
SELECT stage_no, stage, (remaining + dropped)::BIGINT AS rows_in, remaining::BIGINT AS rows_out
FROM (
    SELECT *, (SELECT arrived FROM sizes) - sum(dropped) OVER (ORDER BY stage_no) AS remaining
    FROM stages
)
