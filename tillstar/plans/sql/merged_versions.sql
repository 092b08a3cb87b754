-- Merges the relations history (id, state, scope, valid_from, valid_to) and batch (id, state).
-- The relation covered lists the scopes for which the batch is complete.
SELECT unnest(state), valid_from,
    CASE WHEN valid_to IS NULL
        AND NOT EXISTS (FROM batch WHERE batch.state IS NOT DISTINCT FROM history.state)
        AND (id IN (SELECT id FROM batch) OR scope IN (FROM covered))
    THEN (SELECT max(loaded_at) FROM cleaned_feed) ELSE valid_to END AS valid_to
FROM history
UNION ALL
SELECT unnest(state), (SELECT max(loaded_at) FROM cleaned_feed), NULL
FROM batch
WHERE NOT EXISTS (
    FROM history WHERE valid_to IS NULL AND history.state IS NOT DISTINCT FROM batch.state
)
