-- Replays the relation batches (id, state, loaded_at) on history (id, state, valid_from, valid_to).
SELECT unnest(state), valid_from, coalesce(valid_to, (
    SELECT min(loaded_at) FROM batches later
    WHERE later.id = version.id AND later.state IS DISTINCT FROM version.state
        AND (version.stored OR later.loaded_at > version.valid_from)
)) AS valid_to
FROM (
    SELECT id, state, valid_from, valid_to, true AS stored FROM history
    UNION ALL
    SELECT id, state, loaded_at, NULL, false
    FROM (SELECT *, lag(state) OVER (PARTITION BY id ORDER BY loaded_at) AS prior FROM batches) batch
    WHERE CASE WHEN prior IS NULL
        THEN NOT EXISTS (
            FROM history WHERE valid_to IS NULL AND history.state IS NOT DISTINCT FROM batch.state)
        ELSE prior IS DISTINCT FROM state END
) version
