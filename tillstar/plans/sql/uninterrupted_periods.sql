WITH versions AS (FROM history WHERE valid_to IS NULL OR valid_from < valid_to),
starts AS (
    SELECT DISTINCT own.*,
        if(later.valid_from = own.valid_from, own.valid_from, later.valid_to) AS resumed
    FROM versions own JOIN versions later USING (version_key)
    WHERE later.valid_from >= own.valid_from
)
SELECT * EXCLUDE (version_key, resumed) REPLACE (
    resumed AS valid_from,
    least(own.valid_to, (
        SELECT min(later.valid_from) FROM versions later
        WHERE later.version_key = own.version_key AND later.valid_from > own.resumed
    )) AS valid_to
)
FROM starts own
WHERE resumed < coalesce(own.valid_to, 'infinity') AND NOT EXISTS (
    FROM versions later
    WHERE later.version_key = own.version_key AND later.valid_from > own.valid_from
        AND later.valid_from <= resumed AND resumed < coalesce(later.valid_to, 'infinity')
)
