WITH lines AS (SELECT * FROM cleaned_feed), mart AS (${plans.mart_of_lines})
SELECT *, EXISTS (
    SELECT 1 FROM cleaned_feed feed
    WHERE loaded_at = (SELECT max(loaded_at) FROM cleaned_feed)
        AND date_trunc('month', feed.order_date) IS NOT DISTINCT FROM mart.month
) AS refreshed
FROM mart
