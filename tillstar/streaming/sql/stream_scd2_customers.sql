WITH history AS (
    SELECT customer_id AS id, valid_from, valid_to,
        struct_pack(*COLUMNS(* EXCLUDE (valid_from, valid_to))) AS state
    FROM stored_customers
), batches AS (
    SELECT DISTINCT ON (customer_id, loaded_at) customer_id AS id, loaded_at,
        struct_pack(${plans.customer_columns}) AS state
    FROM (
        SELECT *, date_trunc('month', customer_since)::DATE AS customer_since_month
        FROM cleaned_feed
    )
    WHERE customer_id IS NOT NULL ORDER BY row_id DESC
)
${plans.replayed_versions}
