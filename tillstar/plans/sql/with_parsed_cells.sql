-- A select list: all columns, plus parsed_<name> for each number and date among them.
*,
CASE WHEN regexp_full_match(COLUMNS('^(order_id|item_id|cust_id|year|ref_num)$'),
        ${plans.number_pattern})
    THEN TRY_CAST(trunc(TRY_CAST(
        trim(COLUMNS('^(order_id|item_id|cust_id|year|ref_num)$'), ' ') AS DECIMAL(38, 18)
    )) AS BIGINT)
END AS 'parsed_\0',
list_filter([
    TRY_CAST(regexp_extract(
        COLUMNS('^(qty_ordered|price|value|discount_amount|total|age|discount_percent)$'),
        '^' || ${plans.number_pattern} || '$'
    ) AS DOUBLE)
], lambda number: isfinite(number))[1] AS 'parsed_\0',
CAST(try_strptime(
    regexp_extract(COLUMNS('^(order_date|customer_since)$'), '^\d\d?/\d\d?/\d{4}$'), '%m/%d/%Y'
) AS DATE) AS 'parsed_\0'
