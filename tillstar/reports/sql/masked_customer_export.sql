SELECT customer_id, gender, customer_since_month,
    CASE WHEN regexp_full_match(zip, '[0-9]{5}') THEN zip[:3] END AS zip_area,
    sha256('demo-salt:' || nullif(social_security_number, '')) AS ssn_token,
    sha256('demo-salt:' || nullif(phone, '')) AS phone_token,
    sha256('demo-salt:' || nullif(lower(email), '')) AS email_token
FROM (${reports.current_customers})
