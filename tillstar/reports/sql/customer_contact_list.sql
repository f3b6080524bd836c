SELECT
  customer_id,
  customer_last_name
    || CASE WHEN customer_first_name IN ('', 'unknown') THEN '' ELSE ', ' || customer_first_name[1] || '.' END
    AS display_name,
  nullif(lower(regexp_extract(customer_email, '^[^@]+@([^@]+)$', 1)), '') AS email_domain,
  customer_email[1] || '***@' || email_domain AS masked_email,
  nullif(regexp_extract(regexp_replace(customer_phone, '\D', '', 'g'), '\d{4}$'), '') AS phone_last4
FROM dim_customers
