WITH RECURSIVE contacts AS (
  SELECT customer_id, 'email ' || customer_email AS contact FROM dim_customers WHERE customer_email <> ''
  UNION ALL
  SELECT customer_id, 'phone ' || regexp_replace(customer_phone, '\D', '', 'g')
  FROM dim_customers WHERE regexp_matches(customer_phone, '[1-9]')
), reachable(customer_id, other_id) AS (
  SELECT customer_id, customer_id FROM dim_customers
  UNION
  SELECT reachable.customer_id, theirs.customer_id
  FROM reachable JOIN contacts ours ON ours.customer_id = other_id JOIN contacts theirs USING (contact)
)
SELECT customer_id, min(other_id) AS household_id, count(*) AS household_size FROM reachable GROUP BY customer_id
