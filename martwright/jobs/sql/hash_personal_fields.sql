-- Fingerprints of each customer's id and names.
SELECT
    id AS customer_id, md5(id::VARCHAR) AS id_hash,
    md5(first_name) AS first_name_hash, md5(last_name) AS last_name_hash
FROM raw_customers
