SELECT 'customer_key' AS column_name, 1 AS ordinal_position, 'bigint' AS data_type,
       CAST(count(*) - count(customer_key) AS BIGINT) AS null_count,
       CAST(count(DISTINCT customer_key) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'customer_id' AS column_name, 2 AS ordinal_position, 'bigint' AS data_type,
       CAST(count(*) - count(customer_id) AS BIGINT) AS null_count,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'customer_number' AS column_name, 3 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(customer_number) AS BIGINT) AS null_count,
       CAST(count(DISTINCT customer_number) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'first_name' AS column_name, 4 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(first_name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'last_name' AS column_name, 5 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(last_name) AS BIGINT) AS null_count,
       CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'country' AS column_name, 6 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(country) AS BIGINT) AS null_count,
       CAST(count(DISTINCT country) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'marital_status' AS column_name, 7 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(marital_status) AS BIGINT) AS null_count,
       CAST(count(DISTINCT marital_status) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'gender' AS column_name, 8 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(gender) AS BIGINT) AS null_count,
       CAST(count(DISTINCT gender) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'birthdate' AS column_name, 9 AS ordinal_position, 'date' AS data_type,
       CAST(count(*) - count(birthdate) AS BIGINT) AS null_count,
       CAST(count(DISTINCT birthdate) AS BIGINT) AS distinct_count FROM dim_customers
UNION ALL
SELECT 'create_date' AS column_name, 10 AS ordinal_position, 'string' AS data_type,
       CAST(count(*) - count(create_date) AS BIGINT) AS null_count,
       CAST(count(DISTINCT create_date) AS BIGINT) AS distinct_count FROM dim_customers
