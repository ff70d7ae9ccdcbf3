-- Open payable amounts per hub by days past the due date, as of the last day of business (stray later dates left out),
-- over the latest revision of every line; USD rounded half-to-even to 4 dp and summed exactly.
WITH purchase_txn_lines AS (
    SELECT * FROM (SELECT country_name, parent_name, user_type, user_region, user_name, coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id, market_type, business_category, category, product, transaction_date, coalesce(CAST(transaction_id AS VARCHAR), 'None') AS transaction_id, coalesce(CAST(supplier_id AS VARCHAR), 'None') AS supplier_id, supplier_name, coalesce(CAST(supplier_mobile AS VARCHAR), 'None') AS supplier_mobile, supplier_gender, product_amount AS product_expenditure, net_amount AS expenditure, due_amount, version, currency_exchange_rate, 'Purchase' AS transaction_category, due_payable_date AS due_date FROM purchase_txn) AS l
    QUALIFY row_number() OVER (PARTITION BY transaction_id, category, product ORDER BY country_name DESC NULLS FIRST, parent_name DESC NULLS FIRST, user_id DESC NULLS FIRST, version DESC NULLS FIRST, user_type DESC NULLS FIRST, user_region DESC NULLS FIRST, user_name DESC NULLS FIRST, market_type DESC NULLS FIRST, business_category DESC NULLS FIRST, transaction_date DESC NULLS FIRST, supplier_id DESC NULLS FIRST, supplier_name DESC NULLS FIRST, supplier_mobile DESC NULLS FIRST, supplier_gender DESC NULLS FIRST, product_expenditure DESC NULLS FIRST, expenditure DESC NULLS FIRST, due_amount DESC NULLS FIRST, currency_exchange_rate DESC NULLS FIRST, transaction_category DESC NULLS FIRST, due_date DESC NULLS FIRST) = 1
),
machine_purchase_txn_lines AS (
    SELECT * FROM (SELECT country_name, parent_name, user_type, user_region, user_name, coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id, business_category, category, product, transaction_date, coalesce(CAST(transaction_id AS VARCHAR), 'None') AS transaction_id, coalesce(CAST(supplier_id AS VARCHAR), 'None') AS supplier_id, supplier_name, coalesce(CAST(supplier_mobile AS VARCHAR), 'None') AS supplier_mobile, supplier_gender, total_amount AS expenditure, due_amount, version, currency_exchange_rate, user_type AS market_type, 'Machinery Purchase' AS transaction_category, due_payable_date AS due_date FROM machine_purchase_txn) AS l
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY country_name DESC NULLS FIRST, parent_name DESC NULLS FIRST, user_id DESC NULLS FIRST, category DESC NULLS FIRST, product DESC NULLS FIRST, version DESC NULLS FIRST, user_type DESC NULLS FIRST, user_region DESC NULLS FIRST, user_name DESC NULLS FIRST, business_category DESC NULLS FIRST, transaction_date DESC NULLS FIRST, supplier_id DESC NULLS FIRST, supplier_name DESC NULLS FIRST, supplier_mobile DESC NULLS FIRST, supplier_gender DESC NULLS FIRST, expenditure DESC NULLS FIRST, due_amount DESC NULLS FIRST, currency_exchange_rate DESC NULLS FIRST, market_type DESC NULLS FIRST, transaction_category DESC NULLS FIRST, due_date DESC NULLS FIRST) = 1
),
as_of AS (
    SELECT max(d) AS d FROM (
        SELECT d, n, year_rows, year_days, max(year_rows) OVER () AS busiest FROM (
        SELECT d, n, sum(n) OVER year AS year_rows, count(*) OVER year AS year_days FROM (
            SELECT CAST(transaction_date AS DATE) AS d, count(*) AS n FROM (SELECT transaction_date FROM sale_txn UNION ALL SELECT transaction_date FROM machine_rent_txn UNION ALL SELECT transaction_date FROM purchase_txn UNION ALL SELECT transaction_date FROM machine_purchase_txn)
            WHERE transaction_date IS NOT NULL GROUP BY 1)
        WINDOW year AS (ORDER BY d RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND CURRENT ROW)))
    WHERE n * year_days >= 0.5 * year_rows AND year_rows >= 0.05 * busiest
),
open_lines AS (
    SELECT country_name, parent_name, user_id, due_date, due_amount, currency_exchange_rate FROM purchase_txn_lines
    UNION ALL
    SELECT country_name, parent_name, user_id, due_date, due_amount, currency_exchange_rate FROM machine_purchase_txn_lines
), aged AS (
    SELECT country_name, parent_name, user_id, 'payable' AS side,
           CASE WHEN date_diff('day', due_date, (SELECT d FROM as_of)) <= 0 THEN 'not_due'
                WHEN date_diff('day', due_date, (SELECT d FROM as_of)) <= 30 THEN '1-30'
                WHEN date_diff('day', due_date, (SELECT d FROM as_of)) <= 60 THEN '31-60'
                WHEN date_diff('day', due_date, (SELECT d FROM as_of)) <= 90 THEN '61-90'
                ELSE '90+' END AS bucket,
           round_even(CASE WHEN currency_exchange_rate <> 0 THEN due_amount / currency_exchange_rate END * 10000, 0) / 10000 AS due_usd
    FROM open_lines
    WHERE due_amount > 0 AND due_date IS NOT NULL
)
SELECT country_name, parent_name, user_id, side, bucket, count(*) AS open_lines,
       coalesce(sum(round_even(due_usd * 10000, 0)::BIGINT)::DOUBLE / 10000, 0) AS due_usd
FROM aged
GROUP BY ALL
