-- Latest revision of every expense line: per key (transaction_id, expense_category, category, expense_type) the row sorting last by
-- country_name, parent_name, user_id, version ascending with nulls last; full ties keep the greatest remaining values.
SELECT *
FROM (
SELECT country_name,
       parent_name,
       user_type,
       user_region,
       user_name,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       expense_category,
       business_category,
       product_category AS category,
       expense_type,
       transaction_date,
       coalesce(CAST(transaction_id AS VARCHAR), 'None') AS transaction_id,
       total_amount AS expenditure,
       version,
       currency_exchange_rate,
       user_type AS market_type,
       'Expense' AS transaction_category
FROM expense_txn
) AS lines
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, expense_category, category, expense_type
    ORDER BY country_name DESC NULLS FIRST,
        parent_name DESC NULLS FIRST,
        user_id DESC NULLS FIRST,
        version DESC NULLS FIRST,
        user_type DESC NULLS FIRST,
        user_region DESC NULLS FIRST,
        user_name DESC NULLS FIRST,
        business_category DESC NULLS FIRST,
        transaction_date DESC NULLS FIRST,
        expenditure DESC NULLS FIRST,
        currency_exchange_rate DESC NULLS FIRST,
        market_type DESC NULLS FIRST,
        transaction_category DESC NULLS FIRST) = 1
