-- Latest revision of every sale line: per key (transaction_id, category, product) the row sorting last by
-- country_name, parent_name, user_id, version ascending with nulls last; full ties keep the greatest remaining values.
SELECT *
FROM (
SELECT country_name,
       parent_name,
       user_type,
       user_region,
       user_name,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       market_type,
       business_category,
       category,
       product,
       transaction_date,
       coalesce(CAST(transaction_id AS VARCHAR), 'None') AS transaction_id,
       coalesce(CAST(customer_id AS VARCHAR), 'None') AS customer_id,
       customer_name,
       coalesce(CAST(customer_mobile AS VARCHAR), 'None') AS customer_mobile,
       customer_gender,
       product_amount,
       net_amount AS revenue,
       due_amount,
       cogs_amount,
       version,
       currency_exchange_rate,
       'Sale' AS transaction_category
FROM sale_txn
) AS lines
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, category, product
    ORDER BY country_name DESC NULLS FIRST,
        parent_name DESC NULLS FIRST,
        user_id DESC NULLS FIRST,
        version DESC NULLS FIRST,
        user_type DESC NULLS FIRST,
        user_region DESC NULLS FIRST,
        user_name DESC NULLS FIRST,
        market_type DESC NULLS FIRST,
        business_category DESC NULLS FIRST,
        transaction_date DESC NULLS FIRST,
        customer_id DESC NULLS FIRST,
        customer_name DESC NULLS FIRST,
        customer_mobile DESC NULLS FIRST,
        customer_gender DESC NULLS FIRST,
        product_amount DESC NULLS FIRST,
        revenue DESC NULLS FIRST,
        due_amount DESC NULLS FIRST,
        cogs_amount DESC NULLS FIRST,
        currency_exchange_rate DESC NULLS FIRST,
        transaction_category DESC NULLS FIRST) = 1
