-- Latest revision of every machinery purchase line: per key (transaction_id) the row sorting last by
-- country_name, parent_name, user_id, category, product, version ascending with nulls last; full ties keep the greatest remaining values.
SELECT *
FROM (
SELECT country_name,
       parent_name,
       user_type,
       user_region,
       user_name,
       coalesce(CAST(user_id AS VARCHAR), 'None') AS user_id,
       business_category,
       category,
       product,
       transaction_date,
       coalesce(CAST(transaction_id AS VARCHAR), 'None') AS transaction_id,
       coalesce(CAST(supplier_id AS VARCHAR), 'None') AS supplier_id,
       supplier_name,
       coalesce(CAST(supplier_mobile AS VARCHAR), 'None') AS supplier_mobile,
       supplier_gender,
       total_amount AS expenditure,
       due_amount,
       version,
       currency_exchange_rate,
       user_type AS market_type,
       'Machinery Purchase' AS transaction_category
FROM machine_purchase_txn
) AS lines
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY country_name DESC NULLS FIRST,
        parent_name DESC NULLS FIRST,
        user_id DESC NULLS FIRST,
        category DESC NULLS FIRST,
        product DESC NULLS FIRST,
        version DESC NULLS FIRST,
        user_type DESC NULLS FIRST,
        user_region DESC NULLS FIRST,
        user_name DESC NULLS FIRST,
        business_category DESC NULLS FIRST,
        transaction_date DESC NULLS FIRST,
        supplier_id DESC NULLS FIRST,
        supplier_name DESC NULLS FIRST,
        supplier_mobile DESC NULLS FIRST,
        supplier_gender DESC NULLS FIRST,
        expenditure DESC NULLS FIRST,
        due_amount DESC NULLS FIRST,
        currency_exchange_rate DESC NULLS FIRST,
        market_type DESC NULLS FIRST,
        transaction_category DESC NULLS FIRST) = 1
