-- The silver lines with their transaction key.
SELECT sha256(concat_ws('-', day, strftime(time_of_transaction, '%Y-%m-%d %H:%M:%S'), store, household, basket, upc))
           AS transaction_key, *
FROM {{silver_transactions}}
