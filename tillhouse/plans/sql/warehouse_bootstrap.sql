WITH written AS (
    SELECT *, regexp_extract(trim(transaction_date, ' '),
                  '^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d'
                  || '(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?$') AS moment
    FROM json_records
    WHERE file_id IS NOT NULL
),
lines AS (
    SELECT *, final_amount::VARCHAR::DECIMAL(38, 9) AS amount,
           try_cast(nullif(regexp_extract(moment, '^.{10}(.[0-9:.]+)?'), '') AS TIMESTAMP)
               - coalesce(try_cast(regexp_extract(moment, '\+(..:..)$', 1) || ':00' AS INTERVAL),
                          -try_cast(regexp_extract(moment, '-(..:..)$', 1) || ':00' AS INTERVAL),
                          INTERVAL 0 HOUR) AS instant
    FROM written
),
first_facts AS (
    SELECT instant, amount,
           list_transform([store_name, product_name, aisle], lambda spelling:
               coalesce(array_to_string(list_transform(
                   regexp_extract_all(spelling, '(?s)[^\s\v\[\]{}()/|\\<>!?@"^#$&~_,.:;*%+\-]+|.'),
                   lambda word: upper(left(word, 1)) || lower(substr(word, 2))), ''), '')) AS titled
    FROM lines
    WHERE (instant IS NOT NULL OR transaction_date IS NULL)
      AND customer_id || store_name || product_name || aisle IS NOT NULL AND amount >= 0
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, store_name, product_name, aisle, instant
        ORDER BY round(quantity) DESC NULLS LAST,
                 unit_price::VARCHAR::DECIMAL(38, 9) DESC NULLS LAST,
                 total_amount::VARCHAR::DECIMAL(38, 9) DESC NULLS LAST,
                 discount_amount::VARCHAR::DECIMAL(38, 9) DESC NULLS LAST, amount DESC) = 1
)
SELECT titled[1] AS store_name, titled[2] AS product_name, titled[3] AS product_aisle,
       instant::DATE AS transaction_date, count(*) AS total_transactions,
       round(sum(amount), 2) AS net_revenue
FROM first_facts
GROUP BY ALL
