SELECT
    timestamp_ts, factory_id, line_id, order_id, product_id,
    sha256(concat_ws('||', factory_id, line_id, order_id, product_id, timestamp_ts::VARCHAR))
        AS row_id,
    count(*) OVER (PARTITION BY row_id) AS readings_with_id
FROM clean_readings
