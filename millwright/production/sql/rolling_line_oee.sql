SELECT
    factory_id, line_id, work_date,
    count(*) OVER same_day AS day_readings,
    avg(oee) OVER same_day AS day_oee,
    count(*) OVER same_week AS week_readings,
    avg(oee) OVER same_week AS week_oee
FROM (SELECT *, timestamp_ts::DATE AS work_date FROM clean_readings WHERE oee BETWEEN 0 AND 1)
WINDOW
    same_day AS (PARTITION BY factory_id, line_id, work_date),
    same_week AS (
        PARTITION BY factory_id, line_id ORDER BY work_date
        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW
    )
QUALIFY row_number() OVER same_day = 1
