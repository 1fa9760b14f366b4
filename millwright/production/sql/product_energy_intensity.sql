WITH sums AS (
    SELECT
        factory_id, product_id,
        sum(energy_kwh) AS energy_kwh,
        coalesce(sum(energy_kwh) FILTER (produced_qty = 0), 0) AS idle_kwh,
        sum(greatest(produced_qty - scrap_qty, 0))::BIGINT AS good_qty
    FROM clean_readings
    WHERE isfinite(energy_kwh) AND energy_kwh >= 0
    GROUP BY ALL
)
SELECT
    *,
    energy_kwh / nullif(good_qty, 0) AS kwh_per_good_unit,
    sum(energy_kwh) OVER product / nullif(sum(good_qty) OVER product, 0)
        AS all_factories_kwh_per_good_unit
FROM sums
WINDOW product AS (PARTITION BY product_id)
