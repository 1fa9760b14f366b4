WITH kinds AS (
    SELECT
        product_id,
        lower(trim(defect_type, ' ')) AS defect_type_norm,
        sum(defects_count)::BIGINT AS defects
    FROM clean_readings
    WHERE defects_count > 0
    GROUP BY ALL
)
SELECT
    *,
    (row_number() OVER ranking)::INTEGER AS position,
    defects / sum(defects) OVER product AS share,
    sum(defects) OVER ranking / sum(defects) OVER product AS cumulative_share
FROM kinds
WINDOW
    product AS (PARTITION BY product_id),
    ranking AS (PARTITION BY product_id ORDER BY defects DESC, defect_type_norm)
