WITH branded AS (
    SELECT
        row_id,
        lower(trim(brand, ' ')) AS brand,
        lower(trim(coalesce(brand_id, ''), ' ')) AS given
    FROM poi_stage
    WHERE trim(brand, ' ') <> ''
), evidence AS (
    SELECT
        brand,
        given AS brand_id,
        count(*) AS support,
        count(*) / sum(count(*)) OVER (PARTITION BY brand) AS confidence
    FROM branded
    WHERE given <> ''
    GROUP BY brand, given
    QUALIFY row_number() OVER (PARTITION BY brand ORDER BY count(*) DESC, given) = 1
)
SELECT row_id, brand, brand_id, coalesce(support, 0) AS support, confidence
FROM branded
LEFT JOIN evidence USING (brand)
WHERE given = ''
