WITH places AS (
    SELECT lower(trim(COLUMNS('^(id|country_code|region|top_category|brand)$'), ' ')) FROM poi_stage
), shares AS (
    SELECT
        country_code,
        region,
        top_category,
        brand,
        count(DISTINCT id) AS outlets,
        outlets / sum(outlets) OVER (PARTITION BY country_code, region, top_category) AS share
    FROM places
    WHERE COLUMNS(*) <> ''
    GROUP BY country_code, region, top_category, brand
)
SELECT
    country_code,
    region,
    top_category,
    row_number() OVER (market ORDER BY outlets DESC, brand)::INTEGER AS brand_rank,
    brand,
    outlets,
    share,
    sum(share * share) OVER market AS concentration
FROM shares
WINDOW market AS (PARTITION BY country_code, region, top_category)
QUALIFY brand_rank <= 3
