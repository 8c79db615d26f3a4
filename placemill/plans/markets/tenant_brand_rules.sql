WITH tenants AS (
    SELECT DISTINCT lower(trim(parent_id, ' ')) AS basket, lower(trim(brand, ' ')) AS brand
    FROM poi_stage
    WHERE trim(parent_id, ' ') <> '' AND trim(brand, ' ') <> ''
), premises AS (
    SELECT *, count(*) OVER (PARTITION BY if_brand_a, if_brand_b) AS if_baskets
    FROM (
        SELECT basket, brand AS if_brand_a, '' AS if_brand_b FROM tenants
        UNION ALL
        SELECT a.basket, a.brand, b.brand
        FROM tenants AS a
        JOIN tenants AS b ON a.basket = b.basket AND a.brand < b.brand
    )
), conclusions AS (
    SELECT
        basket,
        brand AS then_brand,
        count(*) OVER (PARTITION BY brand) AS then_baskets,
        count(DISTINCT basket) OVER () AS all_baskets
    FROM tenants
)
SELECT
    if_brand_a,
    if_brand_b,
    then_brand,
    count(*) AS baskets,
    baskets / if_baskets AS confidence,
    confidence * all_baskets / then_baskets AS lift
FROM premises
JOIN conclusions USING (basket)
WHERE then_brand NOT IN (if_brand_a, if_brand_b)
GROUP BY if_brand_a, if_brand_b, then_brand, if_baskets, then_baskets, all_baskets
HAVING baskets >= 2 AND baskets * 200 >= all_baskets
