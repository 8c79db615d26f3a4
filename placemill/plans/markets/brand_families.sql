WITH RECURSIVE pairs AS (
    SELECT
        lower(trim(brand, ' ')) AS brand, lower(trim(brand_id, ' ')) AS brand_id, count(*) AS uses
    FROM poi_stage
    WHERE trim(brand, ' ') <> '' AND trim(brand_id, ' ') <> ''
    GROUP BY ALL
), reached AS (
    SELECT brand_id, brand_id AS relative FROM pairs
    UNION
    SELECT reached.brand_id, other.brand_id
    FROM reached
    JOIN pairs AS one ON one.brand_id = reached.relative
    JOIN pairs AS other ON other.brand = one.brand
), members AS (
    SELECT *, sum(uses) OVER (PARTITION BY brand) AS brand_uses
    FROM pairs
    JOIN (SELECT brand_id, min(relative) AS family_id FROM reached GROUP BY ALL) USING (brand_id)
)
SELECT
    brand,
    brand_id,
    family_id,
    first(brand) OVER (PARTITION BY family_id ORDER BY brand_uses DESC, brand) AS family_name,
    sum(uses) OVER (PARTITION BY family_id)::BIGINT AS family_rows
FROM members
