WITH places AS (
    SELECT
        unnest(range(15))::INTEGER AS zoom,
        (longitude::DOUBLE + 180) / 360 AS east,
        (1 - asinh(tan(radians(latitude::DOUBLE))) / pi()) / 2 AS south,
        lower(trim(coalesce(top_category, ''), ' ')) AS category
    FROM poi_stage
    WHERE abs(latitude) <= 85.0511 AND abs(longitude) <= 180
), mixes AS (
    SELECT
        zoom,
        least(floor(2 ^ zoom * east), 2 ^ zoom - 1)::INTEGER AS tile_x,
        least(floor(2 ^ zoom * south), 2 ^ zoom - 1)::INTEGER AS tile_y,
        category,
        count(*) AS places
    FROM places
    GROUP BY ALL
)
SELECT
    zoom,
    tile_x,
    tile_y,
    sum(places)::BIGINT AS poi_count,
    first(category ORDER BY places DESC, category) FILTER (category <> '') AS main_category
FROM mixes
GROUP BY ALL
