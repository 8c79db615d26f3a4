SELECT location_name, row_number() OVER (ORDER BY location_name) AS name_id, count(*) AS poi_count
FROM (SELECT lower(trim(coalesce(location_name, ''), ' ')) AS location_name FROM poi_stage)
GROUP BY location_name
