SELECT probe_id, row_id, id, location_name
FROM point_probes
JOIN poi_stage USING (latitude, longitude)
WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
