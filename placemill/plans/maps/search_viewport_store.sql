SELECT row_id, id, location_name, top_category, latitude, longitude
FROM poi_stage
WHERE latitude BETWEEN 33.30 AND 33.60 AND longitude BETWEEN -112.10 AND -111.80
