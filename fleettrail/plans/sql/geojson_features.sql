-- The stored facts as GeoJSON features.
SELECT 'Feature' AS type, {'type': 'Point', 'coordinates': [longitude, latitude]} AS geometry,
       {'speed': speed} AS properties
FROM {{finite_rows}}
