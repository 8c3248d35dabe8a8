-- DuckDB statement of the expected result over the country_days and map_features tables.
SELECT feature_id, properties['iso-a3'] AS iso_a3, properties['name'] AS name, properties['continent'] AS continent,
       geometry.type AS geometry_type,
       CAST(CASE WHEN geometry.type = 'Polygon' THEN 1
                 WHEN geometry.type = 'MultiPolygon' THEN json_array_length(geometry.coordinates) END AS INTEGER) AS polygons,
       CAST(CASE WHEN geometry.type = 'Polygon' THEN
                   list_sum(list_transform(TRY_CAST(geometry.coordinates AS DOUBLE[][][]), lambda r: len(r)))
                 WHEN geometry.type = 'MultiPolygon' THEN
                   list_sum(list_transform(TRY_CAST(geometry.coordinates AS DOUBLE[][][][]), lambda p: list_sum(list_transform(p, lambda r: len(r)))))
            END AS BIGINT) AS points
FROM map_features
