SELECT airlineid, name, 1 / count(*) AS weight_factor,
       string_agg(serviceid::VARCHAR, '_' ORDER BY serviceid) AS serviceslist
FROM valid_airlines JOIN provides USING (airlineid)
GROUP BY ALL
