WITH RECURSIVE located AS (
    SELECT airportid, lower(trim(regexp_replace(name, ' +', ' ', 'g'), ' ')) AS plain_name,
           radians(latitude) AS lat, radians(longitude) AS lon
    FROM valid_airports WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
),
matches AS (
    SELECT a.airportid AS one, b.airportid AS other
    FROM located a JOIN located b USING (plain_name)
    WHERE plain_name <> ''
      AND sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ** 2
          <= sin(1 / 6371 / 2) ** 2
),
chained(airportid, reached) AS (
    SELECT airportid, airportid FROM valid_airports
    UNION
    SELECT airportid, other FROM chained JOIN matches ON reached = one
),
route_ends(routeid, airportid) AS (
    SELECT routeid, sourceairportid FROM routes UNION SELECT routeid, destairportid FROM routes
)
SELECT airportid, min(reached) AS master_airportid, count(DISTINCT reached) AS cluster_size,
       if(airportid = min(reached), 0, count(DISTINCT routeid)) AS routes_to_repoint
FROM chained LEFT JOIN route_ends USING (airportid)
GROUP BY airportid
