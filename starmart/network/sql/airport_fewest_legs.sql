WITH RECURSIVE hops AS (SELECT DISTINCT sourceairportid, destairportid FROM route_links),
reached(origin_airportid, airportid, legs) USING KEY (origin_airportid, airportid) AS (
    SELECT airportid, airportid, 0 FROM valid_airports WHERE country = 'Australia'
    UNION ALL
    SELECT DISTINCT r.origin_airportid, destairportid, r.legs + 1
    FROM reached r
    JOIN hops ON sourceairportid = r.airportid
    ANTI JOIN recurring.reached known
        ON known.origin_airportid = r.origin_airportid AND known.airportid = destairportid
)
SELECT * FROM reached WHERE legs > 0
