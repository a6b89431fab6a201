SELECT nationality,
       coalesce(['Children', 'Teenager', 'Adult', 'Elder'][categoryid], 'Any') AS passenger_type,
       if(grouping(source_country), 'Any', source_country) AS source_country,
       if(grouping(dest_country), 'Any', dest_country) AS destination_country,
       sum(age) / count(*) AS average_passenger_age
FROM kept_tickets
GROUP BY nationality, ROLLUP (categoryid, source_country, dest_country)
