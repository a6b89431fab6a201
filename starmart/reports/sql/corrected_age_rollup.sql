SELECT nationality,
       if(grouping(categoryid), 'Any', ['Children', 'Teenager', 'Adult', 'Elder'][categoryid])
           AS passenger_type,
       if(grouping(source_country), 'Any', source_country) AS source_country,
       if(grouping(dest_country), 'Any', dest_country) AS destination_country,
       grouping(categoryid, source_country, dest_country)::INT AS subtotal_mask,
       avg(age) AS average_passenger_age
FROM kept_tickets
GROUP BY nationality, ROLLUP (categoryid, source_country, dest_country)
