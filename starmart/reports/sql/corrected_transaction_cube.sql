SELECT flight_year,
       if(grouping(flighttypeid), 'Any Type', ['Domestic', 'International'][flighttypeid])
           AS flight_type,
       if(grouping(own_class), 'Any Class',
          ['First Class', 'Business Class', 'Economy Class'][own_class]) AS flight_class,
       if(grouping(source_country), 'Any Country', source_country) AS source_country,
       if(grouping(dest_country), 'Any Country', dest_country) AS destination_country,
       grouping(flighttypeid, own_class, source_country, dest_country)::INT AS subtotal_mask,
       count(*) AS number_of_transactions, sum(profit)::DOUBLE / count(*) AS average_agent_profit
FROM classed_tickets
GROUP BY flight_year, CUBE (flighttypeid, own_class, source_country, dest_country)
