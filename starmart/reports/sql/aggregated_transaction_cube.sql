SELECT flight_year,
       coalesce(['Domestic', 'International'][flighttypeid], 'Any Types') AS flight_type,
       coalesce(['First Class', 'Business Class', 'Economy Class'][l2_class], 'Any Class')
           AS flight_class,
       if(grouping(source_country), 'Any Country', source_country) AS source_country,
       if(grouping(dest_country), 'Any Country', dest_country) AS destination_country,
       count(*) AS number_of_transactions, sum(profit)::DOUBLE / count(*) AS average_agent_profit
FROM classed_tickets
GROUP BY flight_year, CUBE (flighttypeid, l2_class, source_country, dest_country)
