SELECT flight_year,
       if(grouping(flighttypeid), 'Any Type', ['Domestic', 'International'][flighttypeid])
           AS flight_type,
       if(grouping(shown_class), 'Any Class', shown_class) AS flight_class,
       if(grouping(source_country), 'Any Country', source_country) AS source_country,
       if(grouping(dest_country), 'Any Country', dest_country) AS destination_country,
       count(*) AS number_of_transactions, sum(profit)::DOUBLE / count(*) AS average_agent_profit
FROM (
    SELECT *, ['First Class', 'Business Class', 'First Class'][l0_class] AS shown_class
    FROM classed_tickets
)
GROUP BY flight_year, CUBE (flighttypeid, shown_class, source_country, dest_country)
