SELECT flightid, routeid, aircraftid, flightdate, fare FROM unknown_aircraft_flights
