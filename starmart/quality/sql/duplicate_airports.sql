SELECT * FROM repeated_airports
