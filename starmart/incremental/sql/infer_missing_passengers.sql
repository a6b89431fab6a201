SELECT passid, age, nationality, false AS inferred FROM valid_passengers
UNION ALL
SELECT passid, NULL, 'Unknown', true
FROM (
    (SELECT passid FROM ticket_transactions UNION SELECT passid FROM membershipjoinrecords)
    EXCEPT SELECT passid FROM valid_passengers
)
WHERE passid IS NOT NULL
