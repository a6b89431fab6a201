WITH judged AS (
    SELECT m.loadedat, CASE
        WHEN t.membershiptypeid IS NULL THEN 'unknown_type'
        WHEN p.passid IS NULL THEN 'unknown_passenger'
        WHEN p.age < 0 THEN 'negative_age'
        WHEN m.promotion <> 'P6' AND offer.promotionid IS NULL THEN 'unknown_promotion'
        ELSE 'kept'
    END AS outcome
    FROM membershipjoinrecords m
    LEFT JOIN membershiptype t ON t.membershiptypeid = m.membershiptypeid
    LEFT JOIN passengers p ON p.passid = m.passid
    LEFT JOIN promotion offer ON offer.promotionid = m.promotion
)
SELECT outcome, count(loadedat) AS records
FROM unnest(['unknown_type', 'unknown_passenger', 'negative_age', 'unknown_promotion', 'kept'])
    outcomes(outcome)
LEFT JOIN judged USING (outcome)
GROUP BY ALL
