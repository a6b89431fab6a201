SELECT passid, min(passid) OVER alike AS master_passid, count(*) OVER alike AS group_size
FROM (
    SELECT passid, age, lower(trim(regexp_replace(fullname, ' +', ' ', 'g'), ' ')) AS person,
           lower(trim(regexp_replace(nationality, ' +', ' ', 'g'), ' ')) AS nation
    FROM passengers
)
WHERE age IS NOT NULL AND person <> '' AND nation <> ''
WINDOW alike AS (PARTITION BY age, person, nation)
QUALIFY group_size > 1
