WITH spellings AS (
    SELECT provincia AS spelling, COUNT(*) AS airports,
           strip_accents(upper(trim(regexp_replace(provincia, '\s+', ' ', 'g')))) AS normalized_name
    FROM airport_details_clean
    WHERE provincia IS NOT NULL
    GROUP BY provincia
)
SELECT normalized_name, spelling, airports
FROM spellings
WHERE normalized_name IN (SELECT normalized_name FROM spellings GROUP BY normalized_name HAVING COUNT(*) >= 2)
