WITH codes AS (
    SELECT state, COUNT(*) AS matches FROM state_georef_clean WHERE state IS NOT NULL GROUP BY state
), marked AS (
    SELECT c.matches,
           c.state IS NULL AS unknown,
           TRY_CAST(CASE WHEN regexp_full_match(trim(l.rating), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                         THEN round(TRY_CAST(trim(l.rating) AS DECIMAL(38, 18)), 0) END AS INTEGER) IS NULL AS no_rating,
           l.location_state = 'TX' AS texas
    FROM car_listings l
    LEFT JOIN codes c ON c.state = l.location_state
)
SELECT COUNT(*) AS raw_rows,
       COUNT(*) FILTER (WHERE unknown) AS unknown_state,
       COUNT(*) FILTER (WHERE NOT unknown AND no_rating) AS unrated,
       COUNT(*) FILTER (WHERE NOT unknown AND NOT no_rating AND texas) AS excluded_state,
       COUNT(*) FILTER (WHERE NOT unknown AND NOT no_rating AND NOT texas) AS kept_listings,
       CAST(COALESCE(SUM(matches) FILTER (WHERE NOT unknown AND NOT no_rating AND NOT texas), 0) AS BIGINT) AS table_rows
FROM marked
