-- The latest document of each journey.
SELECT *
FROM journeys
WHERE departure_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY train_number, departure_date ORDER BY fetched_at DESC) = 1
