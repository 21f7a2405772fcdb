-- The latest report of each train.
SELECT *
FROM $reports
QUALIFY row_number() OVER (PARTITION BY train_number ORDER BY observed_at DESC, report_id DESC) = 1
