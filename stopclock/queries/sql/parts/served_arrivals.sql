-- The arrivals at which passengers could get off.
SELECT * FROM $arrivals WHERE commercial_stop AND NOT cancelled
