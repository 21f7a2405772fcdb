WITH payloads AS $journey_files
SELECT * FROM $document_rows
