-- JSON gives every value back.
SELECT * EXCLUDE (run_id) FROM photo_records
