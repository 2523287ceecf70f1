-- Purchases with trimmed ids, their time read, and whether they are live.
SELECT
    * REPLACE (
        clean_id(rep_id) AS rep_id,
        clean_id(hospital_id) AS hospital_id,
        read_time(purchased_at) AS purchased_at
    ),
    cancel_booked IS NULL OR cancel_done IS NULL AS is_live,
    read_time(cancel_done) AS cancelled_at
FROM purchases
