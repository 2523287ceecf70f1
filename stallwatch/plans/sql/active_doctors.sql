-- Real doctors who were online in the last week and have any activity.
-- uses: doctor_enrichment
SELECT *
FROM doctor_enrichment
WHERE last_access_at >= '2024-03-24'
    AND coalesce(last_message_at, last_meeting_at) IS NOT NULL
    AND NOT regexp_matches(coalesce(hospital_name, ''), 'In\.HOUSE|テスト')
    AND NOT regexp_matches(coalesce(doctor_name, ''), '[Tt][Ee][Ss][Tt]')
