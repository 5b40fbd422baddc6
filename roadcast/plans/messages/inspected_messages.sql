-- Every message with the id and speed found in it, and the reason if it is no reading.
WITH objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*[{]') THEN payload END AS object
    FROM traffic_messages
), members AS (
    SELECT *, object ->> 'monitor_id' AS monitor_id, object ->> 'speed' AS speed_text FROM objects
)
SELECT *,
    CASE WHEN regexp_full_match(speed_text, '[0-9]+') THEN try_cast(speed_text AS INTEGER) END AS speed,
    CASE
        WHEN object IS NULL THEN 'malformed'
        WHEN coalesce(monitor_id, '') = '' THEN 'missing_id'
        WHEN speed_text IS NULL THEN 'missing_speed'
        WHEN speed IS NULL THEN 'bad_speed'
    END AS reason
FROM members
