SELECT
    conv_id, turn, count(*) AS segment_count,
    regexp_replace(coalesce(string_agg(alternatives[1], ' ' ORDER BY segment_no), ''),
                   '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g') AS transcript
FROM (SELECT DISTINCT * FROM speech_segments)
GROUP BY conv_id, turn
