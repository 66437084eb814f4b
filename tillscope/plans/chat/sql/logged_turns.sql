-- uses: assemble_transcripts
-- Each turn once, with its stripped input, its transcript and the texts of its response.
SELECT
    conv_id, turn, channel, logged_at, transcript,
    regexp_replace(typed_text, '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g') AS typed,
    list_filter(flatten(list_transform(messages, lambda message: coalesce(message.texts, []))),
                lambda text: text IS NOT NULL) AS texts
FROM (SELECT DISTINCT * FROM chat_turns) LEFT JOIN assemble_transcripts USING (conv_id, turn)
