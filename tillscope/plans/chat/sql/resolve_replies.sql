-- uses: logged_turns
SELECT
    conv_id, turn,
    coalesce(if(channel = 'text', typed, transcript), '') AS user_text,
    CASE WHEN user_text = '' THEN 'not_understood'
         WHEN coalesce(len(texts), 0) = 0 THEN 'no_answer'
         ELSE 'answered' END AS outcome,
    CASE outcome
        WHEN 'not_understood' THEN 'Atsiprašau, nepavyko atpažinti jūsų klausimo.'
        WHEN 'no_answer' THEN 'Atsiprašau, neradau tinkamo atsakymo.'
        ELSE regexp_replace(array_to_string(texts, ' '),
                            '^[\pZ\x09-\x0d\x85]+|[\pZ\x09-\x0d\x85]+$', '', 'g')
    END AS bot_text
FROM logged_turns
