-- uses: logged_turns, resolve_replies, session_endings
SELECT
    conv_id, turn, row_number() OVER (PARTITION BY conv_id ORDER BY turn) AS exchange_no,
    channel, user_text, outcome, bot_text
FROM logged_turns
JOIN resolve_replies USING (conv_id, turn)
JOIN session_endings USING (conv_id)
WHERE stop_turn IS NULL OR turn < stop_turn
