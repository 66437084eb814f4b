-- uses: logged_turns, chat_session_replay
SELECT
    logged_at::DATE AS log_date, channel,
    count(*) AS turn_count,
    count(DISTINCT conv_id) AS session_count,
    count(*) FILTER (outcome = 'not_understood') AS not_understood_count,
    count(*) FILTER (outcome = 'no_answer') AS no_answer_count,
    (not_understood_count + no_answer_count) / turn_count AS fallback_rate
FROM chat_session_replay JOIN logged_turns USING (conv_id, turn, channel)
GROUP BY log_date, channel
