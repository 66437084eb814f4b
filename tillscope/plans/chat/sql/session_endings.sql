-- uses: logged_turns
WITH reasons AS (
    SELECT
        conv_id, turn,
        CASE WHEN channel = 'text' AND lower(typed) IN ('exit', 'quit', 'stop', 'baigti')
             THEN 'typed'
             WHEN channel = 'voice' AND lower(typed) IN ('q', 'quit', 'exit', 'stop')
             THEN 'command'
             WHEN channel = 'voice' AND lower(transcript) IN ('baigti', 'stop', 'viso gero')
             THEN 'spoken' END AS reason
    FROM logged_turns
), stopped AS (
    SELECT *, min(turn) FILTER (reason IS NOT NULL) OVER (PARTITION BY conv_id) AS stop_turn
    FROM reasons
)
SELECT
    conv_id, stop_turn,
    any_value(reason) FILTER (turn = stop_turn) AS stop_reason,
    count(*) FILTER (stop_turn IS NULL OR turn < stop_turn) AS kept_turns,
    count(*) FILTER (turn >= stop_turn) AS dropped_turns
FROM stopped GROUP BY conv_id, stop_turn
