-- uses: meeting_stall_spells, clean_meetings, clean_rep_chats
WITH episodes AS (
    SELECT DISTINCT clean_id(rep_id) AS rep, read_time(drawn_at)::DATE AS day, held_out
    FROM contact_trial),
judged AS (
    SELECT held_out,
           EXISTS (FROM clean_meetings WHERE rep_id = rep AND origin = 'MR'
                   AND requested_at::DATE - day BETWEEN 1 AND 14) AS won,
           EXISTS (FROM meeting_stall_spells
                   WHERE rep_id = rep AND day BETWEEN first_day AND last_day) AS by_meeting,
           (SELECT day - max(updated_at)::DATE >= 5 AND coalesce(arg_max(reader_id, row_seq), '') = ''
            FROM clean_rep_chats WHERE rep_id = rep AND updated_at::DATE <= day) AS by_chat
    FROM episodes WHERE rep IS NOT NULL AND held_out IS NOT NULL AND day <= '2024-03-17'),
arms AS (
    SELECT coalesce(label, 'all') AS reason,
           count(*) FILTER (NOT held_out) AS n1, count(*) FILTER (NOT held_out AND won) AS s1,
           count(*) FILTER (held_out) AS n0, count(*) FILTER (held_out AND won) AS s0
    FROM (SELECT *, CASE WHEN by_chat AND by_meeting THEN 'メッセージ・面会' WHEN by_chat THEN 'メッセージ'
                         WHEN by_meeting THEN '面会' ELSE 'none' END AS label FROM judged)
    GROUP BY ROLLUP (label))
SELECT reason, n1 AS contacted_episodes, s1 AS contacted_successes,
       n0 AS held_out_episodes, s0 AS held_out_successes, r1 - r0 AS lift,
       sqrt(r1 * (1 - r1) / n1 + r0 * (1 - r0) / n0) AS std_error
FROM (SELECT *, s1 / nullif(n1, 0) AS r1, s0 / nullif(n0, 0) AS r0 FROM arms)
