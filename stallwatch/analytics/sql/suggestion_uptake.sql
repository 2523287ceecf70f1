-- Offered hospitals that were bought within 720 hours.
-- uses: clean_contacts, clean_purchases
WITH pieces AS (
    SELECT
        rep_id,
        sent_at,
        generate_subscripts(string_split(offered_ids, ','), 1)::INTEGER AS offer_rank,
        unnest(string_split(offered_ids, ',')) AS piece
    FROM clean_contacts
    WHERE rep_id IS NOT NULL AND sent_at IS NOT NULL
),
judged AS (
    SELECT
        *,
        EXISTS (
            FROM clean_purchases p
            WHERE p.rep_id = o.rep_id
                AND p.hospital_id = o.offered
                AND purchased_at > sent_at
                AND purchased_at <= sent_at + INTERVAL 720 HOUR
        ) AS is_taken
    FROM (SELECT DISTINCT rep_id, sent_at, offer_rank, clean_id(piece) AS offered FROM pieces) o
    WHERE offered IS NOT NULL
)
SELECT
    date_trunc('month', sent_at)::DATE AS sent_month,
    offer_rank,
    count(*) AS offers,
    count(*) FILTER (is_taken) AS taken,
    avg(is_taken::INTEGER) AS uptake
FROM judged
GROUP BY ALL
