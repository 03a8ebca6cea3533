-- uses: accepted_messages
WITH stored(dimension, member_id, name, detail) AS (
    SELECT 'merchant', * FROM stored_merchants UNION ALL SELECT 'location', * FROM stored_locations
), seen(dimension, name, detail, first_row) AS (
    SELECT 'merchant', merchant_name, merchant_category_code, min(feed_row) FROM accepted_messages GROUP BY ALL
    UNION ALL
    SELECT 'location', location_lga, location_state, min(feed_row) FROM accepted_messages GROUP BY ALL
)
SELECT *, false AS is_new FROM stored
UNION ALL
SELECT dimension,
       (SELECT coalesce(max(member_id), 0) FROM stored s WHERE s.dimension = seen.dimension)
           + row_number() OVER (PARTITION BY dimension ORDER BY first_row),
       name, detail, true
FROM seen
WHERE NOT EXISTS (FROM stored s WHERE s.dimension = seen.dimension
                  AND s.name IS NOT DISTINCT FROM seen.name AND s.detail IS NOT DISTINCT FROM seen.detail)
