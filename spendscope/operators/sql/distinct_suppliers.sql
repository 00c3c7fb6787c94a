WITH firsts AS (
    SELECT supplier_id AS supplier_id, feed_file, feed_pos, item_pos,
           ROW_NUMBER() OVER (PARTITION BY supplier_id ORDER BY feed_file, feed_pos, item_pos) AS rn
    FROM lines
)
SELECT ROW_NUMBER() OVER (ORDER BY feed_file, feed_pos, item_pos) AS position, supplier_id
FROM firsts WHERE rn = 1 ORDER BY position
