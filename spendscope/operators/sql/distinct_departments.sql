WITH firsts AS (
    SELECT purchasing_group AS department, feed_file, feed_pos, item_pos,
           ROW_NUMBER() OVER (PARTITION BY purchasing_group ORDER BY feed_file, feed_pos, item_pos) AS rn
    FROM lines
)
SELECT ROW_NUMBER() OVER (ORDER BY feed_file, feed_pos, item_pos) AS position, department
FROM firsts WHERE rn = 1 ORDER BY position
