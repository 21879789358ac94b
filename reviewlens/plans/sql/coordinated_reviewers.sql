WITH RECURSIVE {typed_reviews},
visits AS (
    SELECT DISTINCT user_id, product_id, review_time FROM typed
    WHERE user_id IS NOT NULL AND review_time >= 0 AND review_time < 253402300800
),
links AS (
    SELECT a.user_id AS one, b.user_id AS two
    FROM visits a JOIN visits b ON a.product_id = b.product_id AND a.user_id <> b.user_id
        AND abs(a.review_time - b.review_time) <= 7 * 86400
    GROUP BY ALL HAVING count(DISTINCT a.product_id) >= 3
),
reach AS (
    SELECT one AS user_id, one AS other FROM links
    UNION
    SELECT reach.user_id, links.two FROM reach JOIN links ON reach.other = links.one
),
groups AS (SELECT user_id, min(other) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id)
SELECT user_id, group_id, group_size, (SELECT count(*) FROM links WHERE one = user_id) AS linked_users FROM groups
