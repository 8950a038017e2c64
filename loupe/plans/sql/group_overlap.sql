-- Users in both groups of one test, and users in more than one test.
WITH p AS (SELECT test_name, user_id,
                  upper(regexp_replace(grp, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g')) AS grp
           FROM test_participants)
SELECT 'group' AS scope, test_name, user_id, list_sort(list_distinct(list(grp))) AS groups,
       count(*) AS n_rows
FROM p GROUP BY test_name, user_id HAVING count(DISTINCT grp) > 1
UNION ALL
SELECT 'test', NULL, user_id, list_sort(list_distinct(list(test_name))), count(*)
FROM p GROUP BY user_id HAVING count(DISTINCT test_name) > 1
