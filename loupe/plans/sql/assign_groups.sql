-- Hash-based 50/50 assignment to video_player_test.
WITH b AS (
  SELECT user_id, 'video_player_test' AS experiment,
         CAST(('0x' || substr(md5('video_player_test:' || CAST(user_id AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE)
           / 4294967296.0 AS bucket
  FROM test_users)
SELECT user_id, experiment, bucket, CASE WHEN bucket < 0.5 THEN 'A' ELSE 'B' END AS grp FROM b
