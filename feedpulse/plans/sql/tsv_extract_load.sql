-- Valid data lines of the export responses, fields mapped by each response's header and typed.
WITH lines AS (
  SELECT extract_id, line_no, any_value(line) AS line FROM tsv_extracts GROUP BY extract_id, line_no
), txt AS (
  SELECT extract_id, line_no, CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t
  FROM lines
), hdr AS (
  SELECT extract_id, string_split(t, chr(9)) AS h FROM txt WHERE line_no = 1
), d AS (
  SELECT x.extract_id, x.line_no, string_split(x.t, chr(9)) AS f, hdr.h
  FROM txt x JOIN hdr ON x.extract_id = hdr.extract_id
  WHERE x.line_no > 1 AND x.t <> ''
), m AS (
  SELECT extract_id, line_no, len(f) = len(h) AS n_ok,
         f[list_position(h, 'time')] AS time_s, f[list_position(h, 'user_id')] AS user_s,
         f[list_position(h, 'post_id')] AS post_s, f[list_position(h, 'action')] AS action_s,
         f[list_position(h, 'gender')] AS gender_s, f[list_position(h, 'age')] AS age_s,
         f[list_position(h, 'country')] AS country_s, f[list_position(h, 'os')] AS os_s,
         f[list_position(h, 'source')] AS source_s, f[list_position(h, 'exp_group')] AS exp_s,
         list_position(h, 'time') IS NOT NULL AND list_position(h, 'user_id') IS NOT NULL
           AND list_position(h, 'post_id') IS NOT NULL AND list_position(h, 'action') IS NOT NULL
           AND list_position(h, 'gender') IS NOT NULL AND list_position(h, 'age') IS NOT NULL
           AND list_position(h, 'country') IS NOT NULL AND list_position(h, 'os') IS NOT NULL
           AND list_position(h, 'source') IS NOT NULL AND list_position(h, 'exp_group') IS NOT NULL AS h_ok
  FROM d
), typed AS (
  SELECT extract_id, line_no, n_ok, h_ok,
         CASE WHEN regexp_full_match(time_s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
              THEN try_strptime(time_s || ' +0000', '%Y-%m-%d %H:%M:%S %z') END AS time,
         user_s, post_s, gender_s, age_s, exp_s,
         CASE WHEN user_s = '\N' THEN NULL WHEN regexp_full_match(user_s, '-?[0-9]+') THEN TRY_CAST(user_s AS BIGINT) END AS user_id,
         CASE WHEN post_s = '\N' THEN NULL WHEN regexp_full_match(post_s, '-?[0-9]+') THEN TRY_CAST(post_s AS BIGINT) END AS post_id,
         CASE WHEN gender_s = '\N' THEN NULL WHEN regexp_full_match(gender_s, '-?[0-9]+') THEN TRY_CAST(gender_s AS INTEGER) END AS gender,
         CASE WHEN age_s = '\N' THEN NULL WHEN regexp_full_match(age_s, '-?[0-9]+') THEN TRY_CAST(age_s AS INTEGER) END AS age,
         CASE WHEN exp_s = '\N' THEN NULL WHEN regexp_full_match(exp_s, '-?[0-9]+') THEN TRY_CAST(exp_s AS INTEGER) END AS exp_group,
         CASE WHEN action_s = '\N' THEN NULL ELSE action_s END AS action,
         CASE WHEN country_s = '\N' THEN NULL ELSE country_s END AS country,
         CASE WHEN os_s = '\N' THEN NULL ELSE os_s END AS os,
         CASE WHEN source_s = '\N' THEN NULL ELSE source_s END AS source
  FROM m
)
SELECT extract_id, line_no, time, user_id, post_id, action, gender, age, country, os, source, exp_group
FROM typed
WHERE n_ok AND h_ok AND time IS NOT NULL
  AND (user_s = '\N' OR user_id IS NOT NULL) AND (post_s = '\N' OR post_id IS NOT NULL)
  AND (gender_s = '\N' OR gender IS NOT NULL) AND (age_s = '\N' OR age IS NOT NULL)
  AND (exp_s = '\N' OR exp_group IS NOT NULL)
