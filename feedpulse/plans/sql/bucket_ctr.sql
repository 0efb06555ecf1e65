-- Users of arms 1 and 2 in 50 buckets by unsigned XXH64 (seed 0) of the 8-byte little-endian user id.
-- XXH64 of one 8-byte lane, with the algorithm's five public 64-bit primes, in 128-bit arithmetic.
WITH u AS (SELECT * FROM (@user_ctr@) x WHERE exp_group IN (1, 2)),
c AS (SELECT *, (CASE WHEN user_id < 0 THEN user_id::HUGEINT + 18446744073709551616
                      ELSE user_id::HUGEINT END)::UHUGEINT AS x FROM u),
k AS (SELECT *, (x * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT AS k0 FROM c),
k2 AS (SELECT *, ((((k0 << 31) | (k0 >> 33)) % 18446744073709551616::UHUGEINT)
                  * 11400714785074694791::UHUGEINT) % 18446744073709551616::UHUGEINT AS k1 FROM k),
h AS (SELECT *, xor(2870177450012600261::UHUGEINT + 8, k1) AS h0 FROM k2),
h2 AS (SELECT *, (((((h0 << 27) | (h0 >> 37)) % 18446744073709551616::UHUGEINT) * 11400714785074694791::UHUGEINT)
                  + 9650029242287828579::UHUGEINT) % 18446744073709551616::UHUGEINT AS h1 FROM h),
a1 AS (SELECT *, (xor(h1, h1 >> 33) * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT AS h2v FROM h2),
a2 AS (SELECT *, (xor(h2v, h2v >> 29) * 1609587929392839161::UHUGEINT) % 18446744073709551616::UHUGEINT AS h3 FROM a1),
b AS (SELECT exp_group, user_id, likes, views, CAST(xor(h3, h3 >> 32) % 50 AS INTEGER) AS bucket FROM a2)
SELECT exp_group, bucket, CAST(count(*) AS BIGINT) AS users,
       CAST(sum(likes) AS BIGINT) AS likes, CAST(sum(views) AS BIGINT) AS views,
       CASE WHEN sum(views) > 0 THEN sum(likes)::DOUBLE / sum(views) END AS bucket_ctr
FROM b GROUP BY exp_group, bucket
