-- Rows of a CTE named hash_input with bucket = unsigned XXH64 (seed 0) of the 8-byte user id, mod 50.
SELECT * EXCLUDE (x, k0, k1, h0, h1, h2v, h3), CAST(xor(h3, h3 >> 32) % 50 AS INTEGER) AS bucket
FROM (SELECT *, (xor(h2v, h2v >> 29) * 1609587929392839161::UHUGEINT) % 18446744073709551616::UHUGEINT AS h3
FROM (SELECT *, (xor(h1, h1 >> 33) * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT AS h2v
FROM (SELECT *, (((((h0 << 27) | (h0 >> 37)) % 18446744073709551616::UHUGEINT) * 11400714785074694791::UHUGEINT)
                 + 9650029242287828579::UHUGEINT) % 18446744073709551616::UHUGEINT AS h1
FROM (SELECT *, xor(2870177450012600261::UHUGEINT + 8, k1) AS h0
FROM (SELECT *, ((((k0 << 31) | (k0 >> 33)) % 18446744073709551616::UHUGEINT)
                 * 11400714785074694791::UHUGEINT) % 18446744073709551616::UHUGEINT AS k1
FROM (SELECT *, (x * 14029467366897019727::UHUGEINT) % 18446744073709551616::UHUGEINT AS k0
FROM (SELECT *, (CASE WHEN user_id < 0 THEN user_id::HUGEINT + 18446744073709551616
                      ELSE user_id::HUGEINT END)::UHUGEINT AS x FROM hash_input) s0) s1) s2) s3) s4) s5) s6
