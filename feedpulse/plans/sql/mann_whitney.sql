-- Mann-Whitney U test of user CTR, arm 1 against arm 2.
WITH tested AS (SELECT exp_group, ctr AS v FROM (@user_ctr@) u), ranks AS (@value_ranks@)
@mann_whitney_from_ranks@
