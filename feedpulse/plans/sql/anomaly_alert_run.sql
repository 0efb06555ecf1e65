-- Alert rows with their message text.
SELECT metric, ts, value, up, down, ratio_to_previous,
       concat_ws(chr(10), 'Metric ' || metric,
                 'current value ' || printf('%.2f', round_even(value * 100, 0) / 100),
                 'change from previous ' || coalesce(printf('%.2f', round_even(ratio_to_previous * 100 * 100, 0) / 100), 'n/a') || '%')
         AS message
FROM (@detect_alerts@) a
