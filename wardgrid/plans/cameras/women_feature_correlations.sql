-- Pearson's coefficient for each pair of the label and the numeric features.
-- Uses: women_training_features
WITH pairs AS (
    SELECT gu_cd, ['women_pop', 'women_pop_mean', 'women_pop_max', 'bus_stop_cnt'] AS names,
           [women_pop, women_pop_mean, women_pop_max, bus_stop_cnt] AS numbers,
           unnest([1, 1, 1, 2, 2, 3]) AS a, unnest([2, 3, 4, 3, 4, 4]) AS b
    FROM women_training_features
)
SELECT gu_cd, names[a] AS column_a, names[b] AS column_b, count(*) AS row_cnt,
       if(min(numbers[a]) < max(numbers[a]) AND min(numbers[b]) < max(numbers[b]),
          corr(numbers[a], numbers[b]), NULL) AS correlation
FROM pairs
GROUP BY 1, 2, 3
