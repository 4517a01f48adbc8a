-- The exponent with its log-likelihood and the skewness before and after the transform.
SELECT exponent AS boxcox_lambda, count(*) AS customers,
       (exponent - 1) * sum(ln(x)) - count(*) / 2 * ln(var_pop(y)) AS log_likelihood,
       avg((x - mean_x) ^ 3) / stddev_pop(x) ^ 3 AS skewness_before,
       avg((y - mean_y) ^ 3) / stddev_pop(y) ^ 3 AS skewness_after
FROM (
    SELECT exponent, frequency AS x,
           IF(exponent = 0, ln(x), (pow(x, exponent) - 1) / exponent) AS y,
           avg(x) OVER () AS mean_x, avg(y) OVER () AS mean_y
    FROM score_customers JOIN boxcox_exponent ON true
    WHERE monetary > 0
)
GROUP BY exponent
