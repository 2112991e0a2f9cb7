-- The error metrics of the enclosing "compared" (label, actual, prediction).
SELECT label,
       count(*) AS n_rows,
       avg(prediction - actual) AS bias,
       avg(abs(prediction - actual)) AS mae,
       avg((prediction - actual) ** 2) AS mse,
       sqrt(mse) AS rmse,
       CASE WHEN n_rows < 2 THEN NULL
            WHEN min(actual) = max(actual) THEN (mse = 0)::DOUBLE
            ELSE 1 - mse / var_pop(actual) END AS r2,
       100 * avg(abs(prediction - actual) / greatest(actual, 1e-10)) AS mape,
       count(*) FILTER (actual BETWEEN 0.9 * prediction AND 1.1 * prediction) AS n_in_band
FROM compared
GROUP BY label
