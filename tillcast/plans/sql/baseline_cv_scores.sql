WITH members AS (FROM {{expanding_folds}} JOIN {{recorded_sales}} USING (sale_id)), predicted AS (
    SELECT *, coalesce(avg(sales_amount) FILTER (role = 'train') OVER (PARTITION BY fold, product_id),
                       avg(sales_amount) FILTER (role = 'train') OVER (PARTITION BY fold)) AS prediction
    FROM members
), folds AS (
    SELECT fold, count(*) FILTER (role = 'train') AS n_train, count(*) FILTER (role = 'validate') AS n_validate,
           sqrt(avg((prediction - sales_amount) ** 2) FILTER (role = 'validate')) AS rmse
    FROM predicted GROUP BY fold
)
SELECT *, avg(rmse) OVER () AS cv_mean, stddev_pop(rmse) OVER () AS cv_std FROM folds
