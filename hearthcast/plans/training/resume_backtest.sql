-- uses: custom_classifier_backtest
SELECT fold, count(*) AS n,
    count(*) FILTER (prediction = went_up) AS n_correct,
    n_correct / n AS accuracy,
    if(row_number() OVER (ORDER BY fold) <= 2, 1, 2) AS run_no
FROM custom_classifier_backtest
GROUP BY fold
