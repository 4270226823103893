-- uses: evaluation_report_job
SELECT model_name,
    printf('%.2f%%', accuracy * 100) AS accuracy,
    printf('%.3f', f1_up) AS f1_up,
    printf('%.3f', mcc) AS mcc,
    printf('%.3f', precision_up) AS precision_up,
    printf('%.3f', recall_up) AS recall_up
FROM evaluation_report_job
