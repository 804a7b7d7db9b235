SELECT (SELECT auc_roc FROM $auc_by_group WHERE run_date = DATE '2026-05-12' AND dimension = 'all')
           AS auc_roc,
       f1, precision, recall, tp, fp, fn, tn
FROM $threshold_sweep
WHERE risk_pct = 50
