SELECT month, snapshot_date, extras_json FROM month_snapshots WHERE month <> '202605'
UNION ALL SELECT '202605', DATE '2026-05-04', (SELECT max(extras_json) FROM month_snapshots WHERE month = '202605')
