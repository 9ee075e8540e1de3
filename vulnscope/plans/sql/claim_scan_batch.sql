SELECT *, 'in_progress' AS download_status FROM {{next_scan_batch}}
