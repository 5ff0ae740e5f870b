-- Claims processed strictly after 2026-06-01.
SELECT * FROM claims WHERE processed_date > DATE '2026-06-01'
