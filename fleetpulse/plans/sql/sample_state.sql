SELECT * FROM state_store ORDER BY did LIMIT 3
