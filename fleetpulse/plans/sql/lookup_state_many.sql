SELECT * FROM state_store WHERE did IN (SELECT did FROM state_store WHERE did LIKE '%7')
