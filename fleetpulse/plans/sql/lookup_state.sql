SELECT * FROM state_store WHERE did = '7781'
