SELECT * FROM state_store
