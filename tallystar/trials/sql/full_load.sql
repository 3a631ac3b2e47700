SELECT * FROM fully_loaded_star
