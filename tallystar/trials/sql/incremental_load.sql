SELECT * FROM incrementally_loaded_star
