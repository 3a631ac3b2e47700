"""Reports on the star schema. All of them include duplicate rows, negative values and every status."""
