SELECT * FROM exported_sheets
