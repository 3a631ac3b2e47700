SELECT * FROM exported_expenses sheet("ID_Gasto", "Fecha", "Monto", "Categoría_Gasto")
