SELECT * FROM exported_sales sheet("Fecha", "ID_Cliente", "ID_Producto", "Cantidad", "Precio_Unitario", "Estado")
