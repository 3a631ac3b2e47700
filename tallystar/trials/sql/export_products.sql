SELECT * FROM dim_product sheet("ID_Producto", "Categoría", "Subcategoría", "Costo_Unitario", "Margen_Beneficio")
