SELECT * FROM dim_customer sheet("ID_Cliente", "Nombre", "Segmento", "Región", "Fecha_Registro")
