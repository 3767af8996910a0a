SELECT * FROM shop_departments
