SELECT * FROM shop_categories
