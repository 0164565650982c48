SELECT * FROM numbered_categories
